import random
import string

import pytest

import corpus_pipeline
from review_ledger.llm.jobs import BYTE_BPE, read_table
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    load_reference_tokenizer,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import make_df, collect_sorted_rows

STAGES = dict(corpus_pipeline.STAGES)


def test_pipeline_removes_injected_defects_and_keeps_clean_documents(spark, tmp_path):
    original = generate_text(200, 1)
    footer = generate_text(8, 2)
    question = generate_text(12, 3)
    texts = {
        1: f"{original}\n{footer}",
        2: f"{generate_text(50, 4)}\n{footer}",
        3: "1234 !!",
        4: original,
        5: f"{original} and more",
        6: f"{generate_text(50, 5)} {question.upper()}",
        7: generate_text(50, 6),
    }
    rows = [(doc_id, text, "aa", "s", len(text)) for doc_id, text in texts.items()]
    result_df = corpus_pipeline.run(
        spark, write_corpus(tmp_path, rows, [(1, question.upper())])
    )
    encode = load_reference_tokenizer(BYTE_BPE).encode
    assert collect_sorted_rows(result_df) == [
        (doc_id, text, "aa", "s", len(text), encode(text).ids, len(encode(text)), True)
        for doc_id, text in [(1, texts[1]), (2, generate_text(50, 4)), (7, texts[7])]
    ]


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("language_id", [None, 1, 1, 2, 6, 7, 8, 8]),
        ("line_dedup", [None, None, 1, 1, 3, 4, 5, 6, 7, 8, 8]),
        ("ngram_jaccard_join", [None, None, 1, 3, 4, 5, 6, 7, 8]),
        ("decontamination", [None, None, 3, 4, 5, 6, 7, 8, 8]),
        ("bpe_round_trip", [None, None, 1, 1, 2, 3, 4, 5, 6, 7, 8, 8]),
    ],
)
def test_stages_handle_edge_case_rows_and_conflicting_columns(
    spark, tmp_path, name, kept
):
    docs = with_conflicting_columns(
        make_df(spark, DOCUMENTS_SCHEMA, make_edge_case_documents())
    )
    result_df = STAGES[name](
        spark, docs, write_corpus(tmp_path, [], [(1, generate_text(10, 1))])
    )
    added_columns = (
        ["token_ids", "n_tokens", "round_trips"] if name == "bpe_round_trip" else []
    )
    assert result_df.columns == docs.columns + added_columns
    assert result_df.dtypes[: len(docs.columns)] == docs.dtypes
    assert collect_sorted_rows(result_df, "doc_id", "doc", "row") == [
        (doc_id, "mine", "mine") for doc_id in kept
    ]


@pytest.mark.parametrize("label", [None, "en"])
def test_language_filter_drops_gibberish_and_unknown_languages_but_keeps_single_words(
    spark, sample_dir, label
):
    # Synthetic data: random letters, a passage in Finnish, and a word in Cyrillic.
    rng = random.Random(1)
    unidentifiable_texts = [
        " ".join(
            "".join(rng.choices(string.ascii_lowercase, k=5)) for _ in range(num_words)
        )
        for num_words in (30, 300, 3000)
    ]
    unidentifiable_texts += [
        "Eilen illalla kävelimme järven rannalla ja katselimme, kuinka aurinko laski hitaasti "
        "metsän taakse. Lapset keräsivät pieniä kiviä ja heittelivät niitä veteen.",
        "пример",
    ]
    words = ["is", "por", "a", "der", "et"]
    extra_rows = [
        (-1 - i, text, label) for i, text in enumerate(unidentifiable_texts + words)
    ]
    sample_df = read_table(spark, sample_dir, "documents")
    filtered_df = STAGES["language_id"](
        spark, sample_df.union(make_df(spark, DOCUMENTS_SCHEMA, extra_rows)), sample_dir
    )
    assert collect_sorted_rows(filtered_df.filter("doc_id < 0"), "text") == [
        (word,) for word in sorted(words)
    ]
    assert filtered_df.count() == sample_df.count() + len(words)


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        collect_sorted_rows(corpus_pipeline.run(spark, write_corpus(tmp_path, [])))
        == []
    )
