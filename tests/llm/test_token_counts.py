import pyarrow as pa
import pytest

from review_ledger.llm import jobs, token_counts
from review_ledger.llm.common.tokenizer_files import read_tokenizer_definition
from review_ledger.llm.jobs import BYTE_BPE, WORD_BPE
from review_ledger.llm.token_counts import TokenCounter, count_tokens
from tests.llm.corpus import (
    awkward,
    documents,
    load_reference_tokenizer,
    generate_text,
    load_sample_texts,
)
from tests.support import collect_sorted_rows


def reference_token_counts(tokenizer_name, texts):
    encodings = load_reference_tokenizer(tokenizer_name).encode_batch(
        list(texts), add_special_tokens=False
    )
    return [len(encoding) for encoding in encodings]


def test_sample_counts_match_reference_tokenizer(spark, sample_dir):
    texts = load_sample_texts(sample_dir)
    docs_with_counts = zip(
        texts.items(), reference_token_counts(WORD_BPE, texts.values())
    )
    expected = sorted(
        (doc_id, len(text.encode()), n, n > 2048)
        for (doc_id, text), n in docs_with_counts
    )
    assert (
        collect_sorted_rows(jobs.token_counts(spark, sample_dir).drop("n_chunks"))
        == expected
    )


@pytest.mark.parametrize("name", [WORD_BPE, BYTE_BPE])
@pytest.mark.parametrize(("chunk", "overlap"), [(7, 1), (23, 5), (64, 64), (10**6, 1)])
def test_chunked_counts_match_reference_on_edge_case_texts(name, chunk, overlap):
    texts = [awkward(300, seed) for seed in range(150)]
    texts += ["", "e" + "̣" * 200 + "̂ x y z", " " * 500 + "a", "<|endoftext|>" * 40]
    n_tokens, _ = TokenCounter(read_tokenizer_definition(name), chunk, overlap).count(
        pa.array(texts)
    )
    assert n_tokens.tolist() == reference_token_counts(name, texts)


def test_overlap_expands_for_very_long_words():
    texts = [
        generate_text(3000, 1),
        f"{generate_text(500, 1)} {'ab' * 7000} {generate_text(500, 2)}",
        "ab" * 10_500,
    ]
    n_tokens, n_chunks = TokenCounter(
        read_tokenizer_definition(WORD_BPE), 1000, 128
    ).count(pa.array(texts))
    assert n_tokens.tolist() == reference_token_counts(WORD_BPE, texts)
    assert n_chunks[0] == 21 > n_chunks[1] > n_chunks[2] == 1


def test_cache_collisions_do_not_affect_counts(monkeypatch):
    monkeypatch.setattr(token_counts, "_MEMO_SLOTS", 4)
    counter = TokenCounter(read_tokenizer_definition(WORD_BPE), 10**6, 1)
    texts = [awkward(200, seed) for seed in range(5)]
    for _ in range(2):
        assert counter.count(pa.array(texts))[0].tolist() == reference_token_counts(
            WORD_BPE, texts
        )


def test_null_has_no_tokens_and_truncation_is_ignored(spark):
    tokenizer = load_reference_tokenizer(WORD_BPE)
    tokenizer.enable_truncation(2)
    counts_df = count_tokens(
        documents(spark, [None, "", "a b c d"]), tokenizer.to_str()
    )
    assert collect_sorted_rows(counts_df, "n_tokens", "n_chunks") == [
        (0, 1),
        (0, 1),
        (4, 1),
    ]
