import re
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql.functions import col, crc32, lit, when

from review_ledger.llm import jobs
from review_ledger.llm.language_id import (
    Prototypes,
    drop_unidentified,
    identify_language,
    learn_prototypes,
    trigram_bits,
)
from tests.llm.corpus import DOCUMENTS_SCHEMA, awkward, documents, generate_text
from tests.support import make_df, collect_sorted_rows


def build_trigram_profile(*texts):
    """Build a reference profile vector by counting trigrams in plain Python."""
    counts = Counter()
    for text in texts:
        letters = "".join(c.lower()[0] if c.isalpha() else "\0" for c in f" {text} ")
        code_points = [ord(c) for c in re.sub("\0+", "\0", letters)]
        counts.update(
            a << 36 | b << 18 | c
            for a, b, c in zip(code_points, code_points[1:], code_points[2:])
        )
    vectors = 1 - 2.0 * np.unpackbits(
        trigram_bits(np.array(list(counts)), 2048), axis=1
    )
    return np.rint(4 * np.sqrt(list(counts.values()))) @ vectors


@pytest.fixture(scope="module")
def sample(spark, sample_dir):
    return jobs.read_table(spark, sample_dir, "documents")


def test_predicts_language_of_held_out_documents(spark, sample_dir, sample):
    held_out_df = (
        jobs.language_id(spark, sample_dir).filter("held_out").join(sample, "doc_id")
    )
    is_correct = [
        lang == predicted
        for lang, predicted in collect_sorted_rows(held_out_df, "lang", "lang_pred")
    ]
    assert len(is_correct) > 250
    assert np.mean(is_correct) >= 0.99


def test_held_out_labels_and_sources_do_not_leak_into_predictions(
    spark, sample_dir, sample, tmp_path
):
    is_held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    overrides = {
        "lang": when(is_held_out, "zz").otherwise(col("lang")),
        "source": lit("s"),
    }
    sample.withColumns(overrides).repartition(5).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    expected = collect_sorted_rows(jobs.language_id(spark, sample_dir))
    assert collect_sorted_rows(jobs.language_id(spark, tmp_path)) == expected


def test_prototypes_and_cosine_scores_match_reference(spark):
    texts = [generate_text(30, 1), awkward(200, 2), "A", generate_text(9, 3)]
    docs = make_df(
        spark, DOCUMENTS_SCHEMA, zip(range(4), texts, ["aa", "bb", "bb", None])
    )
    prototypes = learn_prototypes(docs)
    expected = np.array(
        [build_trigram_profile(texts[0]), build_trigram_profile(*texts[1:3])]
    )
    assert prototypes.languages == ("aa", "bb")
    assert np.array_equal(prototypes.vectors, expected)

    unit_vectors = expected / np.linalg.norm(expected, axis=1, keepdims=True)
    cosines = np.array(
        [
            unit_vectors
            @ build_trigram_profile(text)
            / np.linalg.norm(build_trigram_profile(text))
            for text in texts
        ]
    )
    rows = collect_sorted_rows(
        identify_language(docs, prototypes), "doc_id", "lang_pred", "score"
    )
    assert [row[1] for row in rows] == [
        ("aa", "bb")[best] for best in cosines.argmax(axis=1)
    ]
    assert [row[2] for row in rows] == pytest.approx(cosines.max(axis=1))


@pytest.mark.parametrize("letters", [255, 256, 3000])
def test_large_alphabets_and_high_counts_match_reference(spark, letters):
    # Synthetic text: random ideographs, followed by many repetitions of the first two.
    code_points = np.random.default_rng(1).integers(0x4E00, 0x4E00 + letters, 9000)
    text = "".join(map(chr, code_points))
    text += text[:2] * 50_000
    expected = build_trigram_profile(text)
    prototypes = learn_prototypes(make_df(spark, DOCUMENTS_SCHEMA, [(1, text, "aa")]))
    assert np.array_equal(prototypes.vectors, [expected])
    result_df = identify_language(documents(spark, [text]), prototypes)
    assert collect_sorted_rows(result_df, "score") == [(pytest.approx(1, abs=1e-12),)]


def test_retained_texts_are_scored_only_once(spark, monkeypatch):
    scored_count = spark.sparkContext.accumulator(0)

    class CountingPrototypes(Prototypes):
        def assess(self, texts):
            scored_count.add(len(texts))
            return super().assess(texts)

    rows = [(n, generate_text(50, n), "aa" if n % 4 else None) for n in range(100)]
    docs = make_df(
        spark, DOCUMENTS_SCHEMA, [*rows, (100, "1234", "aa"), (101, "5678", None)]
    )
    prototypes = learn_prototypes(docs)
    # Stub out broadcast: an accumulator only reports updates if it is serialized in the task closure.
    monkeypatch.setattr(
        spark.sparkContext, "broadcast", lambda value: SimpleNamespace(value=value)
    )
    filtered_df = drop_unidentified(
        docs, CountingPrototypes(prototypes.languages, prototypes.vectors)
    )
    assert collect_sorted_rows(filtered_df, "doc_id") == [(n,) for n in range(100)]
    assert 102 <= scored_count.value <= 110


def test_trigram_profile_depends_on_letter_order():
    forwards = build_trigram_profile("abc")
    backwards = build_trigram_profile("cba")
    assert abs(forwards @ backwards) < 0.1 * forwards @ forwards


def test_texts_without_letters_are_undetermined_and_ties_break_alphabetically(spark):
    prototypes = learn_prototypes(
        make_df(spark, DOCUMENTS_SCHEMA, [(1, "same", "zz"), (2, "same", "aa")])
    )
    result_df = identify_language(
        documents(spark, [None, "", "12 ½ !", "Same"]), prototypes
    )
    expected = [
        (0, "und", 0),
        (1, "und", 0),
        (2, "und", 0),
        (3, "aa", pytest.approx(1)),
    ]
    assert collect_sorted_rows(result_df, "doc_id", "lang_pred", "score") == expected


def test_drops_only_unknown_language_and_non_alphabetic_texts(spark, sample):
    prototypes = learn_prototypes(sample)
    assert drop_unidentified(sample, prototypes).count() == sample.count()
    # Synthetic texts in scripts that do not appear in the sample.
    unknown_df = documents(
        spark, ["это просто пример текста", "これはただの例です", "1234", None]
    )
    assert drop_unidentified(unknown_df, prototypes).isEmpty()


def test_unlabeled_corpus_is_undetermined_and_keeps_texts_with_letters(spark):
    docs = documents(spark, ["ゾ", "12"])
    prototypes = learn_prototypes(docs)
    assert (
        collect_sorted_rows(identify_language(docs, prototypes), "lang_pred")
        == [("und",)] * 2
    )
    assert collect_sorted_rows(drop_unidentified(docs, prototypes), "text") == [("ゾ",)]


def test_rejects_too_many_languages(sample):
    with pytest.raises(ValueError, match="more than 3"):
        learn_prototypes(sample, max_languages=3)
