import math
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from review_ledger.llm import jobs
from review_ledger.llm.brown.exchange import class_bigrams, cluster
from review_ledger.llm.brown.model import score_texts, train_class_model
from review_ledger.llm.common.words import Words
from tests.llm.corpus import awkward, documents, load_sample_texts
from tests.support import collect_sorted_rows


def compute_log_likelihood(bigrams, assignments, num_classes):
    def entropy_term(counts):
        return (counts * np.log(np.maximum(counts, 1))).sum()

    pair_counts = class_bigrams(bigrams, assignments, num_classes)
    return (
        entropy_term(pair_counts)
        - entropy_term(pair_counts.sum(axis=0))
        - entropy_term(pair_counts.sum(axis=1))
    )


def compute_baseline_stats(train_texts, texts):
    """Return each text's token count, in-vocabulary token count and smoothed unigram score."""

    def tokenize(text):
        return [*(text or "").encode().lower().split(), None]

    counts = Counter(token for text in train_texts for token in tokenize(text))
    total = counts.total() + 0.1 * (len(counts) + 1)
    return [
        (
            len(tokens),
            sum(token in counts for token in tokens),
            pytest.approx(
                sum(math.log10((counts[token] + 0.1) / total) for token in tokens)
            ),
        )
        for tokens in map(tokenize, texts)
    ]


def test_clustering_converges_to_local_optimum():
    bigrams = np.random.default_rng(1).geometric(0.2, (25, 25)) - 1.0
    assignments = cluster(bigrams, 5, max_sweeps=50)
    log_likelihood = compute_log_likelihood(bigrams, assignments, 5)
    assert log_likelihood > compute_log_likelihood(
        bigrams, cluster(bigrams, 5, max_sweeps=0), 5
    )
    for unit, target_class in np.ndindex(24, 4):
        reassigned = np.where(np.arange(25) == unit + 1, target_class + 1, assignments)
        assert compute_log_likelihood(bigrams, reassigned, 5) <= log_likelihood + 1e-6


def test_word_order_generalizes_to_unseen_bigrams(spark):
    # Synthetic grammar in which "the cat" and "cat eats" never occur.
    nouns = ["cat", "dog", "bird"]
    verbs = ["eats", "sleeps", "runs"]
    texts = [
        f"{article} {noun} {verb}"
        for article in ("a", "the")
        for noun in nouns
        for verb in verbs
    ]
    texts = [text for text in texts if "the cat" not in text and "cat eats" not in text]
    model = train_class_model(documents(spark, texts * 10), classes=4)
    scored_df = score_texts(documents(spark, ["the cat eats", "eats cat the"]), model)
    (_, base, fluent), (_, shuffled_base, shuffled) = collect_sorted_rows(
        scored_df, "doc_id", "base_score", "score"
    )
    assert base == pytest.approx(shuffled_base)
    assert fluent > base + 1 > shuffled + 5


def test_rare_words_with_same_suffix_are_clustered_by_context(spark):
    # Synthetic grammar in which all nouns and verbs share a suffix.
    nouns = ["catel", "dogel", "birdel"]
    verbs = ["eatel", "sleepel", "runel"]
    texts = [f"the {noun} can {verb}" for noun in nouns for verb in verbs]
    model = train_class_model(documents(spark, texts * 10), classes=5, frequent_words=2)
    scored_df = score_texts(
        documents(spark, ["the catel can eatel", "the eatel can catel"]), model
    )
    (_, fluent), (_, swapped) = collect_sorted_rows(scored_df, "doc_id", "score")
    assert fluent > swapped + 5


def test_blockwise_training_gives_exact_transitions_and_locally_optimal_classes(spark):
    rng = np.random.default_rng(2)
    rows = [1 + rng.geometric(0.12, 12) % 30 for _ in range(25)]
    texts = [" ".join(f"w{word}" for word in row) for row in rows]
    model = train_class_model(
        documents(spark, texts),
        classes=5,
        frequent_words=4,
        max_sweeps=50,
        block_tokens=20,
    )
    hashes = (
        Words.of(pa.array([f"w{word}" for word in range(1, 31)]))
        .hashes()
        .view(np.int64)
    )
    class_by_word = dict(collect_sorted_rows(model.word_counts, "word", "class"))
    assignments = np.array([0, *(class_by_word.get(word, 1) for word in hashes)])
    bigrams = np.zeros((31, 31))
    for row in rows:
        np.add.at(bigrams, (np.r_[0, row], np.r_[row, 0]), 1)

    assert np.array_equal(model.transitions, class_bigrams(bigrams, assignments, 5))
    for word, target_class in np.ndindex(30, 4):
        reassigned = np.where(np.arange(31) == word + 1, target_class + 1, assignments)
        assert (
            compute_log_likelihood(bigrams, reassigned, 5)
            <= compute_log_likelihood(bigrams, assignments, 5) + 1e-6
        )


def test_text_probabilities_sum_to_one(spark):
    # Training texts have at most one word, so texts over six words have negligible probability.
    model = train_class_model(
        documents(spark, ["a", "b", "a"] * 30 + [""] * 9), classes=2
    )
    texts = [
        " ".join(words) for size in range(7) for words in product("abz", repeat=size)
    ]
    scores = collect_sorted_rows(score_texts(documents(spark, texts), model), "score")
    assert sum(10**score for (score,) in scores) == pytest.approx(1, abs=1e-9)


@pytest.mark.usefixtures("either_join")
def test_joined_and_broadcast_counts_give_the_same_scores(spark):
    texts = [None, "", "</s> </S>", *(awkward(80, seed) for seed in range(40))]
    model = train_class_model(
        documents(spark, texts[:25]), frequent_words=5, endings=7, classes=4
    )
    columns = "doc_id", "n_tokens", "n_known", "base_score", "score"
    broadcast_rows, joined_rows = (
        collect_sorted_rows(
            score_texts(documents(spark, texts), model, broadcast_words=limit), *columns
        )
        for limit in (10_000, 3)
    )
    assert [row[1:4] for row in joined_rows] == compute_baseline_stats(
        texts[:25], texts
    )
    assert [row[4] for row in joined_rows] == pytest.approx(
        [row[4] for row in broadcast_rows]
    )


def test_empty_training_set_gives_finite_scores(spark):
    scored_df = score_texts(
        documents(spark, [None, "a b"]), train_class_model(documents(spark, []))
    )
    rows = collect_sorted_rows(scored_df, "n_tokens", "n_known", "base_score", "score")
    assert [row[:3] for row in rows] == compute_baseline_stats([], [None, "a b"])
    assert all(-100 < row[3] < 0 for row in rows)


def test_sample_counts_are_exact_and_model_beats_baseline_on_held_out_texts(
    spark, sample_dir
):
    texts = dict(sorted(load_sample_texts(sample_dir).items()))
    train_texts = [
        text for doc_id, text in texts.items() if zlib.crc32(str(doc_id).encode()) % 10
    ]
    result_pdf = jobs.lm_scoring(spark, sample_dir).orderBy("doc_id").toPandas()
    stats = list(zip(result_pdf.n_tokens, result_pdf.n_known, result_pdf.base_score))
    assert stats == compute_baseline_stats(train_texts, texts.values())
    assert set(result_pdf.train_tokens) == {
        result_pdf.n_tokens[~result_pdf.held_out].sum()
    }
    held_out_pdf = result_pdf[result_pdf.held_out]
    assert (
        held_out_pdf.score - held_out_pdf.base_score
    ).sum() / held_out_pdf.n_tokens.sum() > 0.1
