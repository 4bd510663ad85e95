import random

import pytest

from review_ledger.llm import jobs
from review_ledger.llm.jaccard_join import Banding, drop_near_duplicates, jaccard_join
from tests.event_log import observed
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    brute_force_components,
    documents,
    generate_text,
    load_sample_texts,
)
from tests.support import NO_BROADCAST, make_df, collect_sorted_rows, settings


def brute_force_jaccard_clusters(texts):
    def hash_ngrams(text):
        words = (text or "").encode().lower().split()
        return {
            hash(tuple(words[i : i + 5]))
            for i in range(max(len(words) - 4, bool(words)))
        }

    def is_near_duplicate(a, b):
        if not 0 < 4 * len(ngram_sets[a]) <= 5 * len(ngram_sets[b]):
            return False
        overlap = len(ngram_sets[a] & ngram_sets[b])
        return 5 * overlap >= 4 * (len(ngram_sets[a]) + len(ngram_sets[b]) - overlap)

    ngram_sets = {doc_id: hash_ngrams(text) for doc_id, text in texts.items()}
    return brute_force_components(ngram_sets, is_near_duplicate)


def test_sample_matches_brute_force(spark, sample_dir):
    result = collect_sorted_rows(
        jobs.ngram_jaccard_join(spark, sample_dir), "doc_id", "class_id", "n_links"
    )
    assert result == brute_force_jaccard_clusters(load_sample_texts(sample_dir))


@pytest.mark.parametrize(("block_rows", "options"), [(512, {}), (12, NO_BROADCAST)])
def test_large_clusters_chains_and_short_texts_match_brute_force(
    spark, block_rows, options
):
    rng = random.Random(5)
    words = generate_text(400, 1).split()
    variants = [
        [w if rng.random() > 0.012 else f"x{n}" for w in words[:150]]
        for n in range(120)
    ]
    chain = [words[200 + start : 300 + start] for start in range(0, 100, 7)]
    texts = [" ".join(text) for text in variants + variants[:30] + chain]
    texts += [
        None,
        None,
        "",
        " ",
        "one",
        "ONE\n",
        "one two",
        "a a a a a a",
        "a a a a a a a a",
    ]
    rng.shuffle(texts)
    with settings(spark, options):
        result = jaccard_join(documents(spark, texts), block_rows=block_rows)
        result = collect_sorted_rows(result, "doc_id", "class_id", "n_links")
    assert result == brute_force_jaccard_clusters(dict(enumerate(texts)))


def test_texts_sharing_only_a_passage_are_not_replicated_across_tiles(spark):
    passage = generate_text(30, 0)
    texts = [f"{passage} {generate_text(8, seed)}" for seed in range(1, 900)]
    texts += [passage, f"{passage} and so on", *(f"{text} more" for text in texts[:5])]
    with observed(spark) as metrics:
        result = jaccard_join(documents(spark, texts), block_rows=4)
        result = collect_sorted_rows(result, "doc_id", "class_id", "n_links")
    assert result == brute_force_jaccard_clusters(dict(enumerate(texts)))
    # Tiling would replicate each text about 300 times.
    assert metrics.rows_shuffled < 120 * len(texts)


def test_matches_pairs_at_threshold_but_not_below(spark):
    def make_pair(seed, shared_ngrams):
        words = generate_text(104, seed).split()
        return [" ".join(words), " ".join(words[: shared_ngrams + 4])]

    texts = [
        text
        for seed in range(300)
        for text in make_pair(seed, 80 if seed < 200 else 79)
    ]
    link_counts = collect_sorted_rows(
        jaccard_join(documents(spark, texts)), "doc_id", "n_links"
    )
    assert [n for _, n in link_counts] == [1] * 400 + [0] * 200


def test_duplicate_id_with_different_texts_matches_on_only_one(spark):
    first = generate_text(100, 1)
    second = generate_text(100, 2)
    rows = [(1, first), (1, second), (2, first + " more"), (3, second + " more")]
    result = collect_sorted_rows(
        jaccard_join(make_df(spark, DOCUMENTS_SCHEMA, rows)),
        "doc_id",
        "class_id",
        "n_links",
    )
    assert result in (
        [(1, 1, 1), (2, 1, 1), (3, 3, 0)],
        [(1, 1, 1), (2, 2, 0), (3, 1, 1)],
    )


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark):
    text = generate_text(100, 1)
    other_text = generate_text(100, 2)
    rows = [
        (3, text),
        (3, text),
        (4, text + " more"),
        (9, other_text),
        (None, text),
        (None, text),
    ]
    deduped_df = drop_near_duplicates(make_df(spark, DOCUMENTS_SCHEMA, rows))
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == [
        (None, text),
        (None, text),
        (3, text),
        (9, other_text),
    ]


@pytest.mark.parametrize(
    ("threshold", "recall"), [(0.5, 0.9), (0.8, 0.9999), (0.95, 0.99)]
)
def test_banding_maximizes_rows_and_minimizes_bands_for_target_recall(
    threshold, recall
):
    banding = Banding.for_recall(threshold, recall, 192)
    assert banding.bands * banding.rows <= 192
    assert banding.recall(threshold) >= recall
    assert Banding(banding.bands - 1, banding.rows).recall(threshold) < recall
    assert (
        Banding(192 // (banding.rows + 1), banding.rows + 1).recall(threshold) < recall
    )


def test_rejects_unreachable_recall():
    with pytest.raises(ValueError, match="cannot reach"):
        Banding.for_recall(0.1, 0.999, 8)
