import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from pyspark.sql.functions import col

from review_ledger.llm.common.arrays import RankedBits, intersection_sizes, segment_sums
from review_ledger.llm.common.components import connected_components
from review_ledger.llm.common.counts import compute_count_thresholds
from review_ledger.llm.common.id_filter import IdFilter
from review_ledger.llm.common.tasks import with_computed_columns
from review_ledger.llm.common.words import Words
from tests.llm.corpus import edge_case_text, brute_force_components, documents
from tests.support import make_df, collect_sorted_rows


@settings(deadline=None, derandomize=True)
@given(strategies.lists(strategies.none() | edge_case_text, min_size=1))
def test_words_match_whitespace_split_and_hash_without_collisions(texts):
    words = Words.of(pa.array(["cut off", *texts], pa.string())[1:])
    expected = [(text or "").encode().lower().split() for text in texts]
    flat_words = [word.decode() for text_words in expected for word in text_words]
    assert words.counts.tolist() == [len(text_words) for text_words in expected]
    assert words.strings(np.arange(len(flat_words))) == flat_words
    assert (
        len(set(zip(flat_words, words.hashes())))
        == len(set(flat_words))
        == len(set(words.hashes()))
    )


def test_empty_segments_sum_to_zero():
    assert segment_sums(np.array([1, 2, 3]), np.array([0, 0, 2, 2, 3, 3])).tolist() == [
        0,
        3,
        0,
        3,
        0,
    ]


def test_ranked_bits_returns_rank_of_set_bits():
    bits = RankedBits.of(np.array([0, 63, 64, 200]), 201)
    assert bits.rank(np.array([200, 64, 1, 63, 0, 199])).tolist() == [
        3,
        2,
        -1,
        1,
        0,
        -1,
    ]


def test_intersection_sizes_span_multiple_matrix_products_and_ignore_duplicates():
    rng = np.random.default_rng(1)
    values = rng.integers(0, 6000, 30_000)
    set_ids = rng.integers(0, 5, 30_000)
    sets = [set(values[set_ids == set_id]) for set_id in range(6)]
    expected = [[len(a & b) for a in sets] for b in sets]
    assert intersection_sizes(values, set_ids, 6).tolist() == expected


def test_batches_respect_byte_limit_except_for_oversized_row(spark):
    def compute_batch_bytes(texts):
        return [[sum(len(text or "") for text in texts.to_pylist())] * len(texts)]

    docs = documents(spark, ["x" * 300] * 30 + [None, "x" * 5000]).coalesce(1)
    sizes = collect_sorted_rows(
        with_computed_columns(docs, compute_batch_bytes, ["text"], "size int", 1000),
        "size",
    )
    assert len(sizes) == 32
    assert sizes[-1] == (5000,) and sizes[-2] <= (1000,)


def test_preserves_session_arrow_batch_limit(spark):
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    for configured, expected in ((None, str(4 << 20)), ("1000", "1000")):
        session = spark.newSession()
        if configured:
            session.conf.set(config_key, configured)
        with_computed_columns(
            session.range(1), lambda ids: [ids], ["id"], "copy bigint"
        )
        assert session.conf.get(config_key) == expected


def test_filter_on_computed_column_does_not_reevaluate_udf(spark):
    result_df = with_computed_columns(
        documents(spark, ["a"]), lambda texts: [texts], ["text"], "copy string"
    )
    plan = (
        result_df.filter("copy = 'a'")._jdf.queryExecution().optimizedPlan().toString()
    )
    assert len(re.findall("EvalPython", plan)) == 1


def test_count_thresholds_exclude_all_ties_at_cutoff(spark):
    counts_df = make_df(spark, "n bigint", [(9,), (5,), (5,), (1,)])
    assert compute_count_thresholds(counts_df, 0, 1, 2, 3, 4) == [10, 6, 6, 2, 1]


def test_id_filter_has_no_false_negatives_and_few_false_positives(spark):
    ids_df = spark.range(-5000, 5000)
    flagged_df = IdFilter(ids_df.filter("id % 50 = 0")).mark(
        ids_df, col("id"), "passed"
    )
    assert flagged_df.filter("id % 50 = 0 AND NOT passed").isEmpty()
    assert flagged_df.filter("passed").count() < 600


@pytest.mark.usefixtures("either_join")
def test_connected_components_on_shuffled_path_star_and_single_edge(spark):
    path = random.Random(2).sample(range(100, 140), 40)
    pairs = [*zip(path, path[1:]), *((99, leaf) for leaf in range(-5, 60)), (200, 201)]
    edges = {(max(pair), min(pair)) for pair in pairs}
    nodes = {node for edge in edges for node in edge}
    expected = brute_force_components(
        nodes, lambda a, b: (max(a, b), min(a, b)) in edges
    )
    components_df = connected_components(
        make_df(spark, "id bigint, parent bigint", edges)
    )
    assert collect_sorted_rows(components_df) == [
        (node, root) for node, root, _ in expected if node != root
    ]
