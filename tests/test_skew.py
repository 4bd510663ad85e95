"""Test that skew-aware operators return the same results as standard joins and windows."""

import random
from datetime import datetime, timedelta
from itertools import accumulate, pairwise

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import col, lag, lead, lit, spark_partition_id, when

from review_ledger.operators.joins import (
    SkewedKey,
    fits_broadcast,
    interval_join,
    lookup_join,
)
from review_ledger.operators.neighbours import with_next, with_previous
from tests.event_log import observed
from tests.support import (
    NO_BROADCAST,
    make_df,
    get_physical_plan,
    collect_sorted_rows,
    settings,
)

NO_BROADCAST_OR_COALESCE = NO_BROADCAST | {
    "spark.sql.adaptive.coalescePartitions.enabled": "false"
}


def generate_skewed_timestamps(seed, count):
    """Return ascending timestamps starting in 1969, with gaps from a microsecond to months."""
    rng = random.Random(seed)
    gaps = (
        timedelta(microseconds=int(10 ** rng.uniform(0, 13))) for _ in range(count - 1)
    )
    return list(accumulate(gaps, initial=datetime(1969, 12, 31)))


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 1 and another third have a null key."""
    key = when(col("id") < 3000, 1).when(col("id") >= 6000, col("id"))
    return spark.range(9000).withColumn("key", key)


@pytest.fixture
def table(spark):
    return spark.range(0, 7000).selectExpr("id AS key", "-id AS value")


@pytest.mark.usefixtures("either_join")
@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_join_matches_standard_join(skewed, table, how):
    joined = lookup_join(skewed, table, ["key"], spread_by=["id"], how=how)
    assert collect_sorted_rows(joined) == collect_sorted_rows(
        skewed.join(table, "key", how)
    )


def test_lookup_join_spreads_hot_and_null_keys_across_partitions(spark, skewed, table):
    with settings(spark, NO_BROADCAST_OR_COALESCE):
        joined = lookup_join(skewed, table, ["key"], spread_by=["id"], how="left")
        assert "BroadcastExchange" not in get_physical_plan(joined)
        partition_counts = (
            joined.withColumn("task", spark_partition_id()).groupBy("task").count()
        )
        assert max(collect_sorted_rows(partition_counts, "count")) < (3000,)


def test_hot_key_detection_is_cached_across_joins(spark, skewed, table):
    with settings(spark, NO_BROADCAST):
        lookup_join(skewed, table, ["key"], spread_by=["id"])
        with observed(spark) as metrics:
            lookup_join(skewed, table.filter("value < 0"), ["key"], spread_by=["id"])
    assert metrics.rows_read == 0


def test_prepartitioned_rows_are_shuffled_only_for_first_join(spark, skewed, table):
    small_table = table.filter("key < 10")
    with settings(spark, NO_BROADCAST), SkewedKey(skewed, ["key"], ["id"]).laid_out(
        10
    ) as join:
        assert collect_sorted_rows(join(small_table)) == collect_sorted_rows(
            skewed.join(small_table, "key")
        )
        with observed(spark) as metrics:
            assert (
                len(collect_sorted_rows(join(small_table.withColumn("value", lit(0)))))
                == 3000
            )
    assert metrics.rows_shuffled < 100


def test_fits_broadcast_respects_session_threshold(spark, table):
    assert fits_broadcast(table)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1KB"}):
        assert not fits_broadcast(table)


@pytest.mark.usefixtures("either_join")
def test_interval_join_matches_nested_loop_join(spark):
    intervals, points = [], [(None, datetime(2024, 1, 1)), (1, None), (1, datetime.max)]
    for key, count in ((1, 150), (2, 5), (3, 1)):
        bounds = generate_skewed_timestamps(key, count)
        spans = list(pairwise([*bounds, None]))
        del spans[1::3]
        intervals += [(key, *span) for span in spans]
        points += [
            (key, t + offset * timedelta.resolution)
            for t in bounds
            for offset in (-1, 0, 1)
        ]

    joined = interval_join(
        make_df(spark, "key int, time timestamp_ntz", points),
        make_df(
            spark,
            "key int, valid_from timestamp_ntz, valid_to timestamp_ntz",
            intervals,
        ),
        "key",
        "time",
        spread_by=["time"],
    )
    assert collect_sorted_rows(joined, "key", "time", "valid_from") == sorted(
        (key, time, start)
        for key, time in points
        for interval_key, start, end in intervals
        if key == interval_key
        and time
        and start <= time
        and (end is None or time < end)
    )


@pytest.mark.parametrize(("split", "plain"), [(with_previous, lag), (with_next, lead)])
def test_previous_and_next_match_lag_and_lead(spark, split, plain):
    timestamps = generate_skewed_timestamps(5, 90)
    rows = [
        (key, time, n % 4 or None)
        for key in (1, 2, None)
        for n, time in enumerate(timestamps)
    ]
    df = make_df(spark, "key int, time timestamp_ntz, value int", rows)
    key_window = Window.partitionBy("key").orderBy("time")
    expected = df.withColumn("other", plain("value").over(key_window))
    assert collect_sorted_rows(
        split(df, ["key"], "time", "value", "other")
    ) == collect_sorted_rows(expected)
