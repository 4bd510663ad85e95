"""Approximate distinct add-on counts for any period, from stored daily HyperLogLog sketches."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    to_date,
)

from review_ledger.functions.dates import month_start
from review_ledger.functions.measures import reviewer_group
from review_ledger.maintenance.history import get_incremental_reviews
from review_ledger.operators.accounts import with_staff_flag
from review_ledger.operators.periods import (
    ReportDates,
    distinct_dates,
    join_periods,
    quarter_periods,
    weeks,
)
from review_ledger.sources.store import TableStore, StoredTable

# 2**14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
_SKETCH_BITS = 14

_SUMMARIES_TABLE = StoredTable(
    "daily_addon_sketches",
    "review_date date, reviewer_group string, review_count bigint, addons binary, month date",
    partition_by="month",
)


def store_daily_summaries(
    reviews: DataFrame,
    reviewers: DataFrame,
    path: str,
    *,
    until: datetime | None = None
) -> None:
    """Store a review count and a sketch of add-on IDs for each day and reviewer group.

    Only reviews recorded since the last call are sketched and merged into the daily summaries.
    Reviewer groups are assigned from `reviewers` at load time. Pass `until` if the source is
    still being written.
    """
    store = TableStore(reviews.sparkSession, path)
    new_reviews = get_incremental_reviews(store, reviews, until)
    if new_reviews is None:
        return
    summaries = (
        with_staff_flag(new_reviews.filter(isnotnull("reviewed_at")), reviewers)
        .groupBy(to_date("reviewed_at").alias("review_date"), reviewer_group())
        .agg(
            count("*").alias("review_count"),
            hll_sketch_agg("addon_id", _SKETCH_BITS).alias("addons"),
        )
        .withColumn("month", month_start("review_date"))
    )

    def merge_summaries(stored: DataFrame, incoming: DataFrame) -> DataFrame:
        grouped = stored.unionByName(incoming).groupBy(
            "month", "review_date", "reviewer_group"
        )
        return grouped.agg(*_sketch_merge_aggregates())

    store.merge(_SUMMARIES_TABLE, summaries, merge_summaries)
    store.commit()


def estimate_addons_reviewed(
    spark: SparkSession, path: str, as_of: ReportDates
) -> DataFrame:
    """Count reviews and estimate distinct add-ons for the `week` and `quarter` up to each date.

    Returns rows for staff, volunteers and an `All` rollup. Only the daily summaries are read.
    """
    summaries = TableStore(spark, path).read(_SUMMARIES_TABLE)
    report_dates = distinct_dates(as_of)
    week_summaries, quarter_summaries = (
        join_periods(summaries, periods, "review_date").withColumn(
            "period_kind", lit(kind)
        )
        for kind, periods in (
            ("week", weeks(report_dates)),
            ("quarter", quarter_periods(report_dates, to_date=True)),
        )
    )
    group_keys = ["as_of", "period_kind", "reviewer_group"]
    return (
        week_summaries.unionByName(quarter_summaries)
        .groupBy(*group_keys)
        .agg(*_sketch_merge_aggregates())
        .withColumn("reviewer_group", explode(array("reviewer_group", lit("All"))))
        .groupBy(*group_keys)
        .agg(*_sketch_merge_aggregates())
        .select(
            *group_keys,
            "review_count",
            hll_sketch_estimate("addons").alias("addon_estimate")
        )
    )


def _sketch_merge_aggregates() -> list[Column]:
    return [
        F.sum("review_count").alias("review_count"),
        hll_union_agg("addons").alias("addons"),
    ]
