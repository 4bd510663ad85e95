"""Risk score distributions by custom band, by reviewer and by quarter."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    inline,
    isnotnull,
    isnull,
    lit,
    log2,
    percentile_approx,
    sequence,
    signum,
    when,
)

from review_ledger.functions.dates import quarter_start
from review_ledger.functions.measures import average_risk
from review_ledger.operators.accounts import with_staff_flag
from review_ledger.operators.joins import SkewedKey, lookup_join
from review_ledger.operators.periods import ReportDates, join_periods, weeks
from review_ledger.sources.files import materialize

_PERCENTILES = {"median_risk": 50, "p90_risk": 90}

# Bound on the absolute index that `_log_bucket` returns for any decimal(12,2).
_MAX_BUCKET_INDEX = 133


def risk_profile_by_scheme(
    reviews: DataFrame, reviewers: DataFrame, risk_bands: DataFrame, as_of: ReportDates
) -> DataFrame:
    """Count each week's reviews and distinct add-ons per band in `risk_bands`.

    A band covers [`min_risk`, `max_risk`), where a null limit means unbounded. Bands may overlap
    or leave gaps. The range join is bucketed by risk score, so each review is compared only with
    the bands near its score.
    """
    first_bucket = coalesce(_log_bucket("min_risk"), lit(-_MAX_BUCKET_INDEX))
    last_bucket = coalesce(_log_bucket("max_risk"), lit(_MAX_BUCKET_INDEX))
    buckets = explode(sequence(first_bucket, last_bucket)).alias("cell")
    band_buckets = risk_bands.select("band_id", "min_risk", "max_risk", buckets)
    scored_reviews = reviews.filter(isnotnull("risk")).withColumn(
        "cell", _log_bucket("risk")
    )
    weekly_reviews = with_staff_flag(
        join_periods(scored_reviews, weeks(as_of)), reviewers
    )
    addon_counts = (
        SkewedKey(scored_reviews, ["cell"], spread_by=["review_id"])
        .join(
            weekly_reviews,
            band_buckets,
            table_rows=risk_bands.count() * (2 * _MAX_BUCKET_INDEX + 1),
        )
        .filter(isnull("min_risk") | (col("risk") >= col("min_risk")))
        .filter(isnull("max_risk") | (col("risk") < col("max_risk")))
        .groupBy("as_of", "band_id", "addon_id")
        .agg(
            count("*").alias("everyone"), count_if(~col("is_staff")).alias("volunteers")
        )
    )
    count_exprs = {
        "all_reviewers": F.sum("everyone"),
        "volunteers": F.sum("volunteers"),
        "all_addons": count("addon_id"),
        "volunteer_addons": count_if(isnotnull("addon_id") & (col("volunteers") > 0)),
    }
    return (
        addon_counts.groupBy("as_of", "band_id")
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
        .join(risk_bands, "band_id")
        .select("as_of", "band_id", "scheme", "band_no", "risk_category", *count_exprs)
    )


def reviewer_risk_percentiles(reviews: DataFrame, reviewers: DataFrame) -> DataFrame:
    """Return each reviewer's mean, exact median, exact 90th percentile and maximum risk.

    Percentiles use the nearest-rank method, so they are always observed scores. The first pass
    builds a coarse histogram to find the bucket containing each rank, and the second counts only
    the scores in those buckets. This avoids sorting a high-volume account's reviews in one task.
    """
    scored_reviews = reviews.filter(isnotnull("risk")).withColumn(
        "cell", _log_bucket("risk")
    )
    reviewer_window = Window.partitionBy("reviewer_id")
    histogram = (
        scored_reviews.groupBy("reviewer_id", "cell")
        .agg(
            count("*").alias("count"),
            F.sum("risk").alias("sum"),
            F.max("risk").alias("max"),
        )
        .withColumns(
            {
                "scored_count": F.sum("count").over(reviewer_window),
                "risk_sum": F.sum("sum").over(reviewer_window),
                "max_risk": F.max("max").over(reviewer_window),
            }
        )
        .withColumn("percent", explode(lit(list(_PERCENTILES.values()))))
        .withColumn("rank", ceil(col("scored_count") * col("percent") / 100))
    )
    target_buckets = materialize(
        _find_row_at_rank(histogram, "cell").drop("count", "sum", "max"), "rank-cells"
    )

    target_ranks = target_buckets.select("reviewer_id", "cell", "percent", "rank")
    score_counts = (
        lookup_join(
            scored_reviews,
            target_ranks,
            ["reviewer_id", "cell"],
            spread_by=["review_id"],
        )
        .groupBy("reviewer_id", "percent", "rank", "risk")
        .count()
    )
    percentile_exprs = [
        F.max(when(col("percent") == percent, col("risk"))).alias(name)
        for name, percent in _PERCENTILES.items()
    ]
    return (
        _find_row_at_rank(score_counts, "risk")
        .join(target_buckets, ["reviewer_id", "percent"])
        .join(reviewers, "reviewer_id")
        .groupBy("reviewer_id", "scored_count", "risk_sum", "max_risk")
        .agg(*percentile_exprs)
        .select(
            "reviewer_id", "scored_count", average_risk(), *_PERCENTILES, "max_risk"
        )
    )


def approx_risk_cutoffs(
    reviews: DataFrame,
    percents: Sequence[int] = (50, 75, 90, 99),
    *,
    rank_error: float = 0.0005
) -> DataFrame:
    """Return approximate risk percentiles per quarter, using bounded-size quantile sketches.

    Each cutoff is an observed score with a relative rank error of at most `rank_error`.
    """
    quantiles = [percent / 100 for percent in percents]
    return (
        reviews.dropna(subset=["risk", "reviewed_at"])
        .groupBy(quarter_start("reviewed_at").alias("quarter_start"))
        .agg(
            count("*").alias("scored_count"),
            percentile_approx("risk", quantiles, round(1 / rank_error)).alias("cutoff"),
        )
        .withColumn("pct", lit(list(percents)))
        .select("quarter_start", "scored_count", inline(arrays_zip("pct", "cutoff")))
        .select("quarter_start", "pct", "scored_count", "cutoff")
    )


def _find_row_at_rank(counts: DataFrame, order_column: str) -> DataFrame:
    """Return the histogram row containing `rank` for each reviewer and percentile.

    The returned `rank` is relative to the start of that row.
    """
    window = Window.partitionBy("reviewer_id", "percent").orderBy(order_column)
    preceding_count = F.sum("count").over(window) - col("count")
    relative_ranks = counts.withColumn("rank", col("rank") - preceding_count)
    return relative_ranks.filter(col("rank").between(1, col("count")))


def _log_bucket(risk_column: str) -> Column:
    """Return a score's bucket index on a logarithmic scale with four buckets per doubling."""
    score = col(risk_column).cast("double")
    return floor(signum(score) * log2(F.abs(score) + 1) * 4)
