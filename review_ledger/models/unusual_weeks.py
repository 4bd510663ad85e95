"""Detect weeks in which a reviewer deviates from both their own baseline and their peers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    avg,
    coalesce,
    col,
    exp,
    greatest,
    inline,
    lit,
    median,
    percentile,
    pi,
    rint,
    signum,
    sinh,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from review_ledger.functions.dates import is_epoch_date, start_of_week
from review_ledger.functions.measures import reviewer_group
from review_ledger.operators.accounts import with_accounts
from review_ledger.operators.joins import lookup_join
from review_ledger.sources.files import materialize

_PEER_GROUP_KEYS = ["week_start", "reviewer_group"]

# Interquartile range (IQR) of a normal distribution, in standard deviations. Its median absolute
# deviation is half this value.
_NORMAL_IQR = 1.349

# With this many weeks or fewer, a reviewer's own baseline is unreliable and gets zero weight.
_BASELINE_PRIOR_WEEKS = 2


def unusual_reviewer_weeks(
    reviews: DataFrame,
    reviewers: DataFrame,
    *,
    own_limit: float = 3.5,
    peer_limit: float = 2.0,
) -> DataFrame:
    """Return one row per anomalous combination of Monday-to-Sunday week, reviewer and `measure`.

    The measures are `pace` (review count), `points` (per review) and `risk` (the typical score).
    `own_score` is a robust z-score against the reviewer's median week, and `peer_score` is one
    against their group's median in the same week. A week is flagged only if both reach their
    thresholds in the same direction, which excludes consistently fast reviewers and group-wide
    spikes.

    Every week with at least one review is scored. The fewer weeks a reviewer has, the more their
    baseline is shrunk towards that of their peers.
    """
    weeks = materialize(_aggregate_reviewer_weeks(reviews, reviewers), "reviewer-weeks")
    measures = (
        weeks.select("*", inline("measures")).drop("measures").dropna(subset="level")
    )
    quartiles = [0.25, 0.5, 0.75]
    peer_stats = measures.groupBy(*_PEER_GROUP_KEYS, "measure").agg(
        percentile("level", quartiles).alias("peer_quartiles"),
        try_divide(F.sum("scatter"), F.sum(col("sample_size") - 1)).alias(
            "review_variance"
        ),
    )
    with_peer_stats = lookup_join(
        measures,
        materialize(peer_stats, "peers"),
        [*_PEER_GROUP_KEYS, "measure"],
        spread_by=["reviewer_id"],
    )

    # Compute baselines relative to the weekly peer median to remove group-wide effects.
    peer_diff = col("level") - col("peer_quartiles")[1]
    reviewer_window = Window.partitionBy("reviewer_id", "measure")
    with_baselines = with_peer_stats.withColumns(
        {
            "own_lead": median(peer_diff).over(reviewer_window),
            "own_level": median("level").over(reviewer_window),
            "active_weeks": F.count("*").over(reviewer_window),
        }
    ).withColumn(
        "own_deviation",
        median(F.abs(peer_diff - col("own_lead"))).over(reviewer_window),
    )

    own_weight = greatest(
        1 - (_BASELINE_PRIOR_WEEKS / col("active_weeks")) ** 2, lit(0.0)
    )
    peer_iqr = col("peer_quartiles")[2] - col("peer_quartiles")[0]
    own_iqr = own_weight * 2 * col("own_deviation") + (1 - own_weight) * peer_iqr
    # Correct for sampling error: the median of n weeks has pi / (2n) times their variance.
    correction = sqrt(1 + own_weight**2 * pi() / (2 * col("active_weeks")))
    own_score = (
        _robust_z_score(peer_diff - own_weight * col("own_lead"), own_iqr) / correction
    )
    peer_score = _robust_z_score(peer_diff, peer_iqr)
    flagged = with_baselines.filter(
        (F.abs(own_score) >= own_limit) & (peer_score * signum(own_score) >= peer_limit)
    )
    return with_accounts(flagged, reviewers).select(
        "week_start",
        "reviewer_id",
        "name",
        "reviewer_group",
        "review_count",
        "measure",
        when(own_score > 0, "high").otherwise("low").alias("direction"),
        when(col("measure") == "pace", col("review_count"))
        .otherwise(_to_original_scale(col("level")))
        .alias("value"),
        _to_original_scale(col("own_level")).alias("own_typical"),
        _to_original_scale(col("peer_quartiles")[1]).alias("peer_typical"),
        F.round(own_score, 1).alias("own_score"),
        F.round(peer_score, 1).alias("peer_score"),
    )


def _aggregate_reviewer_weeks(reviews: DataFrame, reviewers: DataFrame) -> DataFrame:
    """Aggregate reviews by reviewer and week, with each measure's `level` on the asinh scale.

    Levels are rounded to two decimals to keep their cardinality low, so exact quartiles need
    little memory regardless of the number of peers.
    """

    def build_measure(
        name: str, level: Column, sample_size: Column, sum_squares: Column
    ) -> Column:
        return struct(
            lit(name).alias("measure"),
            (rint(level * 100) / 100).alias("level"),
            sample_size.alias("sample_size"),
            sum_squares.alias("scatter"),
        )

    def build_mean_measure(name: str) -> Column:
        level, sample_size = asinh(name), F.count(name)
        return build_measure(
            name, avg(level), sample_size, var_pop(level) * sample_size
        )

    count = F.count("*")
    pace = build_measure("pace", asinh(count), count, lit(None))
    weeks = (
        reviews.filter(~is_epoch_date("reviewed_at"))
        .groupBy(start_of_week("reviewed_at").alias("week_start"), "reviewer_id")
        .agg(
            count.alias("review_count"),
            array(pace, build_mean_measure("points"), build_mean_measure("risk")).alias(
                "measures"
            ),
        )
    )
    return with_accounts(weeks, reviewers).select(*weeks.columns, reviewer_group())


def _to_original_scale(level: Column) -> Column:
    """Convert an asinh level back to reviews, points or risk."""
    return F.round(sinh(level), 1)


def _robust_z_score(deviation: Column, iqr: Column) -> Column:
    """Divide a deviation by an IQR-based standard deviation, floored at the standard error."""
    # The log of a Poisson count n has a variance of about 1/n. Here n is the geometric mean of
    # the observed and expected weekly counts.
    count_variance = exp(deviation / 2) / col("sample_size")
    mean_variance = coalesce("review_variance", lit(1.0)) / col("sample_size")
    std_error = sqrt(
        when(col("measure") == "pace", count_variance).otherwise(mean_variance)
    )
    return deviation / greatest(iqr / _NORMAL_IQR, std_error, lit(0.01))
