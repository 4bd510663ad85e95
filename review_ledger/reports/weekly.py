"""The four tables of the weekly report.

Each accepts one or more report dates, where a date's week is the seven days before it. Only
reviews with a matching reviewer account are included, and reviews are not deduplicated. With
`distinct_addons`, the reported counts are of distinct add-ons instead of reviews.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    isnotnull,
    isnull,
    lead,
    lit,
    when,
    zeroifnull,
)

from review_ledger.functions.bands import DEFAULT_BANDS, RiskBands
from review_ledger.functions.dates import quarter_start
from review_ledger.functions.measures import (
    MIN_REVIEWS,
    average_risk,
    reviewer_group,
    sum_if,
    total_risk,
)
from review_ledger.operators.accounts import (
    sum_by_reviewer_group,
    with_accounts,
    with_staff_flag,
)
from review_ledger.operators.periods import (
    Period,
    ReportDates,
    join_periods,
    quarter_periods,
    weeks,
    filter_to_period_range,
)
from review_ledger.operators.tallies import to_metrics, sums


def weekly_contributions(
    reviews: DataFrame,
    reviewers: DataFrame,
    as_of: ReportDates,
    *,
    min_reviews: int = MIN_REVIEWS,
    distinct_addons: bool = False,
) -> DataFrame:
    """Return weekly risk, points and counts for reviewers with at least `min_reviews` reviews.

    The threshold always applies to the number of reviews. With `distinct_addons`, that number is
    returned as `review_count`.
    """
    qualifying_totals = (
        get_weekly_metrics(reviews, as_of)
        .groupBy("as_of", "reviewer_id")
        .agg(*sums(), _addons_reviewed_column(distinct_addons))
        .filter(col("review_count") >= min_reviews)
    )
    return with_accounts(qualifying_totals, reviewers).select(
        "as_of",
        "reviewer_id",
        "name",
        "is_staff",
        total_risk(),
        average_risk(),
        "points",
        *(["review_count"] if distinct_addons else []),
        "addons_reviewed",
    )


def volunteer_ratio(
    reviews: DataFrame,
    reviewers: DataFrame,
    as_of: ReportDates,
    *,
    distinct_addons: bool = False,
) -> DataFrame:
    """Return weekly risk and counts for staff and for volunteers."""
    return (
        _with_staff_flag(
            get_weekly_metrics(reviews, as_of), reviewers, distinct_addons, "as_of"
        )
        .groupBy("as_of", reviewer_group())
        .agg(*sums(), _addons_reviewed_column(distinct_addons))
        .select(
            "as_of", "reviewer_group", total_risk(), average_risk(), "addons_reviewed"
        )
    )


def risk_profile(
    reviews: DataFrame,
    reviewers: DataFrame,
    as_of: ReportDates,
    *,
    bands: RiskBands = DEFAULT_BANDS,
    distinct_addons: bool = False,
) -> DataFrame:
    """Return weekly counts per risk category, for all reviewers and for volunteers."""
    weekly_metrics = get_weekly_metrics(reviews, as_of).withColumn(
        "band_no", bands.band_no()
    )
    flagged_metrics = _with_staff_flag(
        weekly_metrics, reviewers, distinct_addons, "as_of", "band_no"
    )
    return count_by_risk_band(flagged_metrics, bands, distinct_addons)


def quarterly_contributions(
    reviews: DataFrame,
    reviewers: DataFrame,
    as_of: ReportDates,
    *,
    to_date: bool = False,
    distinct_addons: bool = False,
) -> DataFrame:
    """Return each reviewer's points and counts for the calendar quarter of each report date.

    `to_date` stops at the day before the report date, so a regenerated report excludes later
    reviews. With `distinct_addons`, the number of reviews is returned as `review_count`.
    """
    periods = quarter_periods(as_of, to_date=to_date)
    aggregate_fn = _aggregate_quarter_to_date if to_date else _aggregate_full_quarters
    return aggregate_fn(
        to_metrics(reviews), reviewers, periods, distinct_addons
    ).select(
        "as_of",
        "reviewer_id",
        "name",
        "points",
        *(["review_count"] if distinct_addons else []),
        "addons_reviewed",
    )


def get_weekly_metrics(reviews: DataFrame, as_of: ReportDates) -> DataFrame:
    """Return per-review metrics for each report date's week, tagged with that `as_of`."""
    return to_metrics(join_periods(reviews, weeks(as_of)))


def count_by_risk_band(
    tallies: DataFrame, bands: RiskBands, distinct_addons: bool = False
) -> DataFrame:
    """Build the risk profile from metric rows with `as_of`, `band_no` and `is_staff` columns."""
    is_volunteer = ~col("is_staff")
    if distinct_addons:
        total_count = count_distinct("addon_id")
        volunteer_count = count_distinct(when(is_volunteer, col("addon_id")))
    else:
        total_count = F.sum("review_count")
        volunteer_count = sum_if(is_volunteer, "review_count")
    return (
        tallies.groupBy("as_of", "band_no")
        .agg(total_count.alias("all_reviewers"), volunteer_count.alias("volunteers"))
        .withColumn("risk_category", bands.category())
        .select("as_of", "band_no", "risk_category", "all_reviewers", "volunteers")
    )


def _with_staff_flag(
    tallies: DataFrame, reviewers: DataFrame, distinct_addons: bool, *keys: str
) -> DataFrame:
    """Add `is_staff`, and pre-aggregate unless `addon_id` is still needed for distinct counts."""
    if distinct_addons:
        return with_staff_flag(tallies, reviewers)
    return sum_by_reviewer_group(tallies, reviewers, *keys)


def _addons_reviewed_column(distinct_addons: bool) -> Column:
    count = count_distinct("addon_id") if distinct_addons else F.sum("review_count")
    return count.alias("addons_reviewed")


def _aggregate_full_quarters(
    tallies: DataFrame,
    reviewers: DataFrame,
    periods: list[Period],
    distinct_addons: bool,
) -> DataFrame:
    """Aggregate each full quarter once, then join the totals to each of its report dates."""
    totals = (
        filter_to_period_range(tallies, periods)
        .groupBy(quarter_start("reviewed_at").alias("quarter_start"), "reviewer_id")
        .agg(*sums(), _addons_reviewed_column(distinct_addons))
    )
    return join_periods(with_accounts(totals, reviewers), periods, time="quarter_start")


def _aggregate_quarter_to_date(
    tallies: DataFrame,
    reviewers: DataFrame,
    periods: list[Period],
    distinct_addons: bool,
) -> DataFrame:
    """Compute quarter-to-date totals without replicating reviews for every later report date.

    Each review is assigned to one `step`, the first report date that includes it. Each add-on is
    counted at the first step of the quarter in which the reviewer reviewed it. Running totals are
    then forward-filled from each step until the reviewer's next one.
    """
    previous_ends = [date.min, *(period.end for period in periods)]
    step_periods = [
        p._replace(start=max(p.start, end)) for p, end in zip(periods, previous_ends)
    ]
    step_metrics = join_periods(tallies, step_periods).withColumnRenamed(
        "as_of", "step"
    )

    increments = step_metrics.select("reviewer_id", "step", "points", "review_count")
    if distinct_addons:
        first_seen = (
            step_metrics.filter(isnotnull("addon_id"))
            .groupBy("reviewer_id", "addon_id", quarter_start("step"))
            .agg(F.min("step").alias("step"))
            .select("reviewer_id", "step", lit(1).alias("addons_reviewed"))
        )
        increments = increments.unionByName(first_seen, allowMissingColumns=True)
    else:
        increments = increments.withColumn("addons_reviewed", col("review_count"))

    metric_columns = ("points", "review_count", "addons_reviewed")
    step_totals = increments.groupBy("reviewer_id", "step").agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in metric_columns)
    )
    quarter_window = Window.partitionBy("reviewer_id", quarter_start("step")).orderBy(
        "step"
    )
    running_totals = with_accounts(step_totals, reviewers).withColumns(
        {name: F.sum(name).over(quarter_window) for name in metric_columns}
        | {"next_step": lead("step").over(quarter_window)}
    )
    inclusive_periods = [
        period._replace(end=period.as_of + timedelta(days=1)) for period in periods
    ]
    return join_periods(running_totals, inclusive_periods, time="step").filter(
        isnull("next_step") | (col("as_of") < col("next_step"))
    )
