"""Report audits covering excluded reviews and late-arriving data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_diff,
    date_sub,
    greatest,
    isnotnull,
    lit,
    zeroifnull,
)

from review_ledger.functions.dates import WEEK_DAYS, quarter_start
from review_ledger.functions.measures import MIN_REVIEWS, reviewer_group, sum_if
from review_ledger.operators.accounts import sum_by_reviewer_group, staff_flag
from review_ledger.operators.joins import lookup_join
from review_ledger.operators.periods import (
    ReportDates,
    broadcast_if_small,
    create_report_dates_df,
    distinct_dates,
    join_periods,
    quarter_periods,
    run_dates,
    weeks,
)
from review_ledger.operators.tallies import to_metrics, aggregate_reviews


def report_reconciliation(
    reviews: DataFrame,
    reviewers: DataFrame,
    as_of: ReportDates,
    *,
    min_reviews: int = MIN_REVIEWS,
) -> DataFrame:
    """Reconcile the review counts for each report date's trailing week.

    Reviews without a matching reviewer account are counted as dropped. The rest are broken down
    three ways: listed or unlisted, staff or volunteer, and scored or unscored.
    """
    report_dates = distinct_dates(as_of)
    reviewer_totals = (
        aggregate_reviews(
            join_periods(reviews, weeks(report_dates)), "as_of", "reviewer_id"
        )
        .withColumn("unscored_count", col("review_count") - col("scored_count"))
        .join(reviewers.select("reviewer_id", staff_flag()), "reviewer_id", "left")
    )
    has_account = isnotnull("is_staff")
    is_listed = col("review_count") >= min_reviews
    counts = reviewer_totals.groupBy("as_of").agg(
        F.sum("review_count").alias("week_reviews"),
        sum_if(~has_account, "review_count").alias("dropped_reviews"),
        sum_if(has_account & is_listed, "review_count").alias("listed_reviews"),
        sum_if(has_account & ~is_listed, "review_count").alias("unlisted_reviews"),
        sum_if(col("is_staff"), "review_count").alias("staff_reviews"),
        sum_if(~col("is_staff"), "review_count").alias("volunteer_reviews"),
        sum_if(has_account, "scored_count").alias("scored_reviews"),
        sum_if(has_account, "unscored_count").alias("unscored_reviews"),
    )
    return (
        create_report_dates_df(reviews.sparkSession, report_dates)
        .join(counts, "as_of", "left")
        .fillna(0)
    )


def late_review_restatement(
    reviews: DataFrame,
    reviewers: DataFrame,
    report_runs: DataFrame,
    *,
    min_reviews: int = MIN_REVIEWS,
) -> DataFrame:
    """Compare each run's totals with the final totals for listed reviewers with late reviews.

    `missed_list` flags reviewers who were below `min_reviews` at run time. Final totals are
    aggregated once per week, regardless of the number of runs. Only the late-arriving reviews
    are aggregated per run.
    """
    periods = weeks(run_dates(report_runs))
    final_totals = (
        aggregate_reviews(join_periods(reviews, periods), "as_of", "reviewer_id")
        .filter(col("review_count") >= min_reviews)
        .join(reviewers, "reviewer_id", "semi")
    )
    late_candidates = join_periods(
        _filter_late_candidates(reviews, report_runs), periods
    )
    late_reviews = lookup_join(
        late_candidates, report_runs, ["as_of"], spread_by=["review_id"]
    ).filter(col("recorded_at") > col("ran_at"))
    late_totals = late_reviews.groupBy("run_id", "as_of", "reviewer_id").agg(
        count("*").alias("missed_reviews"),
        zeroifnull(F.sum("points")).alias("missed_points"),
    )
    reported_count = col("review_count") - col("missed_reviews")
    return late_totals.join(final_totals, ["as_of", "reviewer_id"]).select(
        "run_id",
        "reviewer_id",
        "as_of",
        reported_count.alias("seen_reviews"),
        col("review_count").alias("final_reviews"),
        (col("points") - col("missed_points")).alias("seen_points"),
        col("points").alias("final_points"),
        (reported_count < min_reviews).alias("missed_list"),
    )


def stale_reports(
    reviews: DataFrame, reviewers: DataFrame, report_runs: DataFrame
) -> DataFrame:
    """Count each report's weekly and quarter-to-date reviews recorded after its latest run."""
    report_dates = run_dates(report_runs)
    last_runs = report_runs.groupBy("as_of").agg(F.max("ran_at").alias("last_ran_at"))
    widest_periods = [
        min(pair)
        for pair in zip(
            weeks(report_dates), quarter_periods(report_dates, to_date=True)
        )
    ]
    late_reviews = (
        join_periods(_filter_late_candidates(reviews, report_runs), widest_periods)
        .join(broadcast_if_small(last_runs, len(report_dates)), "as_of")
        .filter(col("recorded_at") > col("last_ran_at"))
    )

    period_starts = {
        "late_in_week": date_sub("as_of", WEEK_DAYS),
        "late_in_quarter": quarter_start("as_of"),
    }
    late_counts = (
        late_reviews.groupBy("as_of", "reviewer_id")
        .agg(
            *(
                count_if(col("reviewed_at") >= start).alias(name)
                for name, start in period_starts.items()
            )
        )
        .join(reviewers, "reviewer_id", "semi")
        .groupBy("as_of")
        .agg(*(F.sum(name).alias(name) for name in period_starts))
    )
    return (
        last_runs.join(late_counts, "as_of", "left")
        .fillna(0)
        .withColumn("is_stale", greatest(*period_starts) > 0)
    )


def report_completeness(
    reviews: DataFrame, reviewers: DataFrame, as_of: ReportDates
) -> DataFrame:
    """Measure weekly data completeness by days since the report date, to help schedule reruns.

    `days_waited` is 0 at the start of the report date. Returns one row per reviewer group and
    `days_waited` value that has `new_reviews`, with the cumulative share of reviews recorded.
    """
    days_waited = greatest(date_diff("recorded_at", "as_of") + 1, lit(0))
    weekly_metrics = to_metrics(join_periods(reviews, weeks(as_of))).withColumn(
        "days_waited", days_waited
    )
    group_window = Window.partitionBy("is_staff")
    cumulative_count = F.sum("review_count").over(group_window.orderBy("days_waited"))
    return sum_by_reviewer_group(weekly_metrics, reviewers, "days_waited").select(
        reviewer_group(),
        "days_waited",
        col("review_count").alias("new_reviews"),
        (cumulative_count / F.sum("review_count").over(group_window)).alias(
            "recorded_share"
        ),
    )


def _filter_late_candidates(reviews: DataFrame, report_runs: DataFrame) -> DataFrame:
    """Filter out the many reviews recorded before any report covering them could have run.

    A report date is at least one day after the reviews it covers, so the minimum lag between a
    report date and its run gives a safe lower bound.
    """
    (min_run_lag_days,) = report_runs.agg(F.min(date_diff("ran_at", "as_of"))).first()
    return reviews.filter(
        date_diff("recorded_at", "reviewed_at") > (min_run_lag_days or 0)
    )
