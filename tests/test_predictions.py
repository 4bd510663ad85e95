"""Test model accuracy on held-out data and check for data leakage."""

import math
import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, isnotnull, isnull, trunc, when

from review_ledger.models.forecast import forecast_review_volume
from review_ledger.models.lapse import predict_lapses
from review_ledger.models.unscored_risk import estimate_unscored_risk
from review_ledger.models.unusual_weeks import unusual_reviewer_weeks
from review_ledger.sources.tables import InputTables
from tests.support import make_df, make_review, collect_sorted_rows

APRIL = date(2024, 4, 1)
AS_OF = date(2024, 4, 3)
MAY = date(2024, 5, 1)


@pytest.fixture
def large(spark, data_root):
    return InputTables(spark, str(data_root / "sf0.1"))


def test_risk_estimates_beat_median_baseline_and_match_total(large):
    reviews = large["reviews"]
    (median,) = reviews.where(col("reviewed_at") < APRIL).agg(F.median("risk")).first()
    held_out = estimate_unscored_risk(reviews, large["addons"], APRIL).where("held_out")
    mae_exprs = [
        avg(F.abs(col("risk") - prediction))
        for prediction in (col("estimated_risk"), median)
    ]
    model_mae, baseline_mae = held_out.agg(*mae_exprs).first()
    assert model_mae <= 0.75 * baseline_mae
    (total_ratio,) = held_out.agg(F.sum("estimated_risk") / F.sum("risk")).first()
    assert total_ratio == pytest.approx(1, abs=0.03)


def test_risk_estimates_cover_edge_cases_without_leakage(spark, awkward_dir):
    tables = InputTables(spark, awkward_dir)
    reviews = tables["reviews"]
    in_holdout = col("reviewed_at") >= APRIL
    estimated = estimate_unscored_risk(reviews, tables["addons"], APRIL)
    expected = reviews.where(isnull("risk") | in_holdout).withColumn(
        "held_out", isnotnull("risk")
    )
    columns = ("review_id", "held_out", "risk")
    assert collect_sorted_rows(estimated, *columns) == collect_sorted_rows(
        expected, *columns
    )

    estimates = collect_sorted_rows(estimated, "review_id", "estimated_risk")
    assert all(math.isfinite(estimate) for _, estimate in estimates)
    perturbed = reviews.withColumn(
        "risk", when(in_holdout, -col("risk")).otherwise(col("risk"))
    )
    reestimated = estimate_unscored_risk(perturbed, tables["addons"], APRIL)
    assert collect_sorted_rows(reestimated, "review_id", "estimated_risk") == estimates


@pytest.mark.parametrize(
    ("training", "expected"), [([], []), ([40], [(40,)]), ([0, 0], [(0,)])]
)
def test_risk_estimates_with_minimal_training_data(spark, training, expected):
    rows = [make_review(1, "2024-03-01", risk=score) for score in training] + [
        make_review(risk=None)
    ]
    reviews = make_df(spark, "reviews", rows)
    addons = make_df(spark, "addons", [])
    estimated = estimate_unscored_risk(reviews, addons, APRIL)
    assert collect_sorted_rows(estimated, "estimated_risk") == expected


def test_lapse_predictions_meet_auc_and_calibration_targets_without_leakage(large):
    reviews = large["reviews"]
    reviewers = large["reviewers"]
    predicted = (
        predict_lapses(reviews, reviewers, AS_OF).orderBy("reviewer_id").toPandas()
    )
    scores = predicted.lapse_probability.to_numpy()
    lapsed = predicted.lapsed.to_numpy()
    assert (scores[lapsed, None] > scores[~lapsed]).mean() >= 0.72
    assert scores.mean() == pytest.approx(lapsed.mean(), abs=0.08)

    past_only = predict_lapses(
        reviews.where(col("reviewed_at") < AS_OF), reviewers, AS_OF
    )
    assert [row[-1] for row in collect_sorted_rows(past_only)] == pytest.approx(
        scores, abs=1e-9
    )


def test_lapse_window_boundaries_and_prediction_with_short_history(spark, reviewers):
    times_by_reviewer = {
        1: ["2024-04-01"],
        2: ["2024-03-06", "2024-03-06", "2024-04-30 23:59:59.999999", None],
        3: ["2024-03-05 23:59:59.999999", "2024-04-03"],
        4: ["2024-04-02 23:59:59.999999", "2024-05-01"],
        99: ["2024-04-01"],
    }
    rows = [
        make_review(reviewer_id, time)
        for reviewer_id, times in times_by_reviewer.items()
        for time in times
    ]
    predicted = collect_sorted_rows(
        predict_lapses(make_df(spark, "reviews", rows), reviewers, AS_OF)
    )
    assert [row[:3] for row in predicted] == [(2, 2, False), (4, 1, True)]
    assert all(0 < row[3] < 1 for row in predicted)


def test_volunteers_with_identical_features_get_base_lapse_rate(spark):
    rows = [make_review(reviewer_id, "2024-02-10") for reviewer_id in range(100)]
    rows += [make_review(reviewer_id, "2024-03-20") for reviewer_id in range(75)]
    reviewers = make_df(
        spark, "reviewers", [(reviewer_id,) for reviewer_id in range(100)]
    )
    predicted = collect_sorted_rows(
        predict_lapses(make_df(spark, "reviews", rows), reviewers, AS_OF)
    )
    assert [row[-1] for row in predicted] == pytest.approx([0.25] * 75, abs=1e-3)


def test_forecast_is_accurate_without_leakage(large):
    reviews = large["reviews"]
    reviewers = large["reviewers"]
    _, _, actual, forecast = zip(
        *collect_sorted_rows(forecast_review_volume(reviews, reviewers, MAY))
    )
    assert sum(abs(a - f) for a, f in zip(actual, forecast)) <= 0.2 * sum(actual)
    past_only = forecast_review_volume(
        reviews.where(col("reviewed_at") < MAY), reviewers, MAY
    )
    assert [row[-1] for row in collect_sorted_rows(past_only)] == pytest.approx(
        forecast
    )


def test_forecast_captures_weekly_seasonality_and_ignores_outliers(spark, reviewers):
    def baseline_count(day):
        return 5 if day.weekday() >= 5 else 2

    past_days = [MAY - timedelta(days=offset) for offset in range(1, 43)]
    rows = [
        make_review(2, day) for day in past_days for _ in range(baseline_count(day))
    ]
    rows += [
        make_review(2, day)
        for day in ["2024-04-24"] * 90 + ["1970-01-01", None, "2024-05-28"]
    ]
    forecast_days = [MAY + timedelta(days=offset) for offset in range(28)]
    assert collect_sorted_rows(
        forecast_review_volume(make_df(spark, "reviews", rows), reviewers, MAY)
    ) == [
        *(("Staff", day, 0, 0.0) for day in forecast_days),
        *(
            ("Volunteers", day, int(day == forecast_days[-1]), baseline_count(day))
            for day in forecast_days
        ),
    ]


def test_only_injected_anomalies_are_flagged(spark):
    rng = random.Random(11)
    mondays = [datetime(2024, 1, 1) + timedelta(weeks=week) for week in range(12)]
    anomalies = {(3, 5): "pace", (4, 7): "points", (5, 2): "risk"}
    rows = [
        make_review(3, None),
        make_review(99),
        *(make_review(3, "1970-01-01") for _ in range(50)),
    ]
    for reviewer_id in range(1, 21):
        for week, monday in enumerate(mondays):
            anomaly = anomalies.get((reviewer_id, week))
            # Reviewer 1 is always fast, reviewer 2 has no risk scores, and all volumes spike in week 9.
            pace = (6 if reviewer_id == 1 or anomaly == "pace" else 1) * (
                3 if week == 9 else 1
            )
            for _ in range(rng.randint(8, 12) * pace):
                points = 80 if anomaly == "points" else rng.choice((4, 10, 20))
                score = rng.randint(1, 2) if anomaly == "risk" else rng.randint(15, 90)
                rows.append(
                    make_review(
                        reviewer_id,
                        monday,
                        points=points,
                        risk=None if reviewer_id == 2 else score,
                    )
                )
    reviewers = make_df(
        spark, "reviewers", [(reviewer_id, None, None) for reviewer_id in range(1, 21)]
    )
    flagged = unusual_reviewer_weeks(make_df(spark, "reviews", rows), reviewers)
    assert collect_sorted_rows(
        flagged, "reviewer_id", "week_start", "measure", "direction"
    ) == [
        (3, mondays[5].date(), "pace", "high"),
        (4, mondays[7].date(), "points", "high"),
        (5, mondays[2].date(), "risk", "low"),
    ]


def test_anomaly_detection_covers_new_reviewers_and_low_volume_weeks(spark):
    rng = random.Random(5)
    mondays = [datetime(2024, 1, 1) + timedelta(weeks=week) for week in range(12)]
    counts = {
        (reviewer_id, week): rng.randint(34, 46)
        for reviewer_id in range(1, 21)
        for week in range(12)
    }
    # Reviewer 21 is new, 22 always has low volume, and 23 joins at the typical pace.
    counts |= {
        (21, 9): 38,
        (21, 10): 41,
        (21, 11): 2000,
        (1, 3): 4,
        (2, 6): 1,
        (23, 11): 40,
    }
    counts |= {(22, week): rng.randint(1, 3) for week in range(12)}
    rows = [
        make_review(
            reviewer_id,
            mondays[week],
            points=5000 if (reviewer_id, week) == (1, 3) else 4 + (n + week) % 17,
        )
        for (reviewer_id, week), count in counts.items()
        for n in range(count)
    ]
    reviewers = make_df(
        spark, "reviewers", [(reviewer_id,) for reviewer_id in range(1, 24)]
    )
    flagged = unusual_reviewer_weeks(make_df(spark, "reviews", rows), reviewers)
    assert collect_sorted_rows(
        flagged, "reviewer_id", "week_start", "measure", "direction"
    ) == [
        (1, mondays[3].date(), "pace", "low"),
        (1, mondays[3].date(), "points", "high"),
        (2, mondays[6].date(), "pace", "low"),
        (21, mondays[11].date(), "pace", "high"),
    ]


def test_normal_low_volume_weeks_are_rarely_flagged(large):
    reviews = large["reviews"]
    weekly_counts = reviews.groupBy("reviewer_id", trunc("reviewed_at", "week")).count()
    flagged = unusual_reviewer_weeks(reviews, large["reviewers"])
    assert (
        flagged.where("review_count < 5").count()
        < 0.02 * weekly_counts.where("count < 5").count()
    )


def forecast_total(spark, reviewers, days_back):
    rows = [
        make_review(2, MAY - timedelta(days=offset))
        for offset in days_back
        for _ in range(30)
    ]
    forecast = forecast_review_volume(make_df(spark, "reviews", rows), reviewers, MAY)
    return sum(value for (value,) in collect_sorted_rows(forecast, "forecast_reviews"))


@pytest.mark.parametrize("every", [3, 10])
def test_forecast_handles_intermittent_activity(spark, reviewers, every):
    total = forecast_total(spark, reviewers, range(1, 200, every))
    assert total == pytest.approx(28 * 30 / every, rel=0.2)


def test_forecast_is_low_but_nonzero_after_months_of_inactivity(spark, reviewers):
    assert 1 < forecast_total(spark, reviewers, range(90, 305)) < 28 * 30 / 4


def test_forecast_captures_quarter_end_spike(large):
    result = forecast_review_volume(
        large["reviews"], large["reviewers"], date(2024, 3, 6)
    )
    _, _, actual, forecast = zip(*collect_sorted_rows(result))
    assert sum(abs(a - f) for a, f in zip(actual, forecast)) <= 0.2 * sum(actual)


def test_lapse_model_separates_volunteers_in_small_sample(spark, reviewers):
    regular_rows = [
        make_review(2, AS_OF - timedelta(days=offset)) for offset in range(1, 100, 2)
    ]
    one_off_rows = [
        make_review(3, "2024-01-20"),
        make_review(4, "2024-02-10"),
        make_review(5, "2024-03-08"),
    ]
    predicted = predict_lapses(
        make_df(spark, "reviews", regular_rows + one_off_rows), reviewers, AS_OF
    )
    (_, regular_prob), (_, one_off_prob) = collect_sorted_rows(
        predicted, "reviewer_id", "lapse_probability"
    )
    assert 0 < regular_prob < 0.5 < one_off_prob < 1
