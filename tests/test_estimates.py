"""Compare approximate aggregates and fitted models with exact or brute-force results."""

from collections import defaultdict
from datetime import date
from fractions import Fraction

import numpy as np
import pytest

from review_ledger.models.addon_sketches import (
    estimate_addons_reviewed,
    store_daily_summaries,
)
from review_ledger.models.adjusted_risk import adjusted_average_risk
from review_ledger.models.band_fit import DEFAULT_CENTRES, fit_risk_bands
from review_ledger.plans import estimates, risk
from review_ledger.plans.shared_sql import ALL_WEEKS_CTES
from review_ledger.sources.tables import InputTables
from tests.event_log import observed
from tests.support import make_df, make_review, collect_sorted_rows, run_duckdb_sql


@pytest.fixture(params=["large", "awkward"])
def data_dir(request, data_root, awkward_dir):
    return str(data_root / "sf0.1") if request.param == "large" else awkward_dir


def test_addon_estimates_are_within_five_percent(spark, data_dir):
    exact_sql = f"""
        WITH {ALL_WEEKS_CTES}, periods AS (
            SELECT as_of, 'week' AS kind, as_of - 7 AS start FROM dates
            UNION ALL SELECT as_of, 'quarter', date_trunc('quarter', as_of) FROM dates
        )
        SELECT as_of, kind, coalesce(reviewer_group, 'All'), count(*), count(DISTINCT addon_id)
        FROM periods JOIN counted ON review_date >= start AND review_date < as_of
        GROUP BY as_of, kind, ROLLUP (reviewer_group) ORDER BY ALL"""
    expected = [
        tuple(row.values()) for row in run_duckdb_sql(exact_sql, data_dir).to_pylist()
    ]
    actual = collect_sorted_rows(estimates.approx_addons_reviewed(spark, data_dir))
    assert [row[:4] for row in actual] == [row[:4] for row in expected]
    assert [row[4] for row in actual] == pytest.approx(
        [row[4] for row in expected], rel=0.05, abs=2
    )


def test_addon_estimate_is_zero_for_null_addon_ids(spark, reviewers, path):
    store_daily_summaries(
        make_df(spark, "reviews", [make_review(addon_id=None)]), reviewers, path
    )
    estimates_df = estimate_addons_reviewed(spark, path, date(2024, 5, 1))
    actual = collect_sorted_rows(estimates_df.drop("as_of"))
    assert actual == [("quarter", "All", 1, 0), ("quarter", "Staff", 1, 0)]


def test_incremental_load_sketches_only_new_reviews(spark, reviewers, path):
    rows = [
        make_review(1, date(2024, month, 1), addon_id=month) for month in range(1, 7)
    ]
    store_daily_summaries(make_df(spark, "reviews", rows), reviewers, path)
    rows += [
        make_review(1, "2024-04-01", addon_id=n, recorded_at="2024-06-02")
        for n in (4, 9)
    ]
    with observed(spark) as metrics:
        for _ in range(2):
            store_daily_summaries(make_df(spark, "reviews", rows), reviewers, path)
    # One row for the affected day's new sketch, and one for its merge with the stored sketch.
    assert metrics.rows_written == 2
    estimates_df = estimate_addons_reviewed(spark, path, date(2024, 6, 30))
    assert (
        collect_sorted_rows(estimates_df, "review_count", "addon_estimate")
        == [(5, 4)] * 2
    )


def test_cutoff_rank_error_is_within_half_a_percent(spark, data_dir):
    risks_sql = """
        SELECT date_trunc('quarter', reviewed_at)::DATE AS start, list(risk::DOUBLE) AS risks
        FROM reviews WHERE risk IS NOT NULL AND reviewed_at IS NOT NULL GROUP BY ALL"""
    risks_by_quarter = {
        q["start"]: np.array(q["risks"])
        for q in run_duckdb_sql(risks_sql, data_dir).to_pylist()
    }
    cutoffs_by_quarter = defaultdict(list)
    for quarter_start, pct, scored_count, cutoff in collect_sorted_rows(
        risk.approx_risk_cutoffs(spark, data_dir)
    ):
        risks = risks_by_quarter[quarter_start]
        assert scored_count == len(risks)
        assert float(cutoff) in risks
        assert np.mean(risks < float(cutoff)) * 100 <= pct + 0.5
        assert np.mean(risks <= float(cutoff)) * 100 >= pct - 0.5
        cutoffs_by_quarter[quarter_start].append(cutoff)
    assert cutoffs_by_quarter.keys() == risks_by_quarter.keys()
    assert all(
        len(cutoffs) == 4 and cutoffs == sorted(cutoffs)
        for cutoffs in cutoffs_by_quarter.values()
    )


def brute_force_bands(risks, iterations):
    scaled_risks = np.array([int(score * 100) for score in risks], dtype=np.int64)
    centroids = np.array(DEFAULT_CENTRES) * 100
    for _ in range(iterations):
        assignments = np.abs(scaled_risks[:, None] - centroids).argmin(axis=1)
        bands = [scaled_risks[assignments == i].tolist() for i in range(len(centroids))]
        centroids = np.array(
            [
                sum(b) / len(b) if b else centroid
                for b, centroid in zip(bands, centroids)
            ]
        )
    return [
        (band_no, pytest.approx(centroid / 100), len(band))
        + (
            (Fraction(min(band), 100), Fraction(max(band), 100))
            if band
            else (None, None)
        )
        for band_no, (band, centroid) in enumerate(zip(bands, centroids), start=1)
    ]


def test_band_fit_matches_brute_force(spark, data_dir):
    risks = run_duckdb_sql("SELECT risk FROM reviews WHERE risk IS NOT NULL", data_dir)[
        "risk"
    ].to_pylist()
    assert collect_sorted_rows(
        estimates.risk_band_fit(spark, data_dir)
    ) == brute_force_bands(risks, 20)


@pytest.mark.parametrize("iterations", [1, 20])
@pytest.mark.parametrize("risks", [[], [31.25], [-4, 31.25, 31.5, 156.25, 156.25]])
def test_band_fit_with_ties_and_empty_bands(spark, risks, iterations):
    reviews = make_df(
        spark, "reviews", [make_review(risk=score) for score in [*risks, None]]
    )
    bands_df = fit_risk_bands(reviews, iterations=iterations)
    assert collect_sorted_rows(bands_df) == brute_force_bands(risks, iterations)


def assert_matches_ridge_solution(reviews, reviewers):
    """Assert that adjusted risks match a direct solution of the full ridge normal equations."""
    known_ids = {
        reviewer_id for (reviewer_id,) in collect_sorted_rows(reviewers, "reviewer_id")
    }
    valid_rows = collect_sorted_rows(
        reviews.dropna(subset=["addon_id", "risk"]), "reviewer_id", "addon_id", "risk"
    )
    reviewer_ids, addon_ids, risks = zip(
        *(row for row in valid_rows if row[0] in known_ids)
    )
    unique_reviewers, reviewer_idx = np.unique(reviewer_ids, return_inverse=True)
    addon_idx = np.unique(addon_ids, return_inverse=True)[1] + len(unique_reviewers)
    risks = np.array(risks, dtype=float)
    normal_matrix = 10 * np.eye(addon_idx.max() + 1)
    rhs = np.zeros(addon_idx.max() + 1)
    for row in (reviewer_idx, addon_idx):
        np.add.at(rhs, row, risks - risks.mean())
        for column in (reviewer_idx, addon_idx):
            np.add.at(normal_matrix, (row, column), 1)
    expected = (
        risks.mean() + np.linalg.solve(normal_matrix, rhs)[: len(unique_reviewers)]
    )

    ids, counts, averages, adjusted_risks = zip(
        *collect_sorted_rows(adjusted_average_risk(reviews, reviewers))
    )
    assert (ids, counts) == (tuple(unique_reviewers), tuple(np.bincount(reviewer_idx)))
    assert averages == pytest.approx(np.bincount(reviewer_idx, risks) / counts)
    assert adjusted_risks == pytest.approx(expected, rel=1e-3)


def test_adjusted_risk_on_sample_data(spark, sample_dir):
    tables = InputTables(spark, sample_dir)
    assert_matches_ridge_solution(tables["reviews"], tables["reviewers"])


@pytest.mark.usefixtures("either_join")
def test_adjusted_risk_with_disconnected_reviewers_and_edge_case_rows(spark, reviewers):
    rows = [
        *(make_review(1, addon_id=7, risk=300) for _ in range(400)),
        *(make_review(2, None, addon_id=8, risk=-1) for _ in range(300)),
        make_review(2, addon_id=9, risk=5),
        make_review(3, addon_id=9, risk=0),
        make_review(4, addon_id=None),
        make_review(5, risk=None),
        make_review(99, addon_id=7),
    ]
    assert_matches_ridge_solution(make_df(spark, "reviews", rows), reviewers)


def test_adjusted_risk_preserves_constant_scores(spark, reviewers):
    reviews = make_df(
        spark, "reviews", [make_review(1, risk=0), make_review(2, risk=0)]
    )
    assert collect_sorted_rows(
        adjusted_average_risk(reviews, reviewers), "adjusted_risk"
    ) == [(0.0,), (0.0,)]


def test_adjusted_risk_raises_if_fit_does_not_converge(reviews, reviewers):
    with pytest.raises(RuntimeError, match="did not settle"):
        adjusted_average_risk(reviews, reviewers, tolerance=1e-12, max_iterations=1)
