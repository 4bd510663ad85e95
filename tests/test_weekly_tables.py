from datetime import date
from functools import partial

import pytest

from review_ledger.functions.bands import RiskBands
from review_ledger.plans import contributions
from review_ledger.reports import weekly
from tests.small_week import AS_OF
from tests.support import get_physical_plan, collect_sorted_rows, settings


def shown(df):
    return collect_sorted_rows(df.drop("as_of"))


def test_weekly_contributions_require_five_reviews_per_reviewer(reviews, reviewers):
    assert shown(weekly.weekly_contributions(reviews, reviewers, AS_OF)) == [
        (1, "Ada", True, 200.0, 50.0, 50, 5),
        (2, "Bo <b>&", False, 100.0, 20.0, 50, 5),
    ]


def test_threshold_uses_review_count_with_distinct_addons(reviews, reviewers):
    weekly_df = weekly.weekly_contributions(
        reviews, reviewers, AS_OF, distinct_addons=True
    )
    counts = collect_sorted_rows(
        weekly_df, "reviewer_id", "review_count", "addons_reviewed"
    )
    assert counts == [(1, 5, 4), (2, 5, 5)]


def test_lower_threshold_lists_reviewers_with_same_name_separately(reviews, reviewers):
    weekly_df = weekly.weekly_contributions(reviews, reviewers, AS_OF, min_reviews=1)
    assert collect_sorted_rows(
        weekly_df.filter("name = 'Cy'"), "is_staff", "points"
    ) == [(False, 0), (False, 16)]


@pytest.mark.usefixtures("either_join")
@pytest.mark.parametrize(("distinct_addons", "staff_count"), [(False, 5), (True, 4)])
def test_volunteer_ratio(reviews, reviewers, distinct_addons, staff_count):
    ratio_df = weekly.volunteer_ratio(
        reviews, reviewers, AS_OF, distinct_addons=distinct_addons
    )
    assert shown(ratio_df) == [
        ("Staff", 200.0, 50.0, staff_count),
        ("Volunteers", 250.0, 25.0, 10),
    ]


@pytest.mark.usefixtures("either_join")
@pytest.mark.parametrize(("distinct_addons", "low_count"), [(False, 8), (True, 7)])
def test_risk_profile(reviews, reviewers, distinct_addons, low_count):
    profile_df = weekly.risk_profile(
        reviews, reviewers, AS_OF, distinct_addons=distinct_addons
    )
    assert shown(profile_df) == [
        (0, "unscored", 1, 0),
        (1, "low", low_count, 7),
        (2, "medium", 4, 3),
        (3, "high", 2, 0),
    ]


def test_risk_profile_with_custom_bands(reviews, reviewers):
    profile_df = weekly.risk_profile(
        reviews, reviewers, AS_OF, bands=RiskBands(("ok", "bad"), (70,))
    )
    assert shown(profile_df) == [
        (0, "unscored", 1, 0),
        (1, "ok", 11, 9),
        (2, "bad", 3, 1),
    ]


@pytest.mark.parametrize(
    ("names", "cuts"), [(("a", "b"), (1, 2)), (("a", "b", "c"), (2, 2))]
)
def test_rejects_invalid_risk_bands(names, cuts):
    with pytest.raises(ValueError, match="cuts"):
        RiskBands(names, cuts)


def test_full_quarter_includes_reviews_after_as_of_date(reviews, reviewers):
    assert shown(weekly.quarterly_contributions(reviews, reviewers, AS_OF)) == [
        (1, "Ada", 30, 3),
        (2, "Bo <b>&", 20, 2),
        (3, "Cy", 8, 2),
        (4, "Cy", 0, 1),
    ]


def test_quarter_to_date_includes_only_reviews_before_as_of_date(reviews, reviewers):
    assert shown(
        weekly.quarterly_contributions(reviews, reviewers, AS_OF, to_date=True)
    ) == [
        (1, "Ada", 20, 2),
        (2, "Bo <b>&", 20, 2),
        (3, "Cy", 4, 1),
        (4, "Cy", 0, 1),
    ]


@pytest.mark.parametrize(
    "report",
    [
        partial(weekly.weekly_contributions, min_reviews=2),
        weekly.volunteer_ratio,
        weekly.risk_profile,
        partial(weekly.quarterly_contributions, distinct_addons=True),
        partial(weekly.quarterly_contributions, to_date=True, distinct_addons=True),
    ],
)
def test_multi_date_report_equals_union_of_single_date_reports(
    reviews, reviewers, report
):
    as_of_dates = [
        date(2024, 3, 28),
        date(2024, 3, 31),
        date(2024, 4, 1),
        AS_OF,
        date(2024, 6, 30),
    ]
    expected = [
        row
        for as_of in as_of_dates
        for row in collect_sorted_rows(report(reviews, reviewers, as_of))
    ]
    assert (
        collect_sorted_rows(report(reviews, reviewers, reversed(as_of_dates * 2)))
        == expected
    )
    assert collect_sorted_rows(report(reviews, reviewers, [])) == []


def test_weekly_plan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(contributions.weekly_contributions(spark, sample_dir))
    assert "GreaterThanOrEqual(reviewed_at,2024-03-27T00:00)" in plan
    assert "LessThan(reviewed_at,2024-04-03T00:00)" in plan
    assert "remark" not in plan
    assert plan.count("Exchange hashpartitioning") == 1
