"""CTEs and aggregate expressions shared by the SQL queries of several jobs."""

from review_ledger.plans.defaults import DEFAULT_REPORT_DATE

# Reviews with a matching reviewer account, plus the row-level derived columns used by reports.
COUNTED_REVIEWS_CTE = """
counted AS (
    SELECT reviews.*, name, coalesce(reviewers.is_staff, false) AS is_staff,
        CASE WHEN reviewers.is_staff THEN 'Staff' ELSE 'Volunteers' END AS reviewer_group,
        reviewed_at::DATE AS review_date,
        date_trunc('quarter', reviewed_at)::DATE AS quarter_start,
        CASE WHEN risk IS NULL THEN 0 WHEN risk < 25 THEN 1 WHEN risk < 75 THEN 2
            WHEN risk < 150 THEN 3 ELSE 4 END AS band_no,
        ['unscored', 'low', 'medium', 'high', 'highest'][band_no + 1] AS risk_category
    FROM reviews JOIN reviewers USING (reviewer_id)
)"""

_WEEK_CTE = """
week AS (
    SELECT * FROM dates JOIN counted ON review_date >= as_of - 7 AND review_date < as_of
)"""

# The `dates`, `counted` and `week` CTEs, for the default report date and for all run dates.
# `week` holds the counted reviews in each date's trailing week.
SINGLE_WEEK_CTES = f"dates AS (SELECT DATE '{DEFAULT_REPORT_DATE}' AS as_of), {COUNTED_REVIEWS_CTE}, {_WEEK_CTE}"
ALL_WEEKS_CTES = f"dates AS (SELECT DISTINCT as_of FROM report_runs), {COUNTED_REVIEWS_CTE}, {_WEEK_CTE}"

# The current state of the reviews after applying the change feed.
MERGED_REVIEWS_CTE = """
merged AS (
    SELECT review_id, reviewer_id, addon_id, reviewed_at, risk, points,
        NULL::BIGINT AS last_change_id
    FROM reviews ANTI JOIN review_changes USING (review_id)
    UNION ALL
    SELECT review_id, reviewer_id, addon_id, reviewed_at, risk, points, change_id
    FROM review_changes
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY change_id DESC) = 1
        AND change_type <> 'delete'
)"""

RISK_AGGREGATES = (
    "sum(risk)::DOUBLE AS total_risk, sum(risk)::DOUBLE / count(risk) AS average_risk"
)
POINTS_AGGREGATE = "coalesce(sum(points), 0)::BIGINT AS points"
