-- For each add-on, its reviews before :as_of by reviewers with an account.
WITH per_reviewer AS (
  SELECT addon_id, reviewer_id, count(*) AS reviewed, sum(risk) AS risk_sum,
    max(reviewed_at) AS latest
  FROM reviews
  WHERE reviewed_at < :as_of
  GROUP BY addon_id, reviewer_id
),
per_addon AS (
  SELECT
    addon_id,
    sum(reviewed) AS review_count,
    sum(CASE WHEN is_staff THEN 0 ELSE reviewed END) AS volunteer_reviews,
    CAST(sum(risk_sum) AS DOUBLE) AS total_risk,
    max(latest) AS last_reviewed_at
  FROM per_reviewer JOIN reviewers USING (reviewer_id)
  GROUP BY addon_id
)
SELECT addon_id, title, review_count, volunteer_reviews, total_risk, last_reviewed_at
FROM per_addon JOIN addons USING (addon_id)
