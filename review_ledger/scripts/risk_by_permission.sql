-- All reviews before :as_of, once under each permission that their add-on asks for.
WITH per_addon AS (
  SELECT addon_id, sum(risk) AS risk_sum, count(risk) AS scored, count(*) AS reviewed
  FROM reviews
  WHERE reviewed_at < :as_of
  GROUP BY addon_id
)
SELECT
  permission,
  sum(risk_sum) AS total_risk,
  try_divide(CAST(sum(risk_sum) AS DOUBLE), sum(scored)) AS average_risk,
  sum(reviewed) AS review_count
FROM per_addon JOIN addons USING (addon_id)
LATERAL VIEW explode(array_distinct(array_compact(permissions))) AS permission
GROUP BY permission
ORDER BY review_count DESC, permission
