-- Everyone with at least :min_reviews reviews on the seven days before :as_of.
WITH listed AS (
  SELECT
    reviewer_id,
    CAST(sum(risk) AS DOUBLE) AS total_risk,
    count(risk) AS scored_count,
    coalesce(sum(points), 0) AS points,
    count(*) AS addons_reviewed
  FROM reviews
  WHERE reviewed_at >= date_sub(:as_of, 7) AND reviewed_at < :as_of
  GROUP BY reviewer_id
  HAVING count(*) >= :min_reviews
)
SELECT
  CAST(:as_of AS DATE) AS as_of,
  reviewer_id,
  name,
  coalesce(is_staff, false) AS is_staff,
  total_risk,
  try_divide(total_risk, scored_count) AS average_risk,
  points,
  addons_reviewed
FROM listed JOIN reviewers USING (reviewer_id)
