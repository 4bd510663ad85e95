-- Add-ons with five or more reviews on the seven days before :as_of.
WITH busy AS (
  SELECT addon_id, count(*) AS review_count
  FROM reviews
  WHERE reviewed_at >= date_sub(:as_of, 7) AND reviewed_at < :as_of
  GROUP BY addon_id
  HAVING count(*) >= 5
)
SELECT title, review_count
FROM busy JOIN addons USING (addon_id)
ORDER BY review_count DESC, addon_id
