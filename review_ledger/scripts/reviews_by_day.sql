-- The number of reviews on each of the seven days before :as_of.
SELECT to_date(reviewed_at) AS review_date, count(*) AS review_count
FROM reviews
WHERE reviewed_at >= date_sub(:as_of, 7) AND reviewed_at < :as_of
GROUP BY review_date
ORDER BY review_date
