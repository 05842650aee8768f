-- Active dates of every user per service, 2024-03-01 .. 2024-06-08.
WITH r AS (
  SELECT 'feed' AS service, user_id, CAST(time AT TIME ZONE 'UTC' AS DATE) AS d FROM feed_actions
  UNION SELECT 'messenger', user_id, CAST(time AT TIME ZONE 'UTC' AS DATE) FROM message_actions
)
SELECT service, user_id, MIN(d) AS first_date, MAX(d) AS last_date, COUNT(*) AS active_days,
       LIST(d ORDER BY d) AS active_dates
FROM r WHERE d BETWEEN DATE '2024-03-01' AND DATE '2024-06-08'
GROUP BY 1, 2
