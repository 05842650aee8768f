-- Daily active users of the app, in total and per platform, per date from
-- 2024-06-01 to 2024-06-08.
WITH active AS (
  SELECT CAST(time AT TIME ZONE 'UTC' AS DATE) AS date, user_id, os FROM feed_actions
  UNION ALL
  SELECT CAST(time AT TIME ZONE 'UTC' AS DATE) AS date, user_id, os FROM message_actions
)
SELECT date, COUNT(DISTINCT user_id) AS users,
       COUNT(DISTINCT user_id) FILTER (WHERE os = 'iOS') AS users_ios,
       COUNT(DISTINCT user_id) FILTER (WHERE os = 'Android') AS users_android
FROM active
WHERE date BETWEEN DATE '2024-06-01' AND DATE '2024-06-08'
GROUP BY 1
