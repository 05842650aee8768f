-- Feed users, views, likes, events, CTR and per-user rates per date from
-- 2024-06-01 to 2024-06-08.
WITH d AS (
  SELECT CAST(time AT TIME ZONE 'UTC' AS DATE) AS date, COUNT(DISTINCT user_id) AS users_feed,
         COUNT(*) FILTER (WHERE action = 'view') AS views,
         COUNT(*) FILTER (WHERE action = 'like') AS likes
  FROM feed_actions
  WHERE CAST(time AT TIME ZONE 'UTC' AS DATE) BETWEEN DATE '2024-06-01' AND DATE '2024-06-08'
  GROUP BY 1
)
SELECT date, users_feed, views, likes, views + likes AS events,
       CASE WHEN views = 0 THEN NULL ELSE likes / views * 100.0 END AS ctr,
       likes / users_feed AS lpu, views / users_feed AS vpu
FROM d
