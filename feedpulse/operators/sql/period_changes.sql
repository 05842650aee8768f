-- Day-over-day and week-over-week relative change of each daily feed metric,
-- against exactly one and seven calendar days earlier.
WITH d AS (
  SELECT CAST(time AT TIME ZONE 'UTC' AS DATE) AS date, COUNT(DISTINCT user_id) AS users_feed,
         COUNT(*) FILTER (WHERE action = 'view') AS views,
         COUNT(*) FILTER (WHERE action = 'like') AS likes
  FROM feed_actions GROUP BY 1
), s AS (
  SELECT date, CAST(users_feed AS DOUBLE) AS users_feed, CAST(views AS DOUBLE) AS views,
         CAST(likes AS DOUBLE) AS likes,
         CASE WHEN views = 0 THEN NULL ELSE likes / views * 100.0 END AS ctr,
         likes / users_feed AS lpu, views / users_feed AS vpu
  FROM d
), l AS (
  SELECT date, metric, value FROM s
  UNPIVOT INCLUDE NULLS (value FOR metric IN (users_feed, views, likes, ctr, lpu, vpu))
)
SELECT c.date, c.metric, c.value,
       CASE WHEN p1.value = 0 THEN NULL ELSE (c.value - p1.value) / p1.value END AS day_change,
       CASE WHEN p7.value = 0 THEN NULL ELSE (c.value - p7.value) / p7.value END AS week_change
FROM l c
LEFT JOIN l p1 ON p1.metric = c.metric AND p1.date = c.date - INTERVAL 1 DAY
LEFT JOIN l p7 ON p7.metric = c.metric AND p7.date = c.date - INTERVAL 7 DAY
