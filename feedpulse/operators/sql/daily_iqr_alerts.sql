-- Daily feed metrics outside the interquartile fences of the four calendar
-- days before them (linear-interpolation quartiles, 1.5 IQR, strict).
WITH d AS (
  SELECT CAST(time AT TIME ZONE 'UTC' AS DATE) AS date, COUNT(DISTINCT user_id) AS users_feed,
         COUNT(*) FILTER (WHERE action = 'view') AS views,
         COUNT(*) FILTER (WHERE action = 'like') AS likes
  FROM feed_actions GROUP BY 1
), s AS (
  SELECT date, CAST(users_feed AS DOUBLE) AS users_feed, CAST(views AS DOUBLE) AS views,
         CAST(likes AS DOUBLE) AS likes,
         CASE WHEN views = 0 THEN NULL ELSE likes / views * 100.0 END AS ctr
  FROM d
), l AS (
  SELECT date, metric, value FROM s
  UNPIVOT INCLUDE NULLS (value FOR metric IN (users_feed, views, likes, ctr))
), h AS (
  SELECT c.date, c.metric, c.value AS current_x,
         list(p.value ORDER BY p.date) AS history,
         COUNT(p.value) AS n_hist
  FROM l c JOIN l p ON p.metric = c.metric AND p.date BETWEEN c.date - INTERVAL 4 DAY AND c.date - INTERVAL 1 DAY
  GROUP BY 1, 2, 3
), f AS (
  SELECT date, metric, history, current_x,
         q25 - 1.5 * (q75 - q25) AS lower, q75 + 1.5 * (q75 - q25) AS upper
  FROM (SELECT *, hs[1] + 0.75 * (hs[2] - hs[1]) AS q25, hs[3] + 0.25 * (hs[4] - hs[3]) AS q75
        FROM (SELECT *, list_sort(history) AS hs FROM h)) WHERE n_hist = 4 AND current_x IS NOT NULL
)
SELECT * FROM f WHERE current_x < lower OR current_x > upper
