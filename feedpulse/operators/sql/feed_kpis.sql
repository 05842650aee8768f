-- Feed metrics of 2024-06-08: distinct users, views, likes and CTR (percent,
-- two decimals, ties to even).
WITH day AS (SELECT * FROM feed_actions WHERE CAST(time AT TIME ZONE 'UTC' AS DATE) = DATE '2024-06-08'),
agg AS (
  SELECT COUNT(DISTINCT user_id) AS dau,
         COUNT(*) FILTER (WHERE action = 'view') AS views,
         COUNT(*) FILTER (WHERE action = 'like') AS likes
  FROM day
)
SELECT DATE '2024-06-08' AS date, dau, views, likes,
       CASE WHEN views = 0 THEN NULL
            ELSE ROUND_EVEN(likes / views * 100.0, 2) END AS ctr
FROM agg
