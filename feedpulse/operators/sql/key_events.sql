-- Views, likes and unrounded CTR per day, per ISO week and per month.
WITH d AS (SELECT CAST(time AT TIME ZONE 'UTC' AS DATE) AS day, action FROM feed_actions),
p AS (
  SELECT 'day' AS grain, day AS period_start, action FROM d
  UNION ALL SELECT 'week', CAST(date_trunc('week', day) AS DATE), action FROM d
  UNION ALL SELECT 'month', CAST(date_trunc('month', day) AS DATE), action FROM d
)
SELECT grain, period_start,
       COUNT(*) FILTER (WHERE action = 'view') AS views,
       COUNT(*) FILTER (WHERE action = 'like') AS likes,
       CASE WHEN COUNT(*) FILTER (WHERE action = 'view') = 0 THEN NULL
            ELSE COUNT(*) FILTER (WHERE action = 'like')
                 / COUNT(*) FILTER (WHERE action = 'view') * 100.0 END AS ctr
FROM p GROUP BY 1, 2
