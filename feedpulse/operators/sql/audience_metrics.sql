-- Distinct active feed users per day, per ISO week (Monday start) and per month.
WITH d AS (SELECT CAST(time AT TIME ZONE 'UTC' AS DATE) AS day, user_id FROM feed_actions)
SELECT 'day' AS grain, day AS period_start, COUNT(DISTINCT user_id) AS users FROM d GROUP BY 2
UNION ALL
SELECT 'week', CAST(date_trunc('week', day) AS DATE), COUNT(DISTINCT user_id) FROM d GROUP BY 2
UNION ALL
SELECT 'month', CAST(date_trunc('month', day) AS DATE), COUNT(DISTINCT user_id) FROM d GROUP BY 2
