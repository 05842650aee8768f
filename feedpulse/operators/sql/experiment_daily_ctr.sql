-- Users, views, likes and pooled CTR per experiment, date and group over each
-- experiment's dates, empty dates included.
WITH arms AS (
  SELECT experiment_id, control_group AS exp_group, 'control' AS role, start_date, end_date FROM experiments
  UNION ALL SELECT experiment_id, test_group, 'test', start_date, end_date FROM experiments
), grid AS (
  SELECT experiment_id, exp_group, role,
         CAST(UNNEST(generate_series(start_date, end_date, INTERVAL 1 DAY)) AS DATE) AS date
  FROM arms
), agg AS (
  SELECT g.experiment_id, g.date, g.role,
         COUNT(DISTINCT f.user_id) AS users,
         COUNT(*) FILTER (WHERE f.action = 'view') AS views,
         COUNT(*) FILTER (WHERE f.action = 'like') AS likes
  FROM grid g LEFT JOIN feed_actions f
    ON f.exp_group = g.exp_group AND CAST(f.time AT TIME ZONE 'UTC' AS DATE) = g.date
  GROUP BY 1, 2, 3
)
SELECT experiment_id, date, role, users, views, likes,
       CASE WHEN views = 0 THEN NULL ELSE likes / views END AS ctr
FROM agg
