-- Per-user likes, views and CTR in the two groups of experiment 202404170002
-- over its dates; users without views dropped.
WITH e AS (SELECT * FROM experiments WHERE experiment_id = 202404170002),
arms AS (
  SELECT experiment_id, control_group AS exp_group, 'control' AS role, start_date, end_date FROM e
  UNION ALL SELECT experiment_id, test_group, 'test', start_date, end_date FROM e
)
SELECT a.experiment_id, a.exp_group, a.role, f.user_id,
       COUNT(*) FILTER (WHERE f.action = 'like') AS likes,
       COUNT(*) FILTER (WHERE f.action = 'view') AS views,
       COUNT(*) FILTER (WHERE f.action = 'like') / COUNT(*) FILTER (WHERE f.action = 'view') AS ctr
FROM feed_actions f JOIN arms a
  ON f.exp_group = a.exp_group AND CAST(f.time AT TIME ZONE 'UTC' AS DATE) BETWEEN a.start_date AND a.end_date
GROUP BY 1, 2, 3, 4
HAVING COUNT(*) FILTER (WHERE f.action = 'view') > 0
