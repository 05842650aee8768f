-- Feed audience on 2024-05-11 per value of os, source, country and gender
-- against the mean of 2024-05-04 .. 2024-05-10, with baseline users missing that day.
WITH r AS (
  SELECT CAST(time AT TIME ZONE 'UTC' AS DATE) AS d, user_id, os, source, country, CAST(gender AS VARCHAR) AS gender
  FROM feed_actions
  WHERE CAST(time AT TIME ZONE 'UTC' AS DATE) BETWEEN DATE '2024-05-04' AND DATE '2024-05-11'
), v AS (
  SELECT d, user_id, 'os' AS dimension, os AS dimension_value FROM r
  UNION ALL SELECT d, user_id, 'source', source FROM r
  UNION ALL SELECT d, user_id, 'country', country FROM r
  UNION ALL SELECT d, user_id, 'gender', gender FROM r
), on_day AS (SELECT DISTINCT user_id FROM r WHERE d = DATE '2024-05-11'),
vals AS (SELECT DISTINCT dimension, dimension_value FROM v),
day_users AS (
  SELECT dimension, dimension_value, COUNT(DISTINCT user_id) AS n
  FROM v WHERE d = DATE '2024-05-11' GROUP BY 1, 2
), base AS (
  SELECT dimension, dimension_value, SUM(n) / 7.0 AS mean FROM (
    SELECT dimension, dimension_value, d, COUNT(DISTINCT user_id) AS n
    FROM v WHERE d < DATE '2024-05-11' GROUP BY 1, 2, 3) GROUP BY 1, 2
), missing AS (
  SELECT dimension, dimension_value, COUNT(DISTINCT user_id) AS n
  FROM v WHERE d < DATE '2024-05-11' AND user_id NOT IN (SELECT user_id FROM on_day)
  GROUP BY 1, 2
)
SELECT x.dimension, x.dimension_value, COALESCE(du.n, 0) AS users_day,
       COALESCE(b.mean, 0.0) AS baseline_mean,
       COALESCE(du.n, 0) - COALESCE(b.mean, 0.0) AS diff,
       COALESCE(m.n, 0) AS missing_users
FROM vals x
LEFT JOIN day_users du ON du.dimension = x.dimension AND du.dimension_value IS NOT DISTINCT FROM x.dimension_value
LEFT JOIN base b ON b.dimension = x.dimension AND b.dimension_value IS NOT DISTINCT FROM x.dimension_value
LEFT JOIN missing m ON m.dimension = x.dimension AND m.dimension_value IS NOT DISTINCT FROM x.dimension_value
