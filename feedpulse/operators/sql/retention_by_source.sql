-- Day-N retention of daily cohorts of 2024-03-01 .. 2024-06-08 by the source
-- on each user's earliest row of the window.
WITH r AS (
  SELECT user_id, time, source FROM feed_actions
  WHERE CAST(time AT TIME ZONE 'UTC' AS DATE) BETWEEN DATE '2024-03-01' AND DATE '2024-06-08'
  UNION ALL
  SELECT user_id, time, source FROM message_actions
  WHERE CAST(time AT TIME ZONE 'UTC' AS DATE) BETWEEN DATE '2024-03-01' AND DATE '2024-06-08'
), first_t AS (SELECT user_id, MIN(time) AS t0 FROM r GROUP BY 1),
users AS (
  SELECT f.user_id, CAST(f.t0 AT TIME ZONE 'UTC' AS DATE) AS cohort_date, MIN(r.source) AS source
  FROM first_t f JOIN r ON r.user_id = f.user_id AND r.time = f.t0
  GROUP BY 1, 2
), active AS (SELECT DISTINCT user_id, CAST(time AT TIME ZONE 'UTC' AS DATE) AS d FROM r),
sizes AS (SELECT source, cohort_date, COUNT(*) AS cohort_users FROM users GROUP BY 1, 2),
kept AS (
  SELECT u.source, u.cohort_date, CAST(a.d - u.cohort_date AS INTEGER) AS day_n, COUNT(*) AS retained_users
  FROM users u JOIN active a ON a.user_id = u.user_id GROUP BY 1, 2, 3
), grid AS (
  SELECT s.source, s.cohort_date, s.cohort_users, CAST(n AS INTEGER) AS day_n
  FROM sizes s, LATERAL (SELECT UNNEST(range(0, (DATE '2024-06-08' - s.cohort_date) + 1)) AS n)
)
SELECT g.source, g.cohort_date, g.day_n, g.cohort_users,
       COALESCE(k.retained_users, 0) AS retained_users,
       COALESCE(k.retained_users, 0) / g.cohort_users AS retention
FROM grid g LEFT JOIN kept k
  ON k.source IS NOT DISTINCT FROM g.source AND k.cohort_date = g.cohort_date AND k.day_n = g.day_n
