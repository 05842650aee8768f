-- Kaplan-Meier curves per source: a user leaves on its first active date followed by
-- 14 dates without activity, seen up to 2024-05-25.
WITH r AS (
  SELECT user_id, time, source, CAST(time AT TIME ZONE 'UTC' AS DATE) AS d FROM feed_actions
  UNION ALL SELECT user_id, time, source, CAST(time AT TIME ZONE 'UTC' AS DATE) FROM message_actions
), w AS (SELECT * FROM r WHERE d BETWEEN DATE '2024-03-01' AND DATE '2024-06-08'),
f AS (SELECT user_id, MIN(time) AS t0, MIN(d) AS c FROM w GROUP BY 1),
u AS (SELECT f.user_id, f.c, MIN(w.source) AS source FROM f JOIN w ON w.user_id = f.user_id AND w.time = f.t0 GROUP BY 1, 2),
a AS (SELECT user_id, d, LEAD(d) OVER (PARTITION BY user_id ORDER BY d) AS nxt FROM (SELECT DISTINCT user_id, d FROM w)),
l AS (SELECT user_id, MIN(d) AS gone FROM a WHERE (nxt IS NULL OR nxt - d > 14) AND d <= DATE '2024-05-25' GROUP BY 1),
e AS (
  SELECT u.source, COALESCE(l.gone, DATE '2024-05-25') - u.c AS days, l.gone IS NOT NULL AS has_left
  FROM u LEFT JOIN l USING (user_id) WHERE u.c <= DATE '2024-05-25'
), g AS (
  SELECT source, UNNEST(RANGE(0, MAX(days) + 1)) AS n FROM e GROUP BY 1
), t AS (
  SELECT g.source, g.n, COUNT(*) AS at_risk, COUNT(*) FILTER (WHERE e.days = g.n AND has_left) AS users_left
  FROM g JOIN e ON e.source IS NOT DISTINCT FROM g.source AND e.days >= g.n GROUP BY 1, 2
), p AS (
  SELECT *, PRODUCT(1 - users_left / at_risk) OVER o AS stay,
         SUM(users_left / NULLIF(at_risk * (at_risk - users_left), 0)) OVER o AS spread
  FROM t WINDOW o AS (PARTITION BY source ORDER BY n)
), q AS (SELECT *, CASE WHEN stay = 0 THEN 0 ELSE stay * SQRT(spread) END AS std_error FROM p)
SELECT source, CAST(n AS INTEGER) AS day_n, at_risk, users_left, stay, std_error,
       GREATEST(stay - 1.96 * std_error, 0) AS lower, LEAST(stay + 1.96 * std_error, 1) AS upper
FROM q
