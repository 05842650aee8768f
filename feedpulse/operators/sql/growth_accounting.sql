-- Weekly active users of 2024-03-01 .. 2024-06-08 split into new, retained and
-- returned, with the users gone since the previous week.
WITH r AS (
  SELECT user_id, CAST(time AT TIME ZONE 'UTC' AS DATE) AS d FROM feed_actions
  UNION ALL SELECT user_id, CAST(time AT TIME ZONE 'UTC' AS DATE) FROM message_actions
), uw AS (
  SELECT DISTINCT user_id, CAST(date_trunc('week', d) AS DATE) AS wk FROM r
  WHERE d BETWEEN DATE '2024-03-01' AND DATE '2024-06-08'
), firsts AS (SELECT user_id, MIN(wk) AS w0 FROM uw GROUP BY 1),
weeks AS (
  SELECT CAST(UNNEST(generate_series(CAST(date_trunc('week', DATE '2024-03-01') AS DATE),
                                     CAST(date_trunc('week', DATE '2024-06-08') AS DATE),
                                     INTERVAL 7 DAY)) AS DATE) AS week_start
), tagged AS (
  SELECT c.wk, c.user_id,
         CASE WHEN f.w0 = c.wk THEN 'new'
              WHEN p.user_id IS NOT NULL THEN 'retained' ELSE 'returned' END AS kind
  FROM uw c JOIN firsts f ON f.user_id = c.user_id
  LEFT JOIN uw p ON p.user_id = c.user_id AND p.wk = c.wk - INTERVAL 7 DAY
), gone AS (
  SELECT CAST(p.wk + INTERVAL 7 DAY AS DATE) AS wk, COUNT(*) AS n
  FROM uw p LEFT JOIN uw c ON c.user_id = p.user_id AND c.wk = p.wk + INTERVAL 7 DAY
  WHERE c.user_id IS NULL GROUP BY 1
)
SELECT w.week_start,
       COUNT(t.user_id) FILTER (WHERE t.kind = 'new') AS new,
       COUNT(t.user_id) FILTER (WHERE t.kind = 'retained') AS retained,
       COUNT(t.user_id) FILTER (WHERE t.kind = 'returned') AS returned,
       COALESCE(ANY_VALUE(g.n), 0) AS gone,
       COUNT(t.user_id) AS active
FROM weeks w LEFT JOIN tagged t ON t.wk = w.week_start
LEFT JOIN gone g ON g.wk = w.week_start
GROUP BY 1
