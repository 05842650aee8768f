-- Retention over 30 days of each ad campaign's cohort beside the pooled curve
-- of the same source's other cohorts, within 2024-03-01 .. 2024-06-08.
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
members AS (
  SELECT c.campaign_id, u.user_id, u.cohort_date,
         CASE WHEN u.cohort_date BETWEEN c.start_date AND c.end_date THEN 'campaign' ELSE 'baseline' END AS cohort
  FROM ad_campaigns c JOIN users u ON u.source = c.source
), grid AS (
  SELECT c.campaign_id, k.cohort, CAST(n AS INTEGER) AS day_n
  FROM ad_campaigns c, (VALUES ('campaign'), ('baseline')) k(cohort), range(0, 31) t(n)
), curve AS (
  SELECT m.campaign_id, m.cohort, CAST(n AS INTEGER) AS day_n,
         COUNT(*) FILTER (WHERE m.cohort_date + CAST(n AS INTEGER) <= DATE '2024-06-08') AS observed_users,
         COUNT(*) FILTER (WHERE m.cohort_date + CAST(n AS INTEGER) <= DATE '2024-06-08' AND a.user_id IS NOT NULL) AS retained_users
  FROM members m CROSS JOIN range(0, 31) t(n)
  LEFT JOIN active a ON a.user_id = m.user_id AND a.d = m.cohort_date + CAST(n AS INTEGER)
  GROUP BY 1, 2, 3
)
SELECT g.campaign_id, g.cohort, g.day_n,
       COALESCE(c.observed_users, 0) AS observed_users,
       COALESCE(c.retained_users, 0) AS retained_users,
       CASE WHEN COALESCE(c.observed_users, 0) = 0 THEN NULL
            ELSE c.retained_users / c.observed_users END AS retention
FROM grid g LEFT JOIN curve c ON c.campaign_id = g.campaign_id AND c.cohort = g.cohort AND c.day_n = g.day_n
