-- Retention over 30 days of the cohorts of campaigns aimed at a platform, the users
-- on that platform apart from all others, within 2024-03-01 .. 2024-06-08.
WITH r AS (
  SELECT user_id, time, source, os FROM feed_actions
  UNION ALL
  SELECT user_id, time, source, os FROM message_actions
), w AS (
  SELECT *, CAST(time AT TIME ZONE 'UTC' AS DATE) AS d FROM r
  WHERE CAST(time AT TIME ZONE 'UTC' AS DATE) BETWEEN DATE '2024-03-01' AND DATE '2024-06-08'
), first_t AS (SELECT user_id, MIN(time) AS t0, MIN(d) AS cohort_date FROM w GROUP BY 1),
users AS (
  SELECT f.user_id, f.cohort_date, MIN(w.source) AS source, MIN(w.os) AS os
  FROM first_t f JOIN w ON w.user_id = f.user_id AND w.time = f.t0 GROUP BY 1, 2
), active AS (SELECT DISTINCT user_id, d FROM w),
members AS (
  SELECT c.campaign_id, u.user_id, u.cohort_date,
         CASE WHEN u.os = c.target_os THEN 'target' ELSE 'other' END AS platform,
         CASE WHEN u.cohort_date BETWEEN c.start_date AND c.end_date THEN 'campaign' ELSE 'baseline' END AS cohort
  FROM ad_campaigns c JOIN users u ON u.source = c.source WHERE c.target_os IS NOT NULL
), curve AS (
  SELECT m.campaign_id, m.platform, m.cohort, n AS day_n, COUNT(*) AS observed_users, COUNT(a.user_id) AS retained_users
  FROM members m JOIN range(0, 31) t(n) ON m.cohort_date + CAST(n AS INTEGER) <= DATE '2024-06-08'
  LEFT JOIN active a ON a.user_id = m.user_id AND a.d = m.cohort_date + CAST(n AS INTEGER)
  GROUP BY 1, 2, 3, 4
)
SELECT c.campaign_id, c.target_os, p.platform, k.cohort, CAST(n AS INTEGER) AS day_n,
       COALESCE(observed_users, 0) AS observed_users, COALESCE(retained_users, 0) AS retained_users,
       retained_users / observed_users AS retention
FROM ad_campaigns c CROSS JOIN (VALUES ('target'), ('other')) p(platform) CROSS JOIN (VALUES ('campaign'), ('baseline')) k(cohort)
CROSS JOIN range(0, 31) t(n)
LEFT JOIN curve v ON v.campaign_id = c.campaign_id AND v.platform = p.platform AND v.cohort = k.cohort AND v.day_n = t.n
WHERE c.target_os IS NOT NULL
