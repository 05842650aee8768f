-- Categories without a row for 75 minutes, decided two hours later at the latest
-- time of either log; rows from 2024-06-09 on are ignored.
WITH e AS (
  SELECT 'feed' AS service, time, source, os FROM feed_actions
  UNION ALL SELECT 'messenger', time, source, os FROM message_actions
), r AS (SELECT * FROM e WHERE time < TIMESTAMPTZ '2024-06-09 00:00:00+00'),
s AS (
  SELECT service, 'source' AS split, source AS category, time FROM r WHERE source IS NOT NULL
  UNION SELECT service, 'os', os, time FROM r WHERE os IS NOT NULL
), n AS (
  SELECT *, LEAD(time) OVER (PARTITION BY service, split, category ORDER BY time) AS following FROM s
)
SELECT service, split, category, time AS last_seen, time + INTERVAL 75 MINUTE AS alert_time
FROM n
WHERE (following IS NULL OR following > time + INTERVAL 75 MINUTE)
  AND time + INTERVAL 195 MINUTE <= (SELECT MAX(time) FROM r)
