-- Feed users, views, likes and rounded CTR in the five 15-minute bins before
-- 2024-06-09 00:00, per value of source and of os.
WITH bins AS (
  SELECT UNNEST(generate_series(TIMESTAMPTZ '2024-06-08 22:45:00+00',
                                TIMESTAMPTZ '2024-06-08 23:45:00+00',
                                INTERVAL 15 MINUTE)) AS bin_start
),
r AS (
  SELECT time_bucket(INTERVAL 15 MINUTE, time, TIMESTAMPTZ '2024-06-08 22:45:00+00') AS bin_start, *
  FROM feed_actions
  WHERE time >= TIMESTAMPTZ '2024-06-08 22:45:00+00' AND time < TIMESTAMPTZ '2024-06-09 00:00:00+00'
),
s AS (
  SELECT 'source' AS split, source AS category, * FROM r WHERE source IS NOT NULL
  UNION ALL SELECT 'os', os, * FROM r WHERE os IS NOT NULL
),
cats AS (SELECT DISTINCT split, category FROM s),
agg AS (
  SELECT c.split, c.category, b.bin_start,
         CAST(COUNT(DISTINCT s.user_id) AS DOUBLE) AS users,
         CAST(COUNT(*) FILTER (WHERE s.action = 'view') AS DOUBLE) AS views,
         CAST(COUNT(*) FILTER (WHERE s.action = 'like') AS DOUBLE) AS likes,
         CASE WHEN COUNT(*) FILTER (WHERE s.action = 'view') = 0 THEN NULL
              ELSE ROUND_EVEN(COUNT(*) FILTER (WHERE s.action = 'like')
                              / COUNT(*) FILTER (WHERE s.action = 'view') * 100.0, 2) END AS ctr
  FROM cats c CROSS JOIN bins b
  LEFT JOIN s ON s.split = c.split AND s.category = c.category AND s.bin_start = b.bin_start
  GROUP BY 1, 2, 3
)
SELECT 'feed' AS service, split, category, metric, bin_start, value
FROM agg UNPIVOT INCLUDE NULLS (value FOR metric IN (users, views, likes, ctr))
