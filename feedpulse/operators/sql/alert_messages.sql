-- One text per failed test of the 2024-06-09 00:00 alert run; values with
-- two decimals, ties rounded away from zero.
SELECT service, metric, split, category,
       printf('Alert! Metric %s/%s in slice %s = %s: current value %s is outside the IQR band [%s, %s]',
              service, metric, split, category, printf('%.2f', round(current_x, 2)),
              printf('%.2f', round(lower, 2)), printf('%.2f', round(upper, 2))) AS text
FROM (
SELECT * FROM (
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
),
metric_bins AS (
SELECT 'feed' AS service, split, category, metric, bin_start, value
FROM agg UNPIVOT INCLUDE NULLS (value FOR metric IN (users, views, likes, ctr))
),
t AS (
  SELECT service, split, category, metric,
         list(value ORDER BY bin_start) FILTER (WHERE bin_start < TIMESTAMPTZ '2024-06-08 23:45:00+00') AS history,
         max(value) FILTER (WHERE bin_start = TIMESTAMPTZ '2024-06-08 23:45:00+00') AS current_x,
         count(value) AS n_values
  FROM metric_bins GROUP BY 1, 2, 3, 4
),
f AS (
  SELECT service, metric, split, category, TIMESTAMPTZ '2024-06-08 23:45:00+00' AS bin_start,
         history, current_x, q25 - 1.5 * (q75 - q25) AS lower, q75 + 1.5 * (q75 - q25) AS upper
  FROM (SELECT *, hs[1] + 0.75 * (hs[2] - hs[1]) AS q25, hs[3] + 0.25 * (hs[4] - hs[3]) AS q75
        FROM (SELECT *, list_sort(history) AS hs FROM t)) WHERE n_values = 5
)
SELECT * FROM f WHERE current_x < lower OR current_x > upper
)
UNION ALL
SELECT * FROM (
WITH bins AS (
  SELECT UNNEST(generate_series(TIMESTAMPTZ '2024-06-08 22:45:00+00',
                                TIMESTAMPTZ '2024-06-08 23:45:00+00',
                                INTERVAL 15 MINUTE)) AS bin_start
),
r AS (
  SELECT time_bucket(INTERVAL 15 MINUTE, time, TIMESTAMPTZ '2024-06-08 22:45:00+00') AS bin_start, *
  FROM message_actions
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
         CAST(COUNT(s.user_id) AS DOUBLE) AS messages
  FROM cats c CROSS JOIN bins b
  LEFT JOIN s ON s.split = c.split AND s.category = c.category AND s.bin_start = b.bin_start
  GROUP BY 1, 2, 3
),
metric_bins AS (
SELECT 'messenger' AS service, split, category, metric, bin_start, value
FROM agg UNPIVOT INCLUDE NULLS (value FOR metric IN (users, messages))
),
t AS (
  SELECT service, split, category, metric,
         list(value ORDER BY bin_start) FILTER (WHERE bin_start < TIMESTAMPTZ '2024-06-08 23:45:00+00') AS history,
         max(value) FILTER (WHERE bin_start = TIMESTAMPTZ '2024-06-08 23:45:00+00') AS current_x,
         count(value) AS n_values
  FROM metric_bins GROUP BY 1, 2, 3, 4
),
f AS (
  SELECT service, metric, split, category, TIMESTAMPTZ '2024-06-08 23:45:00+00' AS bin_start,
         history, current_x, q25 - 1.5 * (q75 - q25) AS lower, q75 + 1.5 * (q75 - q25) AS upper
  FROM (SELECT *, hs[1] + 0.75 * (hs[2] - hs[1]) AS q25, hs[3] + 0.25 * (hs[4] - hs[3]) AS q75
        FROM (SELECT *, list_sort(history) AS hs FROM t)) WHERE n_values = 5
)
SELECT * FROM f WHERE current_x < lower OR current_x > upper
)
)
