-- The quarter-hour alert job replayed for every run time from 2024-06-08 01:15
-- to 2024-06-09 00:00, each run seeing only rows of its own 75 minutes.
WITH runs AS (
  SELECT UNNEST(generate_series(TIMESTAMPTZ '2024-06-08 01:15:00+00',
                                TIMESTAMPTZ '2024-06-09 00:00:00+00',
                                INTERVAL 15 MINUTE)) AS run_ts
),
feed_rows AS (
  SELECT r.run_ts,
         time_bucket(INTERVAL 15 MINUTE, x.time, TIMESTAMPTZ '2024-06-08 01:15:00+00') AS bin_start, x.*
  FROM runs r JOIN feed_actions x
    ON x.time >= r.run_ts - INTERVAL 75 MINUTE AND x.time < r.run_ts
), feed_split AS (
  SELECT 'source' AS split, source AS category, * FROM feed_rows WHERE source IS NOT NULL
  UNION ALL SELECT 'os', os, * FROM feed_rows WHERE os IS NOT NULL
), feed_cats AS (SELECT DISTINCT run_ts, split, category FROM feed_split),
feed_grid AS (
  SELECT c.run_ts, c.split, c.category, c.run_ts - INTERVAL 15 MINUTE * (5 - i) AS bin_start, i AS bin_idx
  FROM feed_cats c, range(0, 5) t(i)
), feed_agg AS (
  SELECT g.run_ts, g.split, g.category, g.bin_start,
         CAST(COUNT(DISTINCT s.user_id) AS DOUBLE) AS users,
         CAST(COUNT(*) FILTER (WHERE s.action = 'view') AS DOUBLE) AS views,
         CAST(COUNT(*) FILTER (WHERE s.action = 'like') AS DOUBLE) AS likes,
         CASE WHEN COUNT(*) FILTER (WHERE s.action = 'view') = 0 THEN NULL
              ELSE ROUND_EVEN(COUNT(*) FILTER (WHERE s.action = 'like')
                              / COUNT(*) FILTER (WHERE s.action = 'view') * 100.0, 2) END AS ctr
  FROM feed_grid g LEFT JOIN feed_split s
    ON s.run_ts = g.run_ts AND s.split = g.split AND s.category = g.category AND s.bin_start = g.bin_start
  GROUP BY 1, 2, 3, 4
), feed_long AS (
  SELECT 'feed' AS service, run_ts, split, category, metric, bin_start, value
  FROM feed_agg UNPIVOT INCLUDE NULLS (value FOR metric IN (users, views, likes, ctr))
),
messenger_rows AS (
  SELECT r.run_ts,
         time_bucket(INTERVAL 15 MINUTE, x.time, TIMESTAMPTZ '2024-06-08 01:15:00+00') AS bin_start, x.*
  FROM runs r JOIN message_actions x
    ON x.time >= r.run_ts - INTERVAL 75 MINUTE AND x.time < r.run_ts
), messenger_split AS (
  SELECT 'source' AS split, source AS category, * FROM messenger_rows WHERE source IS NOT NULL
  UNION ALL SELECT 'os', os, * FROM messenger_rows WHERE os IS NOT NULL
), messenger_cats AS (SELECT DISTINCT run_ts, split, category FROM messenger_split),
messenger_grid AS (
  SELECT c.run_ts, c.split, c.category, c.run_ts - INTERVAL 15 MINUTE * (5 - i) AS bin_start, i AS bin_idx
  FROM messenger_cats c, range(0, 5) t(i)
), messenger_agg AS (
  SELECT g.run_ts, g.split, g.category, g.bin_start,
         CAST(COUNT(DISTINCT s.user_id) AS DOUBLE) AS users,
         CAST(COUNT(s.user_id) AS DOUBLE) AS messages
  FROM messenger_grid g LEFT JOIN messenger_split s
    ON s.run_ts = g.run_ts AND s.split = g.split AND s.category = g.category AND s.bin_start = g.bin_start
  GROUP BY 1, 2, 3, 4
), messenger_long AS (
  SELECT 'messenger' AS service, run_ts, split, category, metric, bin_start, value
  FROM messenger_agg UNPIVOT INCLUDE NULLS (value FOR metric IN (users, messages))
),
all_bins AS (SELECT * FROM feed_long UNION ALL SELECT * FROM messenger_long),
t AS (
  SELECT run_ts, service, split, category, metric,
         list(value ORDER BY bin_start) FILTER (WHERE bin_start < run_ts - INTERVAL 15 MINUTE) AS history,
         max(value) FILTER (WHERE bin_start = run_ts - INTERVAL 15 MINUTE) AS current_x,
         count(value) AS n_values
  FROM all_bins GROUP BY 1, 2, 3, 4, 5
),
f AS (
  SELECT run_ts, service, metric, split, category, run_ts - INTERVAL 15 MINUTE AS bin_start,
         history, current_x, q25 - 1.5 * (q75 - q25) AS lower, q75 + 1.5 * (q75 - q25) AS upper
  FROM (SELECT *, hs[1] + 0.75 * (hs[2] - hs[1]) AS q25, hs[3] + 0.25 * (hs[4] - hs[3]) AS q75
        FROM (SELECT *, list_sort(history) AS hs FROM t)) WHERE n_values = 5
)
SELECT * FROM f WHERE current_x < lower OR current_x > upper
