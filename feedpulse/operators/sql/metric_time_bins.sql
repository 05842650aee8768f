-- Feed users, views, likes and rounded CTR per hour bin from 2024-03-01 00:00,
-- per non-NULL value of source and of os, over the whole log.
WITH r AS (
  SELECT time_bucket(INTERVAL 1 HOUR, time, TIMESTAMPTZ '2024-03-01 00:00:00+00') AS bin_start,
         user_id, action, source, os
  FROM feed_actions
),
s AS (
  SELECT 'source' AS split, source AS category, bin_start, user_id, action FROM r WHERE source IS NOT NULL
  UNION ALL
  SELECT 'os', os, bin_start, user_id, action FROM r WHERE os IS NOT NULL
)
SELECT split, category, bin_start, COUNT(DISTINCT user_id) AS users,
       COUNT(*) FILTER (WHERE action = 'view') AS views,
       COUNT(*) FILTER (WHERE action = 'like') AS likes,
       CASE WHEN COUNT(*) FILTER (WHERE action = 'view') = 0 THEN NULL
            ELSE ROUND_EVEN(COUNT(*) FILTER (WHERE action = 'like')
                            / COUNT(*) FILTER (WHERE action = 'view') * 100.0, 2) END AS ctr
FROM s GROUP BY 1, 2, 3
