-- Feed users, views, likes and CTR per 15-minute bin of 2024-06-08 from
-- midnight up to 18:00, empty bins included.
WITH bins AS (
  SELECT UNNEST(generate_series(TIMESTAMPTZ '2024-06-08 00:00:00+00',
                                TIMESTAMPTZ '2024-06-08 17:45:00+00',
                                INTERVAL 15 MINUTE)) AS bin_start
),
r AS (
  SELECT time_bucket(INTERVAL 15 MINUTE, time, TIMESTAMPTZ '2024-06-08 00:00:00+00') AS bin_start,
         user_id, action
  FROM feed_actions
  WHERE time >= TIMESTAMPTZ '2024-06-08 00:00:00+00' AND time < TIMESTAMPTZ '2024-06-08 18:00:00+00'
)
SELECT b.bin_start, COUNT(DISTINCT r.user_id) AS users,
       COUNT(*) FILTER (WHERE r.action = 'view') AS views,
       COUNT(*) FILTER (WHERE r.action = 'like') AS likes,
       CASE WHEN COUNT(*) FILTER (WHERE r.action = 'view') = 0 THEN NULL
            ELSE COUNT(*) FILTER (WHERE r.action = 'like')
                 / COUNT(*) FILTER (WHERE r.action = 'view') * 100.0 END AS ctr
FROM bins b LEFT JOIN r ON r.bin_start = b.bin_start
GROUP BY 1
