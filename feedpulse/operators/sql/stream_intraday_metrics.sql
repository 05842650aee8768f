-- Feed users, views, likes and CTR per 15-minute epoch bin with rows, for bins
-- ending at most two hours before the latest event time of the log.
WITH r AS (
  SELECT time_bucket(INTERVAL 15 MINUTE, time, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS bin_start, user_id, action
  FROM feed_actions
)
SELECT bin_start, COUNT(DISTINCT user_id) AS users,
       COUNT(*) FILTER (WHERE action = 'view') AS views,
       COUNT(*) FILTER (WHERE action = 'like') AS likes,
       CASE WHEN COUNT(*) FILTER (WHERE action = 'view') = 0 THEN NULL
            ELSE COUNT(*) FILTER (WHERE action = 'like')
                 / COUNT(*) FILTER (WHERE action = 'view') * 100.0 END AS ctr
FROM r
WHERE bin_start + INTERVAL 15 MINUTE <= (SELECT MAX(time) FROM feed_actions) - INTERVAL 2 HOUR
GROUP BY 1
