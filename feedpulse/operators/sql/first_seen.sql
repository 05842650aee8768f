-- Each user's first activity in the feed, in the messenger (as sender) and on the app.
WITH f AS (SELECT user_id, MIN(time) AS t FROM feed_actions GROUP BY 1),
m AS (SELECT user_id, MIN(time) AS t FROM message_actions GROUP BY 1),
a AS (SELECT user_id, MIN(t) AS t FROM (SELECT * FROM f UNION ALL SELECT * FROM m) GROUP BY 1)
SELECT 'feed' AS service, user_id, t AS first_time, CAST(t AT TIME ZONE 'UTC' AS DATE) AS first_date FROM f
UNION ALL SELECT 'messenger', user_id, t, CAST(t AT TIME ZONE 'UTC' AS DATE) FROM m
UNION ALL SELECT 'app', user_id, t, CAST(t AT TIME ZONE 'UTC' AS DATE) FROM a
