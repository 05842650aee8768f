-- Per date, users of only the feed, only the messenger (as senders), or both.
WITH f AS (SELECT DISTINCT CAST(time AT TIME ZONE 'UTC' AS DATE) AS date, user_id FROM feed_actions),
m AS (SELECT DISTINCT CAST(time AT TIME ZONE 'UTC' AS DATE) AS date, user_id FROM message_actions),
u AS (
  SELECT COALESCE(f.date, m.date) AS date,
         CASE WHEN f.user_id IS NOT NULL AND m.user_id IS NOT NULL THEN 'both'
              WHEN f.user_id IS NOT NULL THEN 'feed_only' ELSE 'messenger_only' END AS segment
  FROM f FULL OUTER JOIN m ON f.date = m.date AND f.user_id = m.user_id
),
grid AS (
  SELECT date, segment FROM (SELECT DISTINCT date FROM u)
  CROSS JOIN (VALUES ('feed_only'), ('messenger_only'), ('both')) s(segment)
)
SELECT g.date, g.segment, COUNT(u.segment) AS users
FROM grid g LEFT JOIN u ON u.date = g.date AND u.segment = g.segment
GROUP BY 1, 2
