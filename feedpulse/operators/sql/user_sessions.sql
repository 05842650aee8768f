-- Visits to the app: a user's events of both logs, cut at pauses of over 30 minutes.
WITH e AS (
  SELECT user_id, time, COALESCE(action = 'view', FALSE) AS v, COALESCE(action = 'like', FALSE) AS l, FALSE AS m FROM feed_actions
  UNION ALL
  SELECT user_id, time, FALSE, FALSE, TRUE FROM message_actions
), marked AS (
  SELECT *, CASE WHEN epoch_us(time) - epoch_us(LAG(time) OVER (PARTITION BY user_id ORDER BY time)) <= 1800000000 THEN 0 ELSE 1 END AS opens FROM e
), numbered AS (
  SELECT *, SUM(opens) OVER (PARTITION BY user_id ORDER BY time) AS s FROM marked
)
SELECT user_id, MIN(time) AS session_start, MAX(time) AS session_end, COUNT(*) FILTER (WHERE v) AS views,
       COUNT(*) FILTER (WHERE l) AS likes, COUNT(*) FILTER (WHERE m) AS messages, COUNT(*) AS events
FROM numbered GROUP BY user_id, s
