-- First-week behaviour of users registered 2024-03-01 .. 2024-05-05 against activity
-- 28 to 34 days after registration.
WITH n AS (
  SELECT user_id, CAST(signup_time AT TIME ZONE 'UTC' AS DATE) AS s FROM user_profiles
  WHERE CAST(signup_time AT TIME ZONE 'UTC' AS DATE) BETWEEN DATE '2024-03-01' AND DATE '2024-05-05'
), f AS (
  SELECT n.user_id, CAST(time AT TIME ZONE 'UTC' AS DATE) AS d, s, action FROM feed_actions JOIN n USING (user_id)
), m AS (
  SELECT n.user_id, CAST(time AT TIME ZONE 'UTC' AS DATE) AS d, s, receiver_id FROM message_actions JOIN n USING (user_id)
), i AS (
  SELECT n.user_id, COUNT(*) AS c FROM message_actions m JOIN n ON n.user_id = m.receiver_id
  WHERE CAST(time AT TIME ZONE 'UTC' AS DATE) BETWEEN s AND s + 6 GROUP BY 1
), a AS (SELECT user_id, d, s FROM f UNION SELECT user_id, d, s FROM m),
u AS (
  SELECT n.user_id,
    (SELECT COUNT(*) FROM a WHERE a.user_id = n.user_id AND d BETWEEN a.s AND a.s + 6) AS active_days,
    (SELECT COUNT(*) FROM f WHERE f.user_id = n.user_id AND d BETWEEN f.s AND f.s + 6 AND action = 'view') AS views,
    (SELECT COUNT(*) FROM f WHERE f.user_id = n.user_id AND d BETWEEN f.s AND f.s + 6 AND action = 'like') AS likes,
    (SELECT COUNT(*) FROM m WHERE m.user_id = n.user_id AND d BETWEEN m.s AND m.s + 6) AS messages_sent,
    COALESCE((SELECT c FROM i WHERE i.user_id = n.user_id), 0) AS messages_received,
    (SELECT COUNT(DISTINCT receiver_id) FROM m WHERE m.user_id = n.user_id AND d BETWEEN m.s AND m.s + 6 AND receiver_id <> m.user_id) AS people_written,
    (SELECT COUNT(*) FROM a WHERE a.user_id = n.user_id AND d BETWEEN a.s + 28 AND a.s + 34) > 0 AS stayed
  FROM n
), l AS (
  SELECT signal, cnt, stayed FROM u UNPIVOT (cnt FOR signal IN (active_days, views, likes, messages_sent, messages_received, people_written))
), k AS (SELECT DISTINCT signal, cnt AS at_least FROM l WHERE cnt > 0),
t AS (
  SELECT k.signal, k.at_least, COUNT(*) FILTER (WHERE cnt >= at_least) AS reached,
         COUNT(*) FILTER (WHERE cnt >= at_least AND stayed) AS reached_stayed,
         COUNT(*) FILTER (WHERE cnt < at_least) AS others, COUNT(*) FILTER (WHERE cnt < at_least AND stayed) AS others_stayed
  FROM k JOIN l ON l.signal = k.signal GROUP BY 1, 2
)
SELECT *, (reached_stayed * (others - others_stayed) - (reached - reached_stayed) * others_stayed)
          / NULLIF(SQRT(reached::DOUBLE * others * (reached_stayed + others_stayed) * (reached + others - reached_stayed - others_stayed)), 0) AS phi
FROM t
