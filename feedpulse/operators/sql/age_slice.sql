-- The six counters of 2024-06-08 summed by exact age.
WITH user_days AS (
WITH feed AS (
  SELECT CAST(time AT TIME ZONE 'UTC' AS DATE) AS event_date, user_id, gender, age, os,
         COUNT(*) FILTER (WHERE action = 'view') AS views,
         COUNT(*) FILTER (WHERE action = 'like') AS likes
  FROM feed_actions WHERE CAST(time AT TIME ZONE 'UTC' AS DATE) = DATE '2024-06-08' GROUP BY ALL
), day AS (
  SELECT * FROM message_actions WHERE CAST(time AT TIME ZONE 'UTC' AS DATE) = DATE '2024-06-08'
), sent AS (
  SELECT CAST(time AT TIME ZONE 'UTC' AS DATE) AS event_date, user_id, gender, age, os,
         COUNT(*) AS messages_sent, COUNT(DISTINCT receiver_id) AS users_sent
  FROM day GROUP BY ALL
), received AS (
  SELECT CAST(time AT TIME ZONE 'UTC' AS DATE) AS event_date, receiver_id AS user_id, gender, age, os,
         COUNT(*) AS messages_received, COUNT(DISTINCT user_id) AS users_received
  FROM day WHERE receiver_id IS NOT NULL GROUP BY ALL
), keys AS (
  SELECT event_date, user_id, gender, age, os FROM feed
  UNION SELECT event_date, user_id, gender, age, os FROM sent
  UNION SELECT event_date, user_id, gender, age, os FROM received
)
SELECT k.event_date, k.user_id, k.gender, k.age, k.os,
       COALESCE(f.views, 0) AS views, COALESCE(f.likes, 0) AS likes,
       COALESCE(r.messages_received, 0) AS messages_received,
       COALESCE(s.messages_sent, 0) AS messages_sent,
       COALESCE(r.users_received, 0) AS users_received,
       COALESCE(s.users_sent, 0) AS users_sent
FROM keys k
LEFT JOIN feed f ON f.user_id = k.user_id AND f.gender IS NOT DISTINCT FROM k.gender
  AND f.age IS NOT DISTINCT FROM k.age AND f.os IS NOT DISTINCT FROM k.os
LEFT JOIN sent s ON s.user_id = k.user_id AND s.gender IS NOT DISTINCT FROM k.gender
  AND s.age IS NOT DISTINCT FROM k.age AND s.os IS NOT DISTINCT FROM k.os
LEFT JOIN received r ON r.user_id = k.user_id AND r.gender IS NOT DISTINCT FROM k.gender
  AND r.age IS NOT DISTINCT FROM k.age AND r.os IS NOT DISTINCT FROM k.os
)
SELECT event_date, 'age' AS dimension, CAST(age AS VARCHAR) AS dimension_value,
       SUM(views) AS views, SUM(likes) AS likes,
       SUM(messages_received) AS messages_received, SUM(messages_sent) AS messages_sent,
       SUM(users_received) AS users_received, SUM(users_sent) AS users_sent
FROM user_days GROUP BY event_date, age
