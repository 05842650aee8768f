-- The six daily counters summed by each of gender, age, os, source, country
-- and city, for every date of the logs; user-days keyed by all six attributes.
WITH feed AS (
  SELECT CAST(time AT TIME ZONE 'UTC' AS DATE) AS event_date, user_id, gender, age, os, source, country, city,
         COUNT(*) FILTER (WHERE action = 'view') AS views,
         COUNT(*) FILTER (WHERE action = 'like') AS likes
  FROM feed_actions GROUP BY ALL
), sent AS (
  SELECT CAST(time AT TIME ZONE 'UTC' AS DATE) AS event_date, user_id, gender, age, os, source, country, city,
         COUNT(*) AS messages_sent, COUNT(DISTINCT receiver_id) AS users_sent
  FROM message_actions GROUP BY ALL
), received AS (
  SELECT CAST(time AT TIME ZONE 'UTC' AS DATE) AS event_date, receiver_id AS user_id, gender, age, os, source, country, city,
         COUNT(*) AS messages_received, COUNT(DISTINCT user_id) AS users_received
  FROM message_actions WHERE receiver_id IS NOT NULL GROUP BY ALL
), keys AS (
  SELECT event_date, user_id, gender, age, os, source, country, city FROM feed
  UNION SELECT event_date, user_id, gender, age, os, source, country, city FROM sent
  UNION SELECT event_date, user_id, gender, age, os, source, country, city FROM received
), user_days AS (
  SELECT k.event_date, k.user_id, k.gender, k.age, k.os, k.source, k.country, k.city,
         COALESCE(f.views, 0) AS views, COALESCE(f.likes, 0) AS likes,
         COALESCE(r.messages_received, 0) AS messages_received,
         COALESCE(s.messages_sent, 0) AS messages_sent,
         COALESCE(r.users_received, 0) AS users_received,
         COALESCE(s.users_sent, 0) AS users_sent
  FROM keys k
  LEFT JOIN feed f ON f.event_date = k.event_date AND f.user_id = k.user_id AND f.gender IS NOT DISTINCT FROM k.gender AND f.age IS NOT DISTINCT FROM k.age AND f.os IS NOT DISTINCT FROM k.os AND f.source IS NOT DISTINCT FROM k.source AND f.country IS NOT DISTINCT FROM k.country AND f.city IS NOT DISTINCT FROM k.city
  LEFT JOIN sent s ON s.event_date = k.event_date AND s.user_id = k.user_id AND s.gender IS NOT DISTINCT FROM k.gender AND s.age IS NOT DISTINCT FROM k.age AND s.os IS NOT DISTINCT FROM k.os AND s.source IS NOT DISTINCT FROM k.source AND s.country IS NOT DISTINCT FROM k.country AND s.city IS NOT DISTINCT FROM k.city
  LEFT JOIN received r ON r.event_date = k.event_date AND r.user_id = k.user_id AND r.gender IS NOT DISTINCT FROM k.gender AND r.age IS NOT DISTINCT FROM k.age AND r.os IS NOT DISTINCT FROM k.os AND r.source IS NOT DISTINCT FROM k.source AND r.country IS NOT DISTINCT FROM k.country AND r.city IS NOT DISTINCT FROM k.city
)
SELECT event_date, 'gender' AS dimension, CAST(gender AS VARCHAR) AS dimension_value,
       SUM(views) AS views, SUM(likes) AS likes,
       SUM(messages_received) AS messages_received, SUM(messages_sent) AS messages_sent,
       SUM(users_received) AS users_received, SUM(users_sent) AS users_sent
FROM user_days GROUP BY event_date, gender
UNION ALL
SELECT event_date, 'age' AS dimension, CAST(age AS VARCHAR) AS dimension_value,
       SUM(views) AS views, SUM(likes) AS likes,
       SUM(messages_received) AS messages_received, SUM(messages_sent) AS messages_sent,
       SUM(users_received) AS users_received, SUM(users_sent) AS users_sent
FROM user_days GROUP BY event_date, age
UNION ALL
SELECT event_date, 'os' AS dimension, CAST(os AS VARCHAR) AS dimension_value,
       SUM(views) AS views, SUM(likes) AS likes,
       SUM(messages_received) AS messages_received, SUM(messages_sent) AS messages_sent,
       SUM(users_received) AS users_received, SUM(users_sent) AS users_sent
FROM user_days GROUP BY event_date, os
UNION ALL
SELECT event_date, 'source' AS dimension, CAST(source AS VARCHAR) AS dimension_value,
       SUM(views) AS views, SUM(likes) AS likes,
       SUM(messages_received) AS messages_received, SUM(messages_sent) AS messages_sent,
       SUM(users_received) AS users_received, SUM(users_sent) AS users_sent
FROM user_days GROUP BY event_date, source
UNION ALL
SELECT event_date, 'country' AS dimension, CAST(country AS VARCHAR) AS dimension_value,
       SUM(views) AS views, SUM(likes) AS likes,
       SUM(messages_received) AS messages_received, SUM(messages_sent) AS messages_sent,
       SUM(users_received) AS users_received, SUM(users_sent) AS users_sent
FROM user_days GROUP BY event_date, country
UNION ALL
SELECT event_date, 'city' AS dimension, CAST(city AS VARCHAR) AS dimension_value,
       SUM(views) AS views, SUM(likes) AS likes,
       SUM(messages_received) AS messages_received, SUM(messages_sent) AS messages_sent,
       SUM(users_received) AS users_received, SUM(users_sent) AS users_sent
FROM user_days GROUP BY event_date, city
