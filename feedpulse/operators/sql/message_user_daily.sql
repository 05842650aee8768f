-- Sent and received counters side by side per user-day of 2024-06-08.
WITH day AS (
  SELECT * FROM message_actions WHERE CAST(time AT TIME ZONE 'UTC' AS DATE) = DATE '2024-06-08'
), sent AS (
  SELECT CAST(time AT TIME ZONE 'UTC' AS DATE) AS event_date, user_id, gender, age, os,
         COUNT(*) AS messages_sent, COUNT(DISTINCT receiver_id) AS users_sent
  FROM day GROUP BY ALL
), received AS (
  SELECT CAST(time AT TIME ZONE 'UTC' AS DATE) AS event_date, receiver_id AS user_id, gender, age, os,
         COUNT(*) AS messages_received, COUNT(DISTINCT user_id) AS users_received
  FROM day WHERE receiver_id IS NOT NULL GROUP BY ALL
)
SELECT COALESCE(s.event_date, r.event_date) AS event_date,
       COALESCE(s.user_id, r.user_id) AS user_id,
       CASE WHEN s.user_id IS NOT NULL THEN s.gender ELSE r.gender END AS gender,
       CASE WHEN s.user_id IS NOT NULL THEN s.age ELSE r.age END AS age,
       CASE WHEN s.user_id IS NOT NULL THEN s.os ELSE r.os END AS os,
       COALESCE(s.messages_sent, 0) AS messages_sent,
       COALESCE(s.users_sent, 0) AS users_sent,
       COALESCE(r.messages_received, 0) AS messages_received,
       COALESCE(r.users_received, 0) AS users_received
FROM sent s FULL OUTER JOIN received r
  ON s.event_date = r.event_date AND s.user_id = r.user_id
 AND s.gender IS NOT DISTINCT FROM r.gender
 AND s.age IS NOT DISTINCT FROM r.age
 AND s.os IS NOT DISTINCT FROM r.os
