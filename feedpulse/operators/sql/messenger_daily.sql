-- Messenger senders, messages and messages per sender per date from
-- 2024-06-01 to 2024-06-08.
SELECT CAST(time AT TIME ZONE 'UTC' AS DATE) AS date, COUNT(DISTINCT user_id) AS users_msg,
       COUNT(*) AS messages, COUNT(*) / COUNT(DISTINCT user_id) AS mpu
FROM message_actions
WHERE CAST(time AT TIME ZONE 'UTC' AS DATE) BETWEEN DATE '2024-06-01' AND DATE '2024-06-08'
GROUP BY 1
