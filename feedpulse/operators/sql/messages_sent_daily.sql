-- Messages sent and distinct receivers per sender-day of 2024-06-08.
SELECT CAST(time AT TIME ZONE 'UTC' AS DATE) AS event_date, user_id, gender, age, os,
       COUNT(*) AS messages_sent,
       COUNT(DISTINCT receiver_id) AS users_sent
FROM message_actions
WHERE CAST(time AT TIME ZONE 'UTC' AS DATE) = DATE '2024-06-08'
GROUP BY ALL
