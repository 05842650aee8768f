-- Messages received and distinct senders per receiver-day of 2024-06-08,
-- under the (sender's) attributes stored on the message rows.
SELECT CAST(time AT TIME ZONE 'UTC' AS DATE) AS event_date, receiver_id AS user_id, gender, age, os,
       COUNT(*) AS messages_received,
       COUNT(DISTINCT user_id) AS users_received
FROM message_actions
WHERE CAST(time AT TIME ZONE 'UTC' AS DATE) = DATE '2024-06-08' AND receiver_id IS NOT NULL
GROUP BY ALL
