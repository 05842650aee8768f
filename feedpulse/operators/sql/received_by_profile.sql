-- Messages received and distinct senders per receiver of 2024-06-08, under the
-- receiver's own profile attributes.
SELECT CAST(m.time AT TIME ZONE 'UTC' AS DATE) AS event_date, m.receiver_id AS user_id,
       p.gender, p.age, p.os,
       COUNT(*) AS messages_received, COUNT(DISTINCT m.user_id) AS users_received
FROM message_actions m LEFT JOIN user_profiles p ON p.user_id = m.receiver_id
WHERE CAST(m.time AT TIME ZONE 'UTC' AS DATE) = DATE '2024-06-08' AND m.receiver_id IS NOT NULL
GROUP BY ALL
