-- Messages per day of sending: read, answered by the receiver within 24 hours, and how fast.
WITH counted AS (
  SELECT message_id, receiver_id, sent_time, read_time, CAST(sent_time AT TIME ZONE 'UTC' AS DATE) AS date
  FROM thread_messages WHERE receiver_id IS NOT NULL AND receiver_id <> user_id
), waits AS (
  SELECT c.message_id, MIN(epoch_us(a.sent_time) - epoch_us(c.sent_time)) AS us
  FROM counted c JOIN thread_messages a ON a.reply_to = c.message_id AND a.user_id = c.receiver_id
  WHERE epoch_us(a.sent_time) - epoch_us(c.sent_time) BETWEEN 0 AND 86400000000 - 1
  GROUP BY 1
)
SELECT date, COUNT(*) AS messages, COUNT(read_time) AS messages_read, COUNT(us) AS messages_answered,
       COUNT(us) / COUNT(*) AS reply_rate, MEDIAN(us / 60000000) AS median_reply_minutes
FROM counted LEFT JOIN waits USING (message_id) GROUP BY date
