-- Views and likes per user-day of 2024-06-08, keyed by the attributes on the rows.
SELECT CAST(time AT TIME ZONE 'UTC' AS DATE) AS event_date, user_id, gender, age, os,
       COUNT(*) FILTER (WHERE action = 'view') AS views,
       COUNT(*) FILTER (WHERE action = 'like') AS likes
FROM feed_actions
WHERE CAST(time AT TIME ZONE 'UTC' AS DATE) = DATE '2024-06-08'
GROUP BY ALL
