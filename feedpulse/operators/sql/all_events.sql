-- Both logs as one event table on their shared columns, with a service label.
SELECT 'feed' AS service, time, user_id, gender, age, os, source, country, city FROM feed_actions
UNION ALL
SELECT 'messenger', time, user_id, gender, age, os, source, country, city FROM message_actions
