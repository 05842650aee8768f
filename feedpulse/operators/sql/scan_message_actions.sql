-- Every row of message_actions, declared columns first, extra columns after.
SELECT time, user_id, receiver_id, gender, age, os, source, country, city FROM message_actions
