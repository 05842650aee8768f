-- Every row of feed_actions, declared columns first, extra columns after.
SELECT time, user_id, action, gender, age, os, source, exp_group, country, city FROM feed_actions
