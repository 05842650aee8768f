-- New users per date from 2024-06-01 to 2024-06-08 by source, with first use
-- judged on the whole app over 2024-03-11 .. 2024-06-08.
WITH w AS (
  SELECT user_id, d, source FROM (
    SELECT user_id, CAST(time AT TIME ZONE 'UTC' AS DATE) AS d, source FROM feed_actions
    UNION ALL SELECT user_id, CAST(time AT TIME ZONE 'UTC' AS DATE), source FROM message_actions)
  WHERE d BETWEEN DATE '2024-03-11' AND DATE '2024-06-08'
),
u AS (
  SELECT user_id, MIN(d) AS first_d,
         BOOL_OR(source = 'ads') AS is_ads, BOOL_OR(source = 'organic') AS is_org
  FROM w GROUP BY 1
)
SELECT first_d AS date, COUNT(*) AS users_new,
       COUNT(*) FILTER (WHERE is_ads) AS users_ads,
       COUNT(*) FILTER (WHERE is_org) AS users_organic
FROM u WHERE first_d BETWEEN DATE '2024-06-01' AND DATE '2024-06-08'
GROUP BY 1
