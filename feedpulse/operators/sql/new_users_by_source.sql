-- New users per date from 2024-06-01 to 2024-06-08 by source, with first use
-- judged in each log separately over 2024-03-11 .. 2024-06-08.
WITH rows_ AS (
  SELECT 'feed' AS log, user_id, CAST(time AT TIME ZONE 'UTC' AS DATE) AS d, source FROM feed_actions
  UNION ALL
  SELECT 'messenger', user_id, CAST(time AT TIME ZONE 'UTC' AS DATE), source FROM message_actions
),
w AS (SELECT * FROM rows_ WHERE d BETWEEN DATE '2024-03-11' AND DATE '2024-06-08'),
firsts AS (SELECT log, user_id, MIN(d) AS first_d FROM w GROUP BY 1, 2),
newbies AS (
  SELECT f.first_d AS date, f.user_id,
         BOOL_OR(w.source = 'ads') AS is_ads, BOOL_OR(w.source = 'organic') AS is_org
  FROM firsts f JOIN w ON w.log = f.log AND w.user_id = f.user_id
  WHERE f.first_d BETWEEN DATE '2024-06-01' AND DATE '2024-06-08'
  GROUP BY 1, 2
)
SELECT date, COUNT(*) AS users_new,
       COUNT(*) FILTER (WHERE is_ads) AS users_ads,
       COUNT(*) FILTER (WHERE is_org) AS users_organic
FROM newbies GROUP BY 1
