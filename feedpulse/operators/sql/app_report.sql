-- Rows returned by the app report run of 2024-06-09: the fourteen KPIs of
-- 2024-06-08 with their day and week changes.
WITH feed_s AS (
  WITH d AS (
    SELECT CAST(time AT TIME ZONE 'UTC' AS DATE) AS date, COUNT(DISTINCT user_id) AS users_feed,
           COUNT(*) FILTER (WHERE action = 'view') AS views,
           COUNT(*) FILTER (WHERE action = 'like') AS likes
    FROM feed_actions
    WHERE CAST(time AT TIME ZONE 'UTC' AS DATE) BETWEEN DATE '2024-06-01' AND DATE '2024-06-08'
    GROUP BY 1
  )
  SELECT date, users_feed, views, likes, views + likes AS events,
         CASE WHEN views = 0 THEN NULL ELSE likes / views * 100.0 END AS ctr,
         likes / users_feed AS lpu, views / users_feed AS vpu
  FROM d
),
msg_s AS (
  SELECT CAST(time AT TIME ZONE 'UTC' AS DATE) AS date, COUNT(DISTINCT user_id) AS users_msg,
         COUNT(*) AS messages, COUNT(*) / COUNT(DISTINCT user_id) AS mpu
  FROM message_actions
  WHERE CAST(time AT TIME ZONE 'UTC' AS DATE) BETWEEN DATE '2024-06-01' AND DATE '2024-06-08'
  GROUP BY 1
),
dau_s AS (
  WITH active AS (
    SELECT CAST(time AT TIME ZONE 'UTC' AS DATE) AS date, user_id, os FROM feed_actions
    UNION ALL
    SELECT CAST(time AT TIME ZONE 'UTC' AS DATE) AS date, user_id, os FROM message_actions
  )
  SELECT date, COUNT(DISTINCT user_id) AS users,
         COUNT(DISTINCT user_id) FILTER (WHERE os = 'iOS') AS users_ios,
         COUNT(DISTINCT user_id) FILTER (WHERE os = 'Android') AS users_android
  FROM active
  WHERE date BETWEEN DATE '2024-06-01' AND DATE '2024-06-08'
  GROUP BY 1
),
new_s AS (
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
),
l AS (
  SELECT date, metric, value FROM (
    SELECT date, CAST(users AS DOUBLE) AS users, CAST(users_ios AS DOUBLE) AS users_ios,
           CAST(users_android AS DOUBLE) AS users_android FROM dau_s)
  UNPIVOT INCLUDE NULLS (value FOR metric IN (users, users_ios, users_android))
  UNION ALL
  SELECT date, metric, value FROM (
    SELECT date, CAST(users_new AS DOUBLE) AS users_new, CAST(users_ads AS DOUBLE) AS users_ads,
           CAST(users_organic AS DOUBLE) AS users_organic FROM new_s)
  UNPIVOT INCLUDE NULLS (value FOR metric IN (users_new, users_ads, users_organic))
  UNION ALL
  SELECT date, metric, value FROM (
    SELECT date, CAST(users_feed AS DOUBLE) AS users_feed, CAST(likes AS DOUBLE) AS likes,
           CAST(views AS DOUBLE) AS views, ctr, lpu FROM feed_s)
  UNPIVOT INCLUDE NULLS (value FOR metric IN (users_feed, likes, views, ctr, lpu))
  UNION ALL
  SELECT date, metric, value FROM (
    SELECT date, CAST(users_msg AS DOUBLE) AS users_msg, CAST(messages AS DOUBLE) AS messages, mpu FROM msg_s)
  UNPIVOT INCLUDE NULLS (value FOR metric IN (users_msg, messages, mpu))
),
names AS (
  SELECT * FROM (VALUES ('users'), ('users_ios'), ('users_android'), ('users_new'), ('users_ads'),
    ('users_organic'), ('users_feed'), ('likes'), ('views'), ('ctr'), ('lpu'), ('users_msg'),
    ('messages'), ('mpu')) t(metric)
)
SELECT n.metric, c.value,
       CASE WHEN p1.value = 0 THEN NULL ELSE (c.value - p1.value) / p1.value END AS day_change,
       CASE WHEN p7.value = 0 THEN NULL ELSE (c.value - p7.value) / p7.value END AS week_change
FROM names n
LEFT JOIN l c ON c.metric = n.metric AND c.date = DATE '2024-06-08'
LEFT JOIN l p1 ON p1.metric = n.metric AND p1.date = DATE '2024-06-07'
LEFT JOIN l p7 ON p7.metric = n.metric AND p7.date = DATE '2024-06-01'
