-- One row per date of 2024-06-01 .. 2024-06-08 present in all four daily
-- series, with every series' values and all events (feed events + messages).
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
)
SELECT f.date, f.users_feed, f.views, f.likes, f.events, f.ctr, f.lpu, f.vpu,
       m.users_msg, m.messages, m.mpu, d.users, d.users_ios, d.users_android,
       n.users_new, n.users_ads, n.users_organic, f.events + m.messages AS all_events
FROM feed_s f JOIN msg_s m ON m.date = f.date JOIN dau_s d ON d.date = f.date
JOIN new_s n ON n.date = f.date
