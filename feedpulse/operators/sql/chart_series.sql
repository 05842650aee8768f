-- Points of the four report figures of 2024-06-09, values of DAU, users,
-- views, likes and all events in thousands.
WITH trend AS (
  SELECT CAST(time AT TIME ZONE 'UTC' AS DATE) AS date, COUNT(DISTINCT user_id) AS dau,
         COUNT(*) FILTER (WHERE action = 'view') AS views,
         COUNT(*) FILTER (WHERE action = 'like') AS likes,
         CASE WHEN COUNT(*) FILTER (WHERE action = 'view') = 0 THEN NULL
              ELSE ROUND_EVEN(COUNT(*) FILTER (WHERE action = 'like')
                              / COUNT(*) FILTER (WHERE action = 'view') * 100.0, 2) END AS ctr
  FROM feed_actions
  WHERE CAST(time AT TIME ZONE 'UTC' AS DATE) BETWEEN DATE '2024-06-02' AND DATE '2024-06-08'
  GROUP BY 1
), feed_s AS (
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
), msg_s AS (
  SELECT CAST(time AT TIME ZONE 'UTC' AS DATE) AS date, COUNT(DISTINCT user_id) AS users_msg,
         COUNT(*) AS messages, COUNT(*) / COUNT(DISTINCT user_id) AS mpu
  FROM message_actions
  WHERE CAST(time AT TIME ZONE 'UTC' AS DATE) BETWEEN DATE '2024-06-01' AND DATE '2024-06-08'
  GROUP BY 1
), app_s AS (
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
), pts AS (
  SELECT 'feed' AS chart, 'dau' AS panel, 'dau' AS series, date, CAST(dau AS DOUBLE) / 1000.0 AS value FROM trend
  UNION ALL
  SELECT 'feed' AS chart, 'views' AS panel, 'views' AS series, date, CAST(views AS DOUBLE) / 1000.0 AS value FROM trend
  UNION ALL
  SELECT 'feed' AS chart, 'likes' AS panel, 'likes' AS series, date, CAST(likes AS DOUBLE) / 1000.0 AS value FROM trend
  UNION ALL
  SELECT 'feed' AS chart, 'ctr' AS panel, 'ctr' AS series, date, CAST(ctr AS DOUBLE) AS value FROM trend
  UNION ALL
  SELECT 'feed_app' AS chart, 'users_feed' AS panel, 'users_feed' AS series, date, CAST(users_feed AS DOUBLE) / 1000.0 AS value FROM feed_s
  UNION ALL
  SELECT 'feed_app' AS chart, 'views' AS panel, 'views' AS series, date, CAST(views AS DOUBLE) / 1000.0 AS value FROM feed_s
  UNION ALL
  SELECT 'feed_app' AS chart, 'likes' AS panel, 'likes' AS series, date, CAST(likes AS DOUBLE) / 1000.0 AS value FROM feed_s
  UNION ALL
  SELECT 'feed_app' AS chart, 'ctr' AS panel, 'ctr' AS series, date, CAST(ctr AS DOUBLE) AS value FROM feed_s
  UNION ALL
  SELECT 'messenger' AS chart, 'users_msg' AS panel, 'users_msg' AS series, date, CAST(users_msg AS DOUBLE) AS value FROM msg_s
  UNION ALL
  SELECT 'messenger' AS chart, 'messages' AS panel, 'messages' AS series, date, CAST(messages AS DOUBLE) AS value FROM msg_s
  UNION ALL
  SELECT 'messenger' AS chart, 'mpu' AS panel, 'mpu' AS series, date, CAST(mpu AS DOUBLE) AS value FROM msg_s
  UNION ALL
  SELECT 'app' AS chart, 'events' AS panel, 'all_events' AS series, date, CAST(all_events AS DOUBLE) / 1000.0 AS value FROM app_s
  UNION ALL
  SELECT 'app' AS chart, 'dau' AS panel, 'users' AS series, date, CAST(users AS DOUBLE) AS value FROM app_s
  UNION ALL
  SELECT 'app' AS chart, 'dau' AS panel, 'users_ios' AS series, date, CAST(users_ios AS DOUBLE) AS value FROM app_s
  UNION ALL
  SELECT 'app' AS chart, 'dau' AS panel, 'users_android' AS series, date, CAST(users_android AS DOUBLE) AS value FROM app_s
  UNION ALL
  SELECT 'app' AS chart, 'new_users' AS panel, 'users_new' AS series, date, CAST(users_new AS DOUBLE) AS value FROM app_s
  UNION ALL
  SELECT 'app' AS chart, 'new_users' AS panel, 'users_ads' AS series, date, CAST(users_ads AS DOUBLE) AS value FROM app_s
  UNION ALL
  SELECT 'app' AS chart, 'new_users' AS panel, 'users_organic' AS series, date, CAST(users_organic AS DOUBLE) AS value FROM app_s
)
SELECT chart, panel, series, date,
       lpad(CAST(day(date) AS VARCHAR), 2, ' ') || ' ' || strftime(date, '%b') AS label, value
FROM pts
