-- Feed metrics and report text of every date that ended at least 6 hours before the latest event.
WITH d AS (
  SELECT CAST(time AT TIME ZONE 'UTC' AS DATE) AS report_date, COUNT(DISTINCT user_id) AS dau,
         COUNT(*) FILTER (WHERE action = 'view') AS views, COUNT(*) FILTER (WHERE action = 'like') AS likes
  FROM feed_actions GROUP BY 1
), r AS (
  SELECT *, CASE WHEN views > 0 THEN round_even(likes / views * 100.0, 2) END AS ctr FROM d
  WHERE report_date + INTERVAL 1 DAY <= (SELECT MAX(time) AT TIME ZONE 'UTC' FROM feed_actions) - INTERVAL 6 HOUR
)
SELECT *, 'Feed metrics for ' || strftime(report_date, '%Y-%m-%d') || chr(10) || 'DAU: ' || format('{:,}', dau) || chr(10)
  || 'Views: ' || format('{:,}', views) || chr(10) || 'Likes: ' || format('{:,}', likes) || chr(10)
  || 'CTR: ' || COALESCE(printf('%.2f', ctr) || '%', 'n/a') AS text
FROM r
