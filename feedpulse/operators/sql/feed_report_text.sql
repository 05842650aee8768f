-- The five-line feed summary of 2024-06-08.
SELECT date AS report_date,
       'Feed metrics for ' || strftime(date, '%Y-%m-%d') || chr(10) ||
       'DAU: ' || format('{:,}', dau) || chr(10) ||
       'Views: ' || format('{:,}', views) || chr(10) ||
       'Likes: ' || format('{:,}', likes) || chr(10) ||
       'CTR: ' || COALESCE(printf('%.2f', round(ctr, 2)) || '%', 'n/a') AS text
FROM (
  WITH day AS (SELECT * FROM feed_actions WHERE CAST(time AT TIME ZONE 'UTC' AS DATE) = DATE '2024-06-08'),
  agg AS (
    SELECT COUNT(DISTINCT user_id) AS dau,
           COUNT(*) FILTER (WHERE action = 'view') AS views,
           COUNT(*) FILTER (WHERE action = 'like') AS likes
    FROM day
  )
  SELECT DATE '2024-06-08' AS date, dau, views, likes,
         CASE WHEN views = 0 THEN NULL
              ELSE ROUND_EVEN(likes / views * 100.0, 2) END AS ctr
  FROM agg
)
