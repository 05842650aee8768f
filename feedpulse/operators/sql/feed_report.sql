-- Rows returned by the feed report run of 2024-06-09: the seven-day trend
-- of 2024-06-02 .. 2024-06-08.
SELECT CAST(time AT TIME ZONE 'UTC' AS DATE) AS date, COUNT(DISTINCT user_id) AS dau,
       COUNT(*) FILTER (WHERE action = 'view') AS views,
       COUNT(*) FILTER (WHERE action = 'like') AS likes,
       CASE WHEN COUNT(*) FILTER (WHERE action = 'view') = 0 THEN NULL
            ELSE ROUND_EVEN(COUNT(*) FILTER (WHERE action = 'like')
                            / COUNT(*) FILTER (WHERE action = 'view') * 100.0, 2) END AS ctr
FROM feed_actions
WHERE CAST(time AT TIME ZONE 'UTC' AS DATE) BETWEEN DATE '2024-06-02' AND DATE '2024-06-08'
GROUP BY 1
