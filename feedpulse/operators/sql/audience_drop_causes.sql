-- Every combination of attribute values with at least a hundredth of the mean daily
-- users of 2024-05-04 .. 2024-05-10, on 2024-05-11 against these days.
WITH r AS (
  SELECT DISTINCT CAST(time AT TIME ZONE 'UTC' AS DATE) AS d, user_id, gender, age, country, city, os, source
  FROM feed_actions WHERE CAST(time AT TIME ZONE 'UTC' AS DATE) BETWEEN DATE '2024-05-04' AND DATE '2024-05-11'
), everyone AS (
  SELECT COUNT(DISTINCT user_id) FILTER (WHERE d = DATE '2024-05-11') AS u,
         COUNT(DISTINCT (d, user_id)) FILTER (WHERE d < DATE '2024-05-11') AS b FROM r
), c AS (
  SELECT gender, age, country, city, os, source,
         COUNT(DISTINCT user_id) FILTER (WHERE d = DATE '2024-05-11') AS users_day,
         COUNT(DISTINCT (d, user_id)) FILTER (WHERE d < DATE '2024-05-11') AS b
  FROM r GROUP BY CUBE (gender, age, country, city, os, source)
  HAVING GROUPING_ID(gender, age, country, city, os, source) < 63
     AND (gender IS NOT NULL OR GROUPING(gender) = 1) AND (age IS NOT NULL OR GROUPING(age) = 1)
     AND (country IS NOT NULL OR GROUPING(country) = 1) AND (city IS NOT NULL OR GROUPING(city) = 1)
     AND (os IS NOT NULL OR GROUPING(os) = 1) AND (source IS NOT NULL OR GROUPING(source) = 1)
), x AS (
  SELECT c.*, c.b / 7 AS baseline_mean,
         CASE WHEN c.b <> e.b THEN c.b / 7 * (e.u - users_day) / (e.b / 7 - c.b / 7) END AS expected
  FROM c, everyone e WHERE c.b * 100 >= e.b
)
SELECT gender, age, country, city, os, source, users_day, baseline_mean, expected,
       (expected - users_day) / SQRT(NULLIF(expected, 0)) AS score
FROM x
