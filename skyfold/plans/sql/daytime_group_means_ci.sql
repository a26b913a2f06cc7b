WITH h AS (
  SELECT record_id, city, temp, humidity, observed_at,
         (observed_at AT TIME ZONE 'UTC') - INTERVAL 5 HOUR AS local_at,
         CAST(hour(observed_at AT TIME ZONE 'UTC') AS INTEGER) AS hour_utc,
         CAST(hour((observed_at AT TIME ZONE 'UTC') - INTERVAL 5 HOUR) AS INTEGER) AS hour_local
  FROM obs_history
), d AS (
  SELECT * FROM h
  WHERE coalesce(hour_local BETWEEN 8 AND 18, false)
     OR NOT EXISTS (SELECT 1 FROM h WHERE hour_local BETWEEN 8 AND 18)
)
, long AS (
  SELECT city, 'temp' AS measure, temp AS v FROM d UNION ALL SELECT city, 'humidity', humidity FROM d
), st AS (SELECT city, measure, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS s FROM long GROUP BY city, measure)
SELECT city, measure, CAST(n AS BIGINT) AS n, mean,
       CASE WHEN n > 1 THEN mean - 1.96 * s / sqrt(n) END AS ci_low,
       CASE WHEN n > 1 THEN mean + 1.96 * s / sqrt(n) END AS ci_high
FROM st WHERE n > 0
