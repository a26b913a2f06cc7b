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
SELECT city,
       round_even(CAST(sum(CAST(temp AS DECIMAL(20, 6))) * 100 AS DOUBLE) / count(temp), 0) / 100 AS temp_mean, round_even(min(temp) * 100, 0) / 100 AS temp_min,
       round_even(max(temp) * 100, 0) / 100 AS temp_max, round_even(CAST(sum(CAST(humidity AS DECIMAL(20, 6))) * 100 AS DOUBLE) / count(humidity), 0) / 100 AS humidity_mean,
       round_even(min(humidity) * 100, 0) / 100 AS humidity_min, round_even(max(humidity) * 100, 0) / 100 AS humidity_max
FROM d GROUP BY city
