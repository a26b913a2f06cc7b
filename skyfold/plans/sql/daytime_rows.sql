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
SELECT record_id, city, temp, humidity, observed_at, local_at, hour_utc, hour_local FROM d
