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
, picked AS (
  SELECT 'max_temp' AS extreme, arg_max(record_id, (temp, -epoch_us(observed_at), -record_id)) AS record_id FROM d WHERE temp IS NOT NULL
  UNION ALL SELECT 'min_temp', arg_min(record_id, (temp, epoch_us(observed_at), record_id)) FROM d WHERE temp IS NOT NULL
  UNION ALL SELECT 'max_humidity', arg_max(record_id, (humidity, -epoch_us(observed_at), -record_id)) FROM d WHERE humidity IS NOT NULL
  UNION ALL SELECT 'min_humidity', arg_min(record_id, (humidity, epoch_us(observed_at), record_id)) FROM d WHERE humidity IS NOT NULL
)
SELECT p.extreme, d.record_id, d.city, d.temp, d.humidity, d.observed_at
FROM picked p JOIN d ON d.record_id = p.record_id
