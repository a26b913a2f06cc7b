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
, s AS (
  SELECT regr_sxy(temp, humidity) AS sxy, regr_sxx(temp, humidity) AS sh, regr_syy(temp, humidity) AS st,
         regr_sxx(temp, temp) AS stt, regr_sxx(humidity, humidity) AS shh
  FROM d
)
SELECT 'temp' AS col_a, 'temp' AS col_b, CASE WHEN stt > 0 THEN 1.0 END AS r FROM s
UNION ALL SELECT 'temp', 'humidity', CASE WHEN sh * st > 0 THEN round_even(sxy / sqrt(sh * st) * 100, 0) / 100 END FROM s
UNION ALL SELECT 'humidity', 'temp', CASE WHEN sh * st > 0 THEN round_even(sxy / sqrt(sh * st) * 100, 0) / 100 END FROM s
UNION ALL SELECT 'humidity', 'humidity', CASE WHEN shh > 0 THEN 1.0 END FROM s
