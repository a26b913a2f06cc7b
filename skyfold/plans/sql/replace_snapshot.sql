WITH cleaned AS ({{cleaned_observations}})
SELECT obs_id, city, temp, feels_like, temp_min, temp_max, humidity, pressure, description, wind_speed,
       cloud_pct, observed_at, weekday, temp_band, CAST(NULL AS VARCHAR) AS note
FROM cleaned
UNION ALL
SELECT obs_id, city, temp, feels_like, temp_min, temp_max, humidity, pressure, description, wind_speed,
       cloud_pct, observed_at, CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR), note
FROM obs_snapshot WHERE NOT EXISTS (SELECT 1 FROM cleaned)
