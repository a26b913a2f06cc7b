WITH cleaned AS ({{cleaned_observations}}),
picked AS (
  SELECT 'max_temp' AS extreme, arg_max(obs_id, (temp, -obs_id)) AS obs_id FROM cleaned WHERE temp IS NOT NULL
  UNION ALL
  SELECT 'min_temp', arg_min(obs_id, (temp, obs_id)) FROM cleaned WHERE temp IS NOT NULL
  UNION ALL
  SELECT 'max_humidity', arg_max(obs_id, (humidity, -obs_id)) FROM cleaned WHERE humidity IS NOT NULL
)
SELECT p.extreme, c.obs_id, c.city, c.temp, c.humidity, c.pressure, c.wind_speed, c.description,
       c.observed_at, c.weekday, c.temp_band
FROM picked p JOIN cleaned c ON c.obs_id = p.obs_id
