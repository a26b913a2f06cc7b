WITH cleaned AS ({{cleaned_observations}}),
picked AS (
  SELECT 'max_wind' AS extreme, arg_max(obs_id, (wind_speed, -obs_id)) AS obs_id FROM cleaned WHERE wind_speed IS NOT NULL
  UNION ALL
  SELECT 'max_pressure', arg_max(obs_id, (pressure, -obs_id)) FROM cleaned WHERE pressure IS NOT NULL
)
SELECT p.extreme, c.obs_id, c.city, c.wind_speed, c.pressure, c.observed_at
FROM picked p JOIN cleaned c ON c.obs_id = p.obs_id
