WITH kept AS (
  SELECT min(obs_id) AS obs_id, run_id, city, temp, feels_like, temp_min, temp_max, humidity, pressure, description,
         wind_speed, cloud_pct, observed_at, arg_min(fetched_at, obs_id) AS fetched_at
  FROM ({{accepted_responses}})
  WHERE source = 'batch' AND city IS NOT NULL AND temp IS NOT NULL AND description IS NOT NULL
  GROUP BY ALL
)
SELECT * EXCLUDE (fetched_at), run_id = (SELECT run_id FROM kept ORDER BY fetched_at DESC, run_id DESC LIMIT 1) AS current
FROM kept
