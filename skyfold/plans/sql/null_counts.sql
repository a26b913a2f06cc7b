WITH r AS (
  SELECT *, (city IS NOT NULL AND temp IS NOT NULL AND description IS NOT NULL) AS keep
  FROM observations
)
SELECT 'obs_id' AS column_name, CAST(count(*) FILTER (WHERE obs_id IS NULL) AS BIGINT) AS nulls_before,
       CAST(count(*) FILTER (WHERE obs_id IS NULL AND keep) AS BIGINT) AS nulls_after FROM r
UNION ALL SELECT 'city', count(*) FILTER (WHERE city IS NULL), count(*) FILTER (WHERE city IS NULL AND keep) FROM r
UNION ALL SELECT 'temp', count(*) FILTER (WHERE temp IS NULL), count(*) FILTER (WHERE temp IS NULL AND keep) FROM r
UNION ALL SELECT 'feels_like', count(*) FILTER (WHERE feels_like IS NULL OR lower(CAST(feels_like AS VARCHAR)) IN ('nan', '-nan')),
                 count(*) FILTER (WHERE (feels_like IS NULL OR lower(CAST(feels_like AS VARCHAR)) IN ('nan', '-nan')) AND keep) FROM r
UNION ALL SELECT 'temp_min', count(*) FILTER (WHERE temp_min IS NULL OR lower(CAST(temp_min AS VARCHAR)) IN ('nan', '-nan')),
                 count(*) FILTER (WHERE (temp_min IS NULL OR lower(CAST(temp_min AS VARCHAR)) IN ('nan', '-nan')) AND keep) FROM r
UNION ALL SELECT 'temp_max', count(*) FILTER (WHERE temp_max IS NULL OR lower(CAST(temp_max AS VARCHAR)) IN ('nan', '-nan')),
                 count(*) FILTER (WHERE (temp_max IS NULL OR lower(CAST(temp_max AS VARCHAR)) IN ('nan', '-nan')) AND keep) FROM r
UNION ALL SELECT 'humidity', count(*) FILTER (WHERE humidity IS NULL), count(*) FILTER (WHERE humidity IS NULL AND keep) FROM r
UNION ALL SELECT 'pressure', count(*) FILTER (WHERE pressure IS NULL), count(*) FILTER (WHERE pressure IS NULL AND keep) FROM r
UNION ALL SELECT 'description', count(*) FILTER (WHERE description IS NULL),
                 count(*) FILTER (WHERE description IS NULL AND keep) FROM r
UNION ALL SELECT 'wind_speed', count(*) FILTER (WHERE wind_speed IS NULL OR lower(CAST(wind_speed AS VARCHAR)) IN ('nan', '-nan')),
                 count(*) FILTER (WHERE (wind_speed IS NULL OR lower(CAST(wind_speed AS VARCHAR)) IN ('nan', '-nan')) AND keep) FROM r
UNION ALL SELECT 'cloud_pct', count(*) FILTER (WHERE cloud_pct IS NULL OR lower(CAST(cloud_pct AS VARCHAR)) IN ('nan', '-nan')),
                 count(*) FILTER (WHERE (cloud_pct IS NULL OR lower(CAST(cloud_pct AS VARCHAR)) IN ('nan', '-nan')) AND keep) FROM r
UNION ALL SELECT 'observed_at', count(*) FILTER (WHERE observed_at IS NULL),
                 count(*) FILTER (WHERE observed_at IS NULL AND keep) FROM r
