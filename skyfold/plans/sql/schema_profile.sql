SELECT 1 AS position, 'obs_id' AS column_name, 'bigint' AS data_type,
       CAST(count(obs_id) AS BIGINT) AS non_null, CAST(count(*) AS BIGINT) AS total_rows FROM observations
UNION ALL SELECT 2, 'city', 'string', count(city), count(*) FROM observations
UNION ALL SELECT 3, 'temp', 'string', count(temp), count(*) FROM observations
UNION ALL SELECT 4, 'feels_like', 'double', count(*) FILTER (WHERE NOT lower(CAST(feels_like AS VARCHAR)) IN ('nan', '-nan')), count(*) FROM observations
UNION ALL SELECT 5, 'temp_min', 'double', count(*) FILTER (WHERE NOT lower(CAST(temp_min AS VARCHAR)) IN ('nan', '-nan')), count(*) FROM observations
UNION ALL SELECT 6, 'temp_max', 'double', count(*) FILTER (WHERE NOT lower(CAST(temp_max AS VARCHAR)) IN ('nan', '-nan')), count(*) FROM observations
UNION ALL SELECT 7, 'humidity', 'string', count(humidity), count(*) FROM observations
UNION ALL SELECT 8, 'pressure', 'string', count(pressure), count(*) FROM observations
UNION ALL SELECT 9, 'description', 'string', count(description), count(*) FROM observations
UNION ALL SELECT 10, 'wind_speed', 'double', count(*) FILTER (WHERE NOT lower(CAST(wind_speed AS VARCHAR)) IN ('nan', '-nan')), count(*) FROM observations
UNION ALL SELECT 11, 'cloud_pct', 'double', count(*) FILTER (WHERE NOT lower(CAST(cloud_pct AS VARCHAR)) IN ('nan', '-nan')), count(*) FROM observations
UNION ALL SELECT 12, 'observed_at', 'timestamp', count(observed_at), count(*) FROM observations
