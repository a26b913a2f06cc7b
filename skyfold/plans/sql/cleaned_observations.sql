SELECT min(obs_id) AS obs_id, city, temp, feels_like, temp_min, temp_max, humidity, pressure,
       description, wind_speed, cloud_pct, observed_at, weekday, temp_band
FROM (
  SELECT *,
         CASE isodow(observed_at AT TIME ZONE 'UTC')
              WHEN 1 THEN 'Lunes' WHEN 2 THEN 'Martes' WHEN 3 THEN 'Miércoles'
              WHEN 4 THEN 'Jueves' WHEN 5 THEN 'Viernes' WHEN 6 THEN 'Sábado'
              WHEN 7 THEN 'Domingo' END AS weekday,
         CASE WHEN temp < 10 THEN 'Frío Extremo' WHEN temp < 18 THEN 'Frío'
              WHEN temp < 25 THEN 'Templado' WHEN temp < 30 THEN 'Cálido'
              ELSE 'Calor Extremo' END AS temp_band
  FROM (
    SELECT obs_id, city,
           CASE WHEN regexp_full_match(regexp_replace(temp, '^\s+|\s+$', '', 'g'),
                                       '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN CAST(regexp_replace(temp, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS temp,
           CASE WHEN lower(CAST(feels_like AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE feels_like END AS feels_like,
           CASE WHEN lower(CAST(temp_min AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE temp_min END AS temp_min,
           CASE WHEN lower(CAST(temp_max AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE temp_max END AS temp_max,
           CASE WHEN regexp_full_match(regexp_replace(humidity, '^\s+|\s+$', '', 'g'),
                                       '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN CAST(regexp_replace(humidity, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS humidity,
           CASE WHEN regexp_full_match(regexp_replace(pressure, '^\s+|\s+$', '', 'g'),
                                       '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN CAST(regexp_replace(pressure, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS pressure,
           description,
           CASE WHEN lower(CAST(wind_speed AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE wind_speed END AS wind_speed,
           CASE WHEN lower(CAST(cloud_pct AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE cloud_pct END AS cloud_pct,
           observed_at
    FROM observations
    WHERE city IS NOT NULL AND temp IS NOT NULL AND description IS NOT NULL
  ) coerced
  WHERE temp IS NOT NULL
) labelled
GROUP BY city, temp, feels_like, temp_min, temp_max, humidity, pressure, description,
         wind_speed, cloud_pct, observed_at, weekday, temp_band
