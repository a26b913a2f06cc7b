SELECT obs_id,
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
       CASE WHEN lower(CAST(wind_speed AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE wind_speed END AS wind_speed,
       CASE WHEN lower(CAST(cloud_pct AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE cloud_pct END AS cloud_pct
FROM observations
