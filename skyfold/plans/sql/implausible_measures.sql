SELECT obs_id, measure, city, value
FROM (UNPIVOT ({{cleaned_observations}}) ON temp, feels_like, temp_min, temp_max, humidity, pressure, wind_speed, cloud_pct
      INTO NAME measure VALUE value)
WHERE CASE WHEN measure IN ('humidity', 'cloud_pct') THEN value NOT BETWEEN 0 AND 100
           WHEN measure = 'pressure' THEN value NOT BETWEEN 850 AND 1100
           WHEN measure = 'wind_speed' THEN value NOT BETWEEN 0 AND 120
           ELSE value NOT BETWEEN -100 AND 70 END
