SELECT obs_id, city, temp, feels_like, temp_min, temp_max, humidity, pressure, description, wind_speed,
       cloud_pct, observed_at,
       CASE WHEN obs_id = (SELECT min(obs_id) FROM obs_snapshot WHERE city = 'Valmora')
            THEN 'Condiciones monitoreadas' ELSE note END AS note
FROM obs_snapshot
