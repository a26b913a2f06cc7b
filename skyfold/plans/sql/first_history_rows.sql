SELECT record_id, city, wind_speed, pressure, inserted_at FROM obs_history ORDER BY record_id LIMIT 3
