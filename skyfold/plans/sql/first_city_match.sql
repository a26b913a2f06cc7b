SELECT * FROM obs_snapshot WHERE city = 'Valmora' ORDER BY obs_id LIMIT 1
