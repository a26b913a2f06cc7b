SELECT CAST(row_number() OVER (ORDER BY temp DESC, obs_id) AS INTEGER) AS rank, obs_id, city, temp
FROM obs_snapshot WHERE temp IS NOT NULL
ORDER BY temp DESC, obs_id
LIMIT 5
