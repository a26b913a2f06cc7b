SELECT CAST(row_number() OVER (ORDER BY observed_at ASC NULLS FIRST, record_id) AS BIGINT) AS pos,
       record_id, city, temp, humidity, observed_at
FROM obs_history
