SELECT CAST(hour(observed_at AT TIME ZONE 'UTC') AS INTEGER) AS hour,
       CAST(row_number() OVER (PARTITION BY hour(observed_at AT TIME ZONE 'UTC')
                               ORDER BY observed_at, reading_id) AS BIGINT) AS pos,
       reading_id, observed_at, temp, humidity
FROM readings WHERE observed_at IS NOT NULL
