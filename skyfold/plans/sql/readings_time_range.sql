SELECT CAST(count(*) AS BIGINT) AS readings, min(observed_at) AS first_observed_at,
       max(observed_at) AS last_observed_at
FROM readings
