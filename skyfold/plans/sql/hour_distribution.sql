SELECT 'utc' AS clock, CAST(hour(observed_at AT TIME ZONE 'UTC') AS INTEGER) AS hour, CAST(count(*) AS BIGINT) AS rows
FROM obs_history WHERE observed_at IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'local', CAST(hour((observed_at AT TIME ZONE 'UTC') - INTERVAL 5 HOUR) AS INTEGER), count(*)
FROM obs_history WHERE observed_at IS NOT NULL GROUP BY 2
