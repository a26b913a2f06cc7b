SELECT 'locations' AS table_name, CAST(count(*) AS BIGINT) AS rows, count(*) = 0 AS is_empty FROM locations
UNION ALL SELECT 'responses', count(*), count(*) = 0 FROM responses
UNION ALL SELECT 'observations', count(*), count(*) = 0 FROM observations
UNION ALL SELECT 'obs_history', count(*), count(*) = 0 FROM obs_history
UNION ALL SELECT 'obs_snapshot', count(*), count(*) = 0 FROM obs_snapshot
UNION ALL SELECT 'readings', count(*), count(*) = 0 FROM readings
UNION ALL SELECT 'monitor_runs', count(*), count(*) = 0 FROM monitor_runs
