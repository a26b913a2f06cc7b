WITH polls AS (
  SELECT run_id, location_id, interval_seconds, p AS poll,
         started_at + to_seconds((p - 1) * interval_seconds) AS due_at
  FROM monitor_runs,
       unnest(range(1, CASE WHEN interval_seconds > 0
                            THEN CAST(duration_minutes AS BIGINT) * 60 // interval_seconds ELSE 0 END + 1)) AS s(p)
), seen AS (
  SELECT run_id, fetched_at AS seen_at FROM responses WHERE source = 'monitor'
  UNION ALL SELECT run_id, ingested_at FROM readings
)
SELECT run_id, poll, location_id, due_at
FROM polls
WHERE NOT EXISTS (SELECT 1 FROM seen WHERE seen.run_id = polls.run_id AND seen_at >= due_at
                  AND seen_at < due_at + to_seconds(interval_seconds))
