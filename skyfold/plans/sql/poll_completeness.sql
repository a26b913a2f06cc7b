WITH l AS (
  SELECT run_id, count(DISTINCT response_id) AS landed,
         count(DISTINCT response_id) FILTER (WHERE status = 200) AS succeeded
  FROM responses WHERE source = 'monitor' GROUP BY run_id
), s AS (SELECT run_id, count(*) AS stored FROM readings GROUP BY run_id)
SELECT m.run_id, m.location_id,
       CAST(CASE WHEN m.interval_seconds > 0 THEN (m.duration_minutes * 60) // m.interval_seconds END AS BIGINT) AS planned,
       CAST(coalesce(l.landed, 0) AS BIGINT) AS landed, CAST(coalesce(l.succeeded, 0) AS BIGINT) AS succeeded,
       CAST(coalesce(s.stored, 0) AS BIGINT) AS stored
FROM monitor_runs m LEFT JOIN l ON l.run_id = m.run_id LEFT JOIN s ON s.run_id = m.run_id
