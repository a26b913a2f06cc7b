WITH log AS (
  SELECT run_id, reading_id, temp, observed_at FROM readings
  UNION ALL
  SELECT run_id, reading_id, temp, observed_at FROM ({{monitor_readings}})
  WHERE reading_id NOT IN (SELECT reading_id FROM readings)
), rows AS (
  SELECT run_id, reading_id, observed_at,
         CASE WHEN lower(CAST(temp AS VARCHAR)) NOT IN ('nan', '-nan') THEN temp END AS temp
  FROM log
)
SELECT m.run_id, m.location_id, count(r.reading_id) AS readings, count(DISTINCT r.observed_at) AS observations,
       min(r.observed_at) AS first_observed_at, max(r.observed_at) AS last_observed_at,
       first(r.temp ORDER BY r.observed_at, r.reading_id) FILTER (r.temp IS NOT NULL AND r.observed_at IS NOT NULL) AS temp_first,
       first(r.temp ORDER BY r.observed_at DESC, r.reading_id) FILTER (r.temp IS NOT NULL AND r.observed_at IS NOT NULL) AS temp_last,
       min(r.temp) AS temp_min, max(r.temp) AS temp_max
FROM monitor_runs m LEFT JOIN rows r ON r.run_id = m.run_id
GROUP BY m.run_id, m.location_id
