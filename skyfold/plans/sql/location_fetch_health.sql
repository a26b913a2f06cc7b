WITH b AS (SELECT DISTINCT response_id, run_id, location_id, attempt, status, fetched_at
           FROM responses WHERE source = 'batch'),
o AS (
  SELECT run_id, location_id, count(*) AS attempts,
         arg_max_null(status, (attempt, response_id)) AS last_status,
         bool_or(coalesce(status = 200, false)) AS ok
  FROM b GROUP BY run_id, location_id
), c AS (
  SELECT location_id, count(*) AS runs,
         count(*) FILTER (WHERE ok) AS succeeded,
         count(*) FILTER (WHERE NOT ok AND last_status BETWEEN 400 AND 499 AND last_status <> 429) AS permanent,
         count(*) FILTER (WHERE NOT ok AND NOT coalesce(last_status BETWEEN 400 AND 499 AND last_status <> 429, false)) AS exhausted,
         sum(attempts) AS attempts
  FROM o GROUP BY location_id
), s AS (SELECT location_id, max(fetched_at) AS last_success_at FROM b WHERE status = 200 GROUP BY location_id)
SELECT c.location_id, CAST(runs AS BIGINT) AS runs, CAST(succeeded AS BIGINT) AS succeeded,
       CAST(permanent AS BIGINT) AS permanent, CAST(exhausted AS BIGINT) AS exhausted,
       CAST(attempts AS BIGINT) AS attempts, s.last_success_at
FROM c LEFT JOIN s ON s.location_id = c.location_id
