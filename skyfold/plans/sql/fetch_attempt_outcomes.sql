WITH b AS (SELECT DISTINCT response_id, run_id, location_id, attempt, status FROM responses WHERE source = 'batch'),
g AS (
  SELECT run_id, location_id, count(*) AS attempts,
         arg_max_null(status, (attempt, response_id)) AS last_status,
         bool_or(coalesce(status = 200, false)) AS ok
  FROM b GROUP BY run_id, location_id
)
SELECT run_id, location_id, CAST(attempts AS BIGINT) AS attempts, CAST(last_status AS INTEGER) AS last_status,
       CASE WHEN ok THEN 'success'
            WHEN last_status BETWEEN 400 AND 499 AND last_status <> 429 THEN 'permanent'
            ELSE 'exhausted' END AS outcome,
       CAST(5 * (pow(2, attempts - 1) - 1) AS BIGINT) AS backoff_seconds
FROM g
