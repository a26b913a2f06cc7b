WITH attempts AS (
  SELECT DISTINCT response_id, location_id, status, fetched_at FROM responses
  WHERE status IS NULL OR status IN (200, 429) OR status BETWEEN 500 AND 599
), numbered AS (
  SELECT *, count(*) FILTER (status = 200) OVER w AS run,
         min(CASE WHEN status = 200 THEN fetched_at END) OVER (ORDER BY fetched_at, response_id
                                                               ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS recovered_at
  FROM attempts WINDOW w AS (ORDER BY fetched_at, response_id)
)
SELECT arg_min(response_id, (fetched_at, response_id)) AS first_response_id, min(fetched_at) AS started_at,
       max(fetched_at) AS last_failed_at, min(recovered_at) AS recovered_at, count(*) AS attempts,
       count(*) FILTER (status = 429) AS rate_limited, count(DISTINCT location_id) AS locations
FROM numbered WHERE status IS DISTINCT FROM 200
GROUP BY run HAVING count(DISTINCT location_id) > 1
