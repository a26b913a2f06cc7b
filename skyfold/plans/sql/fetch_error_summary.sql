WITH b AS (SELECT DISTINCT response_id, location_id, status, error FROM responses WHERE source = 'batch')
SELECT location_id, CAST(count(*) AS BIGINT) AS attempts,
       CAST(count(*) FILTER (WHERE status = 200) AS BIGINT) AS ok,
       CAST(count(*) FILTER (WHERE status = 429) AS BIGINT) AS rate_limited,
       CAST(count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS BIGINT) AS server_errors,
       CAST(count(*) FILTER (WHERE status BETWEEN 400 AND 499 AND status <> 429) AS BIGINT) AS client_errors,
       CAST(count(*) FILTER (WHERE status IS NULL AND error = 'timeout') AS BIGINT) AS timeouts,
       CAST(count(*) FILTER (WHERE status IS NULL AND error = 'connection error') AS BIGINT) AS connection_errors,
       CAST(count(*) FILTER (WHERE NOT coalesce(status = 200 OR status = 429 OR status BETWEEN 400 AND 599
                                                OR (status IS NULL AND error IN ('timeout', 'connection error')), false))
            AS BIGINT) AS other
FROM b GROUP BY location_id
