WITH r AS (
  SELECT DISTINCT response_id, run_id, location_id, requested_name, source, fetched_at, body
  FROM responses WHERE status = 200
), p AS (
  SELECT *,
         CASE WHEN body IS NULL THEN 'no_body'
              WHEN NOT coalesce(json_valid(body), false) OR json_type(body) <> 'OBJECT' THEN 'not_json'
              WHEN json_extract(body, '$.main.temp') IS NULL OR json_extract(body, '$.main.feels_like') IS NULL
                OR json_extract(body, '$.main.temp_min') IS NULL OR json_extract(body, '$.main.temp_max') IS NULL
                OR json_extract(body, '$.main.humidity') IS NULL OR json_extract(body, '$.main.pressure') IS NULL
                OR json_extract(body, '$.wind.speed') IS NULL OR json_extract(body, '$.clouds.all') IS NULL
                OR json_extract(body, '$.dt') IS NULL OR json_extract(body, '$.weather[0].description') IS NULL
                THEN 'missing_path' END AS reason
  FROM r
)
SELECT response_id, location_id, run_id, reason FROM p WHERE reason IS NOT NULL
