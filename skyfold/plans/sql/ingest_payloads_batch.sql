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
SELECT response_id AS obs_id, json_extract_string(body, '$.name') AS city,
       CASE WHEN regexp_full_match(regexp_replace(json_extract_string(body, '$.main.temp'), '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(json_extract_string(body, '$.main.temp'), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS temp,
       CASE WHEN regexp_full_match(regexp_replace(json_extract_string(body, '$.main.feels_like'), '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(json_extract_string(body, '$.main.feels_like'), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS feels_like,
       CASE WHEN regexp_full_match(regexp_replace(json_extract_string(body, '$.main.temp_min'), '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(json_extract_string(body, '$.main.temp_min'), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS temp_min,
       CASE WHEN regexp_full_match(regexp_replace(json_extract_string(body, '$.main.temp_max'), '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(json_extract_string(body, '$.main.temp_max'), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS temp_max,
       CASE WHEN regexp_full_match(regexp_replace(json_extract_string(body, '$.main.humidity'), '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(json_extract_string(body, '$.main.humidity'), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS humidity,
       CASE WHEN regexp_full_match(regexp_replace(json_extract_string(body, '$.main.pressure'), '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(json_extract_string(body, '$.main.pressure'), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS pressure,
       json_extract_string(body, '$.weather[0].description') AS description,
       CASE WHEN regexp_full_match(regexp_replace(json_extract_string(body, '$.wind.speed'), '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(json_extract_string(body, '$.wind.speed'), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS wind_speed,
       CASE WHEN regexp_full_match(regexp_replace(json_extract_string(body, '$.clouds.all'), '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(json_extract_string(body, '$.clouds.all'), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS cloud_pct,
       to_timestamp(CASE WHEN regexp_full_match(regexp_replace(json_extract_string(body, '$.dt'), '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(json_extract_string(body, '$.dt'), '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS observed_at
FROM p WHERE reason IS NULL
