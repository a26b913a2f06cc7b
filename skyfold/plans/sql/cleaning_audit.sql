WITH cleaned AS ({{cleaned_observations}}),
c AS (
  SELECT count(*) AS input,
         count(*) FILTER (WHERE city IS NOT NULL AND temp IS NOT NULL AND description IS NOT NULL) AS required,
         count(*) FILTER (WHERE city IS NOT NULL AND temp IS NOT NULL AND description IS NOT NULL
                          AND regexp_full_match(regexp_replace(temp, '^\s+|\s+$', '', 'g'),
                                                '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) AS parsed,
         (SELECT count(*) FROM cleaned) AS deduplicated
  FROM observations
)
SELECT 'input' AS stage, CAST(input AS BIGINT) AS rows, CAST(0 AS BIGINT) AS removed FROM c
UNION ALL SELECT 'required', CAST(required AS BIGINT), CAST(input - required AS BIGINT) FROM c
UNION ALL SELECT 'parsed', CAST(parsed AS BIGINT), CAST(required - parsed AS BIGINT) FROM c
UNION ALL SELECT 'deduplicated', CAST(deduplicated AS BIGINT), CAST(parsed - deduplicated AS BIGINT) FROM c
