WITH cleaned AS ({{cleaned_observations}})
SELECT CAST((SELECT count(*) FROM observations
             WHERE city IS NOT NULL AND temp IS NOT NULL AND description IS NOT NULL
               AND regexp_full_match(regexp_replace(temp, '^\s+|\s+$', '', 'g'),
                                     '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))
            - (SELECT count(*) FROM cleaned) AS BIGINT) AS duplicates
