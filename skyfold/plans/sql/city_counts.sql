WITH cleaned AS ({{cleaned_observations}})
SELECT city, CAST(count(*) AS BIGINT) AS rows
FROM cleaned WHERE city IS NOT NULL
GROUP BY city
ORDER BY rows DESC, city
