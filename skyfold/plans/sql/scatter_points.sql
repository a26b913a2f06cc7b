WITH cleaned AS ({{cleaned_observations}})
SELECT city, temp, humidity, CAST(count(*) AS BIGINT) AS points
FROM cleaned WHERE temp IS NOT NULL AND humidity IS NOT NULL
GROUP BY city, temp, humidity
