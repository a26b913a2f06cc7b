WITH cleaned AS ({{cleaned_observations}})
SELECT temp_band, CAST(count(*) AS BIGINT) AS rows
FROM cleaned WHERE temp_band IS NOT NULL
GROUP BY temp_band
ORDER BY rows DESC, temp_band
