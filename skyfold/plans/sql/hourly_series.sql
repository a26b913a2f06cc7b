WITH p AS (
  SELECT CAST(hour(observed_at AT TIME ZONE 'UTC') AS INTEGER) AS hour,
         round_even(CAST(sum(CAST(temp AS DECIMAL(20, 6))) * 100 AS DOUBLE) / count(temp), 0) / 100 AS temp_mean
  FROM readings WHERE observed_at IS NOT NULL GROUP BY 1
)
SELECT hour, temp_mean, CASE WHEN temp_mean IS NOT NULL THEN printf('%.1f', temp_mean) || '°C' END AS label
FROM p
