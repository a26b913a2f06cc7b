WITH firsts AS (
  SELECT obs_id, arg_min_null(city, record_id) AS city, arg_min_null(temp, record_id) AS temp,
         arg_min_null(humidity, record_id) AS humidity, arg_min_null(observed_at, record_id) AS observed_at
  FROM obs_history WHERE observed_at IS NOT NULL GROUP BY obs_id
)
SELECT city, CAST(observed_at AT TIME ZONE 'UTC' AS DATE) AS obs_date, CAST(count(*) AS BIGINT) AS observations,
       round_even(CAST(sum(CAST(temp AS DECIMAL(20, 6))) * 100 AS DOUBLE) / count(temp), 0) / 100 AS temp_mean, round_even(min(temp) * 100, 0) / 100 AS temp_min,
       round_even(max(temp) * 100, 0) / 100 AS temp_max, round_even(CAST(sum(CAST(humidity AS DECIMAL(20, 6))) * 100 AS DOUBLE) / count(humidity), 0) / 100 AS humidity_mean
FROM firsts GROUP BY 1, 2
