WITH cleaned AS ({{cleaned_observations}})
SELECT city,
       round_even(CAST(sum(CAST(temp AS DECIMAL(20, 6))) * 100 AS DOUBLE) / count(temp), 0) / 100 AS temp_mean,
       round_even(min(temp) * 100, 0) / 100 AS temp_min,
       round_even(max(temp) * 100, 0) / 100 AS temp_max,
       round_even(CAST(sum(CAST(humidity AS DECIMAL(20, 6))) * 100 AS DOUBLE) / count(humidity), 0) / 100 AS humidity_mean,
       round_even(stddev_samp(humidity) * 100, 0) / 100 AS humidity_std
FROM cleaned
GROUP BY city
