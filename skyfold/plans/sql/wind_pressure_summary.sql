WITH cleaned AS ({{cleaned_observations}})
SELECT city,
       round_even(CAST(sum(CAST(wind_speed AS DECIMAL(20, 6))) * 100 AS DOUBLE) / count(wind_speed), 0) / 100 AS wind_mean,
       round_even(CAST(sum(CAST(pressure AS DECIMAL(20, 6))) * 100 AS DOUBLE) / count(pressure), 0) / 100 AS pressure_mean
FROM cleaned
GROUP BY city
