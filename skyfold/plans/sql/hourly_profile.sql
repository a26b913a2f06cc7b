SELECT CAST(hour(observed_at AT TIME ZONE 'UTC') AS INTEGER) AS hour,
       round_even(CAST(sum(CAST(temp AS DECIMAL(20, 6))) * 100 AS DOUBLE) / count(temp), 0) / 100 AS temp_mean,
       round_even(CAST(sum(CAST(humidity AS DECIMAL(20, 6))) * 100 AS DOUBLE) / count(humidity), 0) / 100 AS humidity_mean,
       round_even(CAST(sum(CAST(wind_speed AS DECIMAL(20, 6))) * 100 AS DOUBLE) / count(wind_speed), 0) / 100 AS wind_mean,
       CAST(count(*) AS BIGINT) AS readings
FROM readings GROUP BY 1 ORDER BY 1
