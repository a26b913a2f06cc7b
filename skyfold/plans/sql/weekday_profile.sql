WITH cleaned AS ({{cleaned_observations}})
SELECT weekday,
       CAST(CASE weekday WHEN 'Lunes' THEN 1 WHEN 'Martes' THEN 2 WHEN 'Miércoles' THEN 3 WHEN 'Jueves' THEN 4
            WHEN 'Viernes' THEN 5 WHEN 'Sábado' THEN 6 WHEN 'Domingo' THEN 7 END AS INTEGER) AS weekday_order,
       CAST(count(*) AS BIGINT) AS rows,
       round_even(CAST(sum(CAST(temp AS DECIMAL(20, 6))) * 100 AS DOUBLE) / count(temp), 0) / 100 AS temp_mean,
       round_even(CAST(sum(CAST(humidity AS DECIMAL(20, 6))) * 100 AS DOUBLE) / count(humidity), 0) / 100 AS humidity_mean
FROM cleaned WHERE weekday IS NOT NULL
GROUP BY weekday
ORDER BY weekday_order
