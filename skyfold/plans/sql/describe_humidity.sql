WITH cleaned AS ({{cleaned_observations}}),
s AS (
  SELECT CAST(count(humidity) AS DOUBLE) AS c, avg(humidity) AS mean, stddev_samp(humidity) AS std,
         min(humidity) AS mn, quantile_cont(humidity, 0.25) AS q1, quantile_cont(humidity, 0.5) AS q2,
         quantile_cont(humidity, 0.75) AS q3, max(humidity) AS mx
  FROM cleaned
)
SELECT 'count' AS statistic, c AS value FROM s
UNION ALL SELECT 'mean', mean FROM s
UNION ALL SELECT 'std', std FROM s
UNION ALL SELECT 'min', mn FROM s
UNION ALL SELECT '25%', q1 FROM s
UNION ALL SELECT '50%', q2 FROM s
UNION ALL SELECT '75%', q3 FROM s
UNION ALL SELECT 'max', mx FROM s
