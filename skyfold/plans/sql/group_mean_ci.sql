WITH cleaned AS ({{cleaned_observations}}),
long AS (
  SELECT city, 'temp' AS measure, temp AS v FROM cleaned
  UNION ALL SELECT city, 'humidity', humidity FROM cleaned
  UNION ALL SELECT city, 'wind_speed', wind_speed FROM cleaned
  UNION ALL SELECT city, 'pressure', pressure FROM cleaned
), stats AS (
  SELECT city, measure, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS s
  FROM long GROUP BY city, measure
)
SELECT city, measure, CAST(n AS BIGINT) AS n, mean,
       CASE WHEN n > 1 THEN mean - 1.96 * s / sqrt(n) END AS ci_low,
       CASE WHEN n > 1 THEN mean + 1.96 * s / sqrt(n) END AS ci_high
FROM stats WHERE n > 0
