WITH cleaned AS ({{cleaned_observations}}),
s AS (SELECT count(temp) AS n, stddev_samp(temp) AS sd, min(temp) AS lo, max(temp) AS hi FROM cleaned),
p AS (
  SELECT CAST(i AS INTEGER) AS point, lo + (i - 1) * (hi - lo) / 199 AS x,
         sd * pow(n, -0.2) AS h, (hi - lo) / 5 AS w
  FROM s, range(1, 201) t(i) WHERE n >= 2 AND sd > 0
)
SELECT point, x, w / (h * sqrt(2 * pi())) * sum(exp(-pow((x - c.temp) / h, 2) / 2)) AS density
FROM p, cleaned c WHERE c.temp IS NOT NULL
GROUP BY point, x, w, h
