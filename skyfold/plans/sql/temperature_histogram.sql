WITH cleaned AS ({{cleaned_observations}}),
r AS (
  SELECT CASE WHEN min(temp) = max(temp) THEN min(temp) - 0.5 ELSE min(temp) END AS lo,
         CASE WHEN min(temp) = max(temp) THEN max(temp) + 0.5 ELSE max(temp) END AS hi
  FROM cleaned
), bins AS (
  SELECT b AS bin, lo + (b - 1) * (hi - lo) / 5 AS lower, lo + b * (hi - lo) / 5 AS upper
  FROM r, range(1, 6) t(b) WHERE lo IS NOT NULL
)
SELECT CAST(bin AS INTEGER) AS bin, lower, upper,
       CAST((SELECT count(*) FROM cleaned
             WHERE temp >= lower AND (temp < upper OR (bin = 5 AND temp <= upper))) AS BIGINT) AS rows
FROM bins
