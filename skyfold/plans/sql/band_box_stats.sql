WITH cleaned AS ({{cleaned_observations}}),
q AS (
  SELECT temp_band, count(*) AS n, quantile_cont(temp, 0.25) AS q1, quantile_cont(temp, 0.5) AS median,
         quantile_cont(temp, 0.75) AS q3
  FROM cleaned GROUP BY temp_band
), f AS (
  SELECT *, q1 - 1.5 * (q3 - q1) AS lo_f, q3 + 1.5 * (q3 - q1) AS hi_f FROM q
)
SELECT f.temp_band,
       CAST(CASE f.temp_band WHEN 'Frío Extremo' THEN 1 WHEN 'Frío' THEN 2 WHEN 'Templado' THEN 3
            WHEN 'Cálido' THEN 4 WHEN 'Calor Extremo' THEN 5 END AS INTEGER) AS band_order,
       CAST(f.n AS BIGINT) AS n, f.q1, f.median, f.q3,
       min(c.temp) FILTER (WHERE c.temp >= f.lo_f AND c.temp <= f.hi_f) AS whisker_low,
       max(c.temp) FILTER (WHERE c.temp >= f.lo_f AND c.temp <= f.hi_f) AS whisker_high,
       CAST(count(*) FILTER (WHERE c.temp < f.lo_f OR c.temp > f.hi_f) AS BIGINT) AS outliers
FROM f JOIN cleaned c ON c.temp_band = f.temp_band
GROUP BY f.temp_band, f.n, f.q1, f.median, f.q3
ORDER BY band_order
