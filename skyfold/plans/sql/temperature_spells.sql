WITH highs AS (
  SELECT city, CAST(observed_at AT TIME ZONE 'UTC' AS DATE) AS day, max(temp) AS high
  FROM obs_history
  WHERE observed_at IS NOT NULL AND lower(CAST(temp AS VARCHAR)) NOT IN ('nan', '-nan')
  GROUP BY ALL
), banded AS (
  SELECT *, CASE WHEN high < 10 THEN 'Frío Extremo' WHEN high < 18 THEN 'Frío' WHEN high < 25 THEN 'Templado'
                 WHEN high < 30 THEN 'Cálido' ELSE 'Calor Extremo' END AS temp_band
  FROM highs
), marked AS (
  SELECT *, lag(day) OVER w IS DISTINCT FROM day - 1 OR lag(temp_band) OVER w <> temp_band AS starts
  FROM banded WINDOW w AS (PARTITION BY city ORDER BY day)
), numbered AS (
  SELECT *, sum(CAST(starts AS INT)) OVER (PARTITION BY city ORDER BY day) AS spell FROM marked
)
SELECT city, min(day) AS start_date, max(day) AS end_date, CAST(count(*) AS BIGINT) AS days,
       any_value(temp_band) AS temp_band, max(high) AS peak
FROM numbered GROUP BY city, spell
