WITH cleaned AS ({{cleaned_observations}}),
q AS (
  SELECT temp_band, quantile_cont(temp, 0.25) AS q1, quantile_cont(temp, 0.75) AS q3
  FROM cleaned GROUP BY temp_band
)
SELECT c.obs_id, c.temp_band, c.temp
FROM cleaned c JOIN q ON c.temp_band = q.temp_band
WHERE c.temp < q.q1 - 1.5 * (q.q3 - q.q1) OR c.temp > q.q3 + 1.5 * (q.q3 - q.q1)
