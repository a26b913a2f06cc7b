WITH seen AS (
  SELECT location_id, observed_at, arg_min(pressure, obs_id) AS pressure FROM ({{accepted_responses}})
  WHERE pressure IS NOT NULL AND observed_at IS NOT NULL GROUP BY ALL
)
SELECT o.location_id, o.observed_at, o.pressure, max(p.pressure) AS peak_pressure,
       arg_max(p.observed_at, (p.pressure, p.observed_at)) AS peak_at, max(p.pressure) - o.pressure AS fall
FROM seen o JOIN seen p ON p.location_id = o.location_id AND p.observed_at < o.observed_at
                       AND p.observed_at >= o.observed_at - INTERVAL 3 HOUR
GROUP BY o.location_id, o.observed_at, o.pressure
HAVING max(p.pressure) - o.pressure >= 6
