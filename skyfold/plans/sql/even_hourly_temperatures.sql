WITH seen AS (
  SELECT location_id, observed_at, arg_min(temp, obs_id) AS temp FROM ({{accepted_responses}})
  WHERE temp IS NOT NULL AND observed_at IS NOT NULL GROUP BY ALL
), hours AS (
  SELECT DISTINCT location_id, unnest(range(date_trunc('hour', observed_at), observed_at + INTERVAL 7 HOUR, INTERVAL 1 HOUR)) AS hour_at
  FROM seen
), around AS (
  SELECT h.*, b.observed_at AS before_at, b.temp AS before_temp
  FROM hours h ASOF JOIN seen b ON h.location_id = b.location_id AND h.hour_at >= b.observed_at
), both_sides AS (
  SELECT h.*, a.observed_at AS after_at, a.temp AS after_temp
  FROM around h ASOF JOIN seen a ON h.location_id = a.location_id AND h.hour_at <= a.observed_at
)
SELECT s.location_id, hour_at, units,
       CASE WHEN before_at = hour_at THEN before_temp
            ELSE before_temp + (after_temp - before_temp) * (epoch(hour_at) - epoch(before_at)) / (epoch(after_at) - epoch(before_at)) END AS temp,
       before_at, after_at
FROM both_sides s LEFT JOIN locations l ON l.location_id = s.location_id
WHERE after_at - before_at <= INTERVAL 6 HOUR
