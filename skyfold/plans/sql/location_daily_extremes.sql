WITH dated AS (
  SELECT a.location_id, l.units, a.temp, a.observed_at,
         CAST((a.observed_at AT TIME ZONE 'UTC') + to_minutes(coalesce(l.utc_offset_minutes, -300)) AS DATE) AS local_date
  FROM ({{accepted_responses}}) a LEFT JOIN locations l ON l.location_id = a.location_id
  WHERE a.temp IS NOT NULL AND a.observed_at IS NOT NULL
)
SELECT location_id, local_date, any_value(units) AS units,
       max(temp) AS high, first(observed_at ORDER BY temp DESC, observed_at) AS high_at,
       min(temp) AS low, first(observed_at ORDER BY temp, observed_at) AS low_at
FROM dated GROUP BY location_id, local_date
