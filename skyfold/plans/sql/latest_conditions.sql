WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY location_id
                               ORDER BY observed_at DESC NULLS LAST, fetched_at DESC, obs_id DESC) AS place
  FROM ({{accepted_responses}})
)
SELECT l.location_id, l.name, l.units, a.obs_id AS response_id, a.city, a.temp, a.humidity, a.pressure, a.wind_speed,
       a.description, a.observed_at
FROM locations l LEFT JOIN ranked a ON a.location_id = l.location_id AND a.place = 1
