WITH valid AS (
  SELECT location_id, radians(latitude) AS lat, radians(longitude) AS lon FROM locations
  WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
), able AS (
  SELECT * FROM valid WHERE location_id IN (SELECT location_id FROM ({{accepted_responses}}))
), pairs AS (
  SELECT v.location_id, a.location_id AS fallback_id,
         2 * 6371 * asin(sqrt(least(1, pow(sin((v.lat - a.lat) / 2), 2) + cos(v.lat) * cos(a.lat) * pow(sin((v.lon - a.lon) / 2), 2)))) AS distance_km
  FROM valid v JOIN able a ON a.location_id <> v.location_id
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY location_id ORDER BY distance_km, fallback_id) AS INT) AS rank FROM pairs
)
SELECT location_id, rank, fallback_id, distance_km FROM ranked WHERE rank <= 3
