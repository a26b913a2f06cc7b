WITH held AS (
  SELECT city, location_id, count(*) AS responses FROM ({{accepted_responses}}) WHERE city IS NOT NULL GROUP BY ALL
)
SELECT h.city, h.location_id, s.locations, h.responses, l.country, l.latitude, l.longitude
FROM held h
JOIN (SELECT city, count(*) AS locations FROM held GROUP BY city HAVING count(*) > 1) s ON s.city = h.city
LEFT JOIN locations l ON l.location_id = h.location_id
