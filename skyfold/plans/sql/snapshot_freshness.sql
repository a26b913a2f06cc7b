WITH s AS (
  SELECT city, count(*) AS snapshot_rows, max(observed_at) AS snapshot_observed_at
  FROM obs_snapshot WHERE city IS NOT NULL GROUP BY city
), h AS (SELECT city, max(observed_at) AS history_observed_at FROM obs_history WHERE city IS NOT NULL GROUP BY city),
r AS (SELECT city, max(observed_at) AS readings_observed_at FROM readings WHERE city IS NOT NULL GROUP BY city)
SELECT s.city, CAST(s.snapshot_rows AS BIGINT) AS snapshot_rows, s.snapshot_observed_at, h.history_observed_at,
       r.readings_observed_at,
       (epoch_us(h.history_observed_at) - epoch_us(s.snapshot_observed_at)) / 3.6e9 AS history_lag_hours,
       (epoch_us(r.readings_observed_at) - epoch_us(s.snapshot_observed_at)) / 3.6e9 AS readings_lag_hours
FROM s LEFT JOIN h ON h.city = s.city LEFT JOIN r ON r.city = s.city
