WITH l AS (
  SELECT city, (epoch_us(ingested_at) - epoch_us(observed_at)) / 1e6 AS lag
  FROM readings WHERE observed_at IS NOT NULL AND ingested_at IS NOT NULL
)
SELECT city, CAST(count(*) AS BIGINT) AS n, quantile_cont(lag, 0.5) AS median_lag_s, max(lag) AS max_lag_s,
       CAST(count(*) FILTER (WHERE lag > 3600) AS BIGINT) AS late_rows
FROM l GROUP BY city
