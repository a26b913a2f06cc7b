SELECT city, CAST(count(*) AS BIGINT) AS readings, CAST(count(DISTINCT observed_at) AS BIGINT) AS distinct_observed,
       CAST(count(observed_at) - count(DISTINCT observed_at) AS BIGINT) AS repeats
FROM readings GROUP BY city
