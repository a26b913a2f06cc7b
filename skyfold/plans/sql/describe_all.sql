SELECT 'obs_id' AS column_name, s AS statistic, x AS num_value, CAST(NULL AS VARCHAR) AS text_value,
       CAST(NULL AS TIMESTAMPTZ) AS time_value
FROM (SELECT CAST(count(CAST(obs_id AS DOUBLE)) AS DOUBLE) AS "count", avg(CAST(obs_id AS DOUBLE)) AS mean, stddev_samp(CAST(obs_id AS DOUBLE)) AS std, min(CAST(obs_id AS DOUBLE)) AS "min",
             quantile_cont(CAST(obs_id AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(obs_id AS DOUBLE), 0.5) AS q2, quantile_cont(CAST(obs_id AS DOUBLE), 0.75) AS q3,
             max(CAST(obs_id AS DOUBLE)) AS "max" FROM observations)
UNPIVOT (x FOR s IN ("count", mean, std, "min", q1 AS '25%', q2 AS '50%', q3 AS '75%', "max"))
UNION ALL
SELECT 'feels_like' AS column_name, s AS statistic, x AS num_value, CAST(NULL AS VARCHAR) AS text_value,
       CAST(NULL AS TIMESTAMPTZ) AS time_value
FROM (SELECT CAST(count(CAST(CASE WHEN lower(CAST(feels_like AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE feels_like END AS DOUBLE)) AS DOUBLE) AS "count", avg(CAST(CASE WHEN lower(CAST(feels_like AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE feels_like END AS DOUBLE)) AS mean, stddev_samp(CAST(CASE WHEN lower(CAST(feels_like AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE feels_like END AS DOUBLE)) AS std, min(CAST(CASE WHEN lower(CAST(feels_like AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE feels_like END AS DOUBLE)) AS "min",
             quantile_cont(CAST(CASE WHEN lower(CAST(feels_like AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE feels_like END AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(CASE WHEN lower(CAST(feels_like AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE feels_like END AS DOUBLE), 0.5) AS q2, quantile_cont(CAST(CASE WHEN lower(CAST(feels_like AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE feels_like END AS DOUBLE), 0.75) AS q3,
             max(CAST(CASE WHEN lower(CAST(feels_like AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE feels_like END AS DOUBLE)) AS "max" FROM observations)
UNPIVOT (x FOR s IN ("count", mean, std, "min", q1 AS '25%', q2 AS '50%', q3 AS '75%', "max"))
UNION ALL
SELECT 'temp_min' AS column_name, s AS statistic, x AS num_value, CAST(NULL AS VARCHAR) AS text_value,
       CAST(NULL AS TIMESTAMPTZ) AS time_value
FROM (SELECT CAST(count(CAST(CASE WHEN lower(CAST(temp_min AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE temp_min END AS DOUBLE)) AS DOUBLE) AS "count", avg(CAST(CASE WHEN lower(CAST(temp_min AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE temp_min END AS DOUBLE)) AS mean, stddev_samp(CAST(CASE WHEN lower(CAST(temp_min AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE temp_min END AS DOUBLE)) AS std, min(CAST(CASE WHEN lower(CAST(temp_min AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE temp_min END AS DOUBLE)) AS "min",
             quantile_cont(CAST(CASE WHEN lower(CAST(temp_min AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE temp_min END AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(CASE WHEN lower(CAST(temp_min AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE temp_min END AS DOUBLE), 0.5) AS q2, quantile_cont(CAST(CASE WHEN lower(CAST(temp_min AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE temp_min END AS DOUBLE), 0.75) AS q3,
             max(CAST(CASE WHEN lower(CAST(temp_min AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE temp_min END AS DOUBLE)) AS "max" FROM observations)
UNPIVOT (x FOR s IN ("count", mean, std, "min", q1 AS '25%', q2 AS '50%', q3 AS '75%', "max"))
UNION ALL
SELECT 'temp_max' AS column_name, s AS statistic, x AS num_value, CAST(NULL AS VARCHAR) AS text_value,
       CAST(NULL AS TIMESTAMPTZ) AS time_value
FROM (SELECT CAST(count(CAST(CASE WHEN lower(CAST(temp_max AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE temp_max END AS DOUBLE)) AS DOUBLE) AS "count", avg(CAST(CASE WHEN lower(CAST(temp_max AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE temp_max END AS DOUBLE)) AS mean, stddev_samp(CAST(CASE WHEN lower(CAST(temp_max AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE temp_max END AS DOUBLE)) AS std, min(CAST(CASE WHEN lower(CAST(temp_max AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE temp_max END AS DOUBLE)) AS "min",
             quantile_cont(CAST(CASE WHEN lower(CAST(temp_max AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE temp_max END AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(CASE WHEN lower(CAST(temp_max AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE temp_max END AS DOUBLE), 0.5) AS q2, quantile_cont(CAST(CASE WHEN lower(CAST(temp_max AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE temp_max END AS DOUBLE), 0.75) AS q3,
             max(CAST(CASE WHEN lower(CAST(temp_max AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE temp_max END AS DOUBLE)) AS "max" FROM observations)
UNPIVOT (x FOR s IN ("count", mean, std, "min", q1 AS '25%', q2 AS '50%', q3 AS '75%', "max"))
UNION ALL
SELECT 'wind_speed' AS column_name, s AS statistic, x AS num_value, CAST(NULL AS VARCHAR) AS text_value,
       CAST(NULL AS TIMESTAMPTZ) AS time_value
FROM (SELECT CAST(count(CAST(CASE WHEN lower(CAST(wind_speed AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE wind_speed END AS DOUBLE)) AS DOUBLE) AS "count", avg(CAST(CASE WHEN lower(CAST(wind_speed AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE wind_speed END AS DOUBLE)) AS mean, stddev_samp(CAST(CASE WHEN lower(CAST(wind_speed AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE wind_speed END AS DOUBLE)) AS std, min(CAST(CASE WHEN lower(CAST(wind_speed AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE wind_speed END AS DOUBLE)) AS "min",
             quantile_cont(CAST(CASE WHEN lower(CAST(wind_speed AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE wind_speed END AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(CASE WHEN lower(CAST(wind_speed AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE wind_speed END AS DOUBLE), 0.5) AS q2, quantile_cont(CAST(CASE WHEN lower(CAST(wind_speed AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE wind_speed END AS DOUBLE), 0.75) AS q3,
             max(CAST(CASE WHEN lower(CAST(wind_speed AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE wind_speed END AS DOUBLE)) AS "max" FROM observations)
UNPIVOT (x FOR s IN ("count", mean, std, "min", q1 AS '25%', q2 AS '50%', q3 AS '75%', "max"))
UNION ALL
SELECT 'cloud_pct' AS column_name, s AS statistic, x AS num_value, CAST(NULL AS VARCHAR) AS text_value,
       CAST(NULL AS TIMESTAMPTZ) AS time_value
FROM (SELECT CAST(count(CAST(CASE WHEN lower(CAST(cloud_pct AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE cloud_pct END AS DOUBLE)) AS DOUBLE) AS "count", avg(CAST(CASE WHEN lower(CAST(cloud_pct AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE cloud_pct END AS DOUBLE)) AS mean, stddev_samp(CAST(CASE WHEN lower(CAST(cloud_pct AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE cloud_pct END AS DOUBLE)) AS std, min(CAST(CASE WHEN lower(CAST(cloud_pct AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE cloud_pct END AS DOUBLE)) AS "min",
             quantile_cont(CAST(CASE WHEN lower(CAST(cloud_pct AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE cloud_pct END AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(CASE WHEN lower(CAST(cloud_pct AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE cloud_pct END AS DOUBLE), 0.5) AS q2, quantile_cont(CAST(CASE WHEN lower(CAST(cloud_pct AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE cloud_pct END AS DOUBLE), 0.75) AS q3,
             max(CAST(CASE WHEN lower(CAST(cloud_pct AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE cloud_pct END AS DOUBLE)) AS "max" FROM observations)
UNPIVOT (x FOR s IN ("count", mean, std, "min", q1 AS '25%', q2 AS '50%', q3 AS '75%', "max"))
UNION ALL
SELECT 'city', s, x, NULL, NULL
FROM (SELECT CAST(sum(freq) AS DOUBLE) AS "count", CAST(count(*) AS DOUBLE) AS "unique",
             CAST(max(freq) AS DOUBLE) AS freq
      FROM (SELECT city AS t, count(*) AS freq FROM observations WHERE city IS NOT NULL GROUP BY city))
UNPIVOT INCLUDE NULLS (x FOR s IN ("count", "unique", freq))
UNION ALL
SELECT 'city', 'top', NULL, first(t ORDER BY freq DESC, t DESC), NULL
FROM (SELECT city AS t, count(*) AS freq FROM observations WHERE city IS NOT NULL GROUP BY city)
UNION ALL
SELECT 'temp', s, x, NULL, NULL
FROM (SELECT CAST(sum(freq) AS DOUBLE) AS "count", CAST(count(*) AS DOUBLE) AS "unique",
             CAST(max(freq) AS DOUBLE) AS freq
      FROM (SELECT temp AS t, count(*) AS freq FROM observations WHERE temp IS NOT NULL GROUP BY temp))
UNPIVOT INCLUDE NULLS (x FOR s IN ("count", "unique", freq))
UNION ALL
SELECT 'temp', 'top', NULL, first(t ORDER BY freq DESC, t DESC), NULL
FROM (SELECT temp AS t, count(*) AS freq FROM observations WHERE temp IS NOT NULL GROUP BY temp)
UNION ALL
SELECT 'humidity', s, x, NULL, NULL
FROM (SELECT CAST(sum(freq) AS DOUBLE) AS "count", CAST(count(*) AS DOUBLE) AS "unique",
             CAST(max(freq) AS DOUBLE) AS freq
      FROM (SELECT humidity AS t, count(*) AS freq FROM observations WHERE humidity IS NOT NULL GROUP BY humidity))
UNPIVOT INCLUDE NULLS (x FOR s IN ("count", "unique", freq))
UNION ALL
SELECT 'humidity', 'top', NULL, first(t ORDER BY freq DESC, t DESC), NULL
FROM (SELECT humidity AS t, count(*) AS freq FROM observations WHERE humidity IS NOT NULL GROUP BY humidity)
UNION ALL
SELECT 'pressure', s, x, NULL, NULL
FROM (SELECT CAST(sum(freq) AS DOUBLE) AS "count", CAST(count(*) AS DOUBLE) AS "unique",
             CAST(max(freq) AS DOUBLE) AS freq
      FROM (SELECT pressure AS t, count(*) AS freq FROM observations WHERE pressure IS NOT NULL GROUP BY pressure))
UNPIVOT INCLUDE NULLS (x FOR s IN ("count", "unique", freq))
UNION ALL
SELECT 'pressure', 'top', NULL, first(t ORDER BY freq DESC, t DESC), NULL
FROM (SELECT pressure AS t, count(*) AS freq FROM observations WHERE pressure IS NOT NULL GROUP BY pressure)
UNION ALL
SELECT 'description', s, x, NULL, NULL
FROM (SELECT CAST(sum(freq) AS DOUBLE) AS "count", CAST(count(*) AS DOUBLE) AS "unique",
             CAST(max(freq) AS DOUBLE) AS freq
      FROM (SELECT description AS t, count(*) AS freq FROM observations WHERE description IS NOT NULL GROUP BY description))
UNPIVOT INCLUDE NULLS (x FOR s IN ("count", "unique", freq))
UNION ALL
SELECT 'description', 'top', NULL, first(t ORDER BY freq DESC, t DESC), NULL
FROM (SELECT description AS t, count(*) AS freq FROM observations WHERE description IS NOT NULL GROUP BY description)
UNION ALL
SELECT 'observed_at', 'count', CAST(count(observed_at) AS DOUBLE), NULL, NULL FROM observations
UNION ALL
SELECT 'observed_at', 'mean', NULL, NULL,
       timezone('UTC', make_timestamp(CAST(round(avg(epoch_us(observed_at))) AS BIGINT))) FROM observations
UNION ALL
SELECT 'observed_at', 'min', NULL, NULL,
       timezone('UTC', make_timestamp(CAST(round(min(epoch_us(observed_at))) AS BIGINT))) FROM observations
UNION ALL
SELECT 'observed_at', '25%', NULL, NULL,
       timezone('UTC', make_timestamp(CAST(round(quantile_cont(epoch_us(observed_at), 0.25)) AS BIGINT))) FROM observations
UNION ALL
SELECT 'observed_at', '50%', NULL, NULL,
       timezone('UTC', make_timestamp(CAST(round(quantile_cont(epoch_us(observed_at), 0.5)) AS BIGINT))) FROM observations
UNION ALL
SELECT 'observed_at', '75%', NULL, NULL,
       timezone('UTC', make_timestamp(CAST(round(quantile_cont(epoch_us(observed_at), 0.75)) AS BIGINT))) FROM observations
UNION ALL
SELECT 'observed_at', 'max', NULL, NULL,
       timezone('UTC', make_timestamp(CAST(round(max(epoch_us(observed_at))) AS BIGINT))) FROM observations
