WITH
-- @include store_base
, r AS (
    SELECT series_id, timestamp, count(aqi) OVER f AS n, avg(aqi) OVER f AS m, stddev_samp(aqi) OVER f AS s
    FROM base WINDOW f AS (PARTITION BY series_id ORDER BY timestamp ROWS BETWEEN 23 PRECEDING AND CURRENT ROW)
)
SELECT series_id, timestamp, CASE WHEN n = 24 THEN m END AS mean_24_strict, CASE WHEN n = 24 THEN s END AS std_24_strict,
       m AS mean_24_partial, coalesce(s, 0.0) AS std_24_partial
FROM r
