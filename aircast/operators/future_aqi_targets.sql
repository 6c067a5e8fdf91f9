WITH
-- @include store_base
, t AS (
    SELECT series_id, timestamp, row_number() OVER (PARTITION BY series_id ORDER BY timestamp) - 1 AS p,
           count(aqi) OVER (PARTITION BY series_id ORDER BY timestamp ROWS BETWEEN 1 FOLLOWING AND 24 FOLLOWING) AS n1,
           avg(aqi) OVER (PARTITION BY series_id ORDER BY timestamp ROWS BETWEEN 1 FOLLOWING AND 24 FOLLOWING) AS m1,
           count(aqi) OVER (PARTITION BY series_id ORDER BY timestamp ROWS BETWEEN 25 FOLLOWING AND 48 FOLLOWING) AS n2,
           avg(aqi) OVER (PARTITION BY series_id ORDER BY timestamp ROWS BETWEEN 25 FOLLOWING AND 48 FOLLOWING) AS m2,
           count(aqi) OVER (PARTITION BY series_id ORDER BY timestamp ROWS BETWEEN 49 FOLLOWING AND 72 FOLLOWING) AS n3,
           avg(aqi) OVER (PARTITION BY series_id ORDER BY timestamp ROWS BETWEEN 49 FOLLOWING AND 72 FOLLOWING) AS m3
    FROM base
)
SELECT series_id, timestamp,
       CASE WHEN n1 = 24 AND p >= 23 THEN m1 END AS future_aqi_day1,
       CASE WHEN n2 = 24 AND p >= 23 THEN m2 END AS future_aqi_day2,
       CASE WHEN n3 = 24 AND p >= 23 THEN m3 END AS future_aqi_day3
FROM t
