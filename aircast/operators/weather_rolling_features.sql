WITH
-- @include store_base
,
-- @include weather_base
, j AS (
    SELECT b.series_id, b.timestamp, w.humidity, w.wind_speed, w.precipitation
    FROM base b JOIN weather w ON w.series_id = b.series_id AND w.event_time = make_timestamp(b.timestamp * 1000000)
    WHERE w.temperature IS NOT NULL AND w.humidity IS NOT NULL AND w.wind_speed IS NOT NULL AND w.precipitation IS NOT NULL
)
SELECT series_id, timestamp, humidity - lag(humidity, 24) OVER w AS humidity_change_24h,
       CASE WHEN count(*) OVER f = 24 THEN avg(wind_speed) OVER f END AS wind_speed_rolling_mean_24h,
       CASE WHEN count(*) OVER f = 24 THEN sum(precipitation) OVER f END AS precipitation_sum_24h
FROM j WINDOW w AS (PARTITION BY series_id ORDER BY timestamp), f AS (w ROWS BETWEEN 23 PRECEDING AND CURRENT ROW)
