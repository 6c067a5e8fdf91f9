WITH
-- @include store_base
,
-- @include weather_base
SELECT b.series_id, b.timestamp, make_timestamp(b.timestamp * 1000000) AS event_time, b.aqi,
       w.temperature, w.humidity, w.wind_speed, w.precipitation
FROM base b LEFT JOIN weather w ON w.series_id = b.series_id AND w.event_time = make_timestamp(b.timestamp * 1000000)
