WITH
-- @include readings_base
,
-- @include weather_base
, bound AS (SELECT max(dt) AS as_of FROM c_read)
SELECT r.series_id, r.dt, r.pm2_5, r.pm10, r.co, r.no2, r.o3, r.so2, w.temperature, w.humidity, w.wind_speed, w.precipitation
FROM c_latest r CROSS JOIN bound
LEFT JOIN weather w ON w.series_id = r.series_id AND w.event_time = make_timestamp(r.dt * 1000000)
WHERE r.dt BETWEEN bound.as_of - 345600 AND bound.as_of
