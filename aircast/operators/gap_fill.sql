WITH
-- @include weather_base
SELECT series_id, event_time,
       coalesce(temperature, first_value(temperature IGNORE NULLS) OVER nxt, last_value(temperature IGNORE NULLS) OVER prv) AS temperature,
       coalesce(humidity, first_value(humidity IGNORE NULLS) OVER nxt, last_value(humidity IGNORE NULLS) OVER prv) AS humidity,
       coalesce(wind_speed, first_value(wind_speed IGNORE NULLS) OVER nxt, last_value(wind_speed IGNORE NULLS) OVER prv) AS wind_speed,
       coalesce(precipitation, first_value(precipitation IGNORE NULLS) OVER nxt, last_value(precipitation IGNORE NULLS) OVER prv) AS precipitation
FROM weather
WINDOW nxt AS (PARTITION BY series_id ORDER BY event_time ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING),
       prv AS (PARTITION BY series_id ORDER BY event_time ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
