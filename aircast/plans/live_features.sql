WITH
-- @include readings_base
,
-- @include weather_base
, bound AS (SELECT max(dt) AS as_of FROM c_read),
rw AS (
    SELECT r.series_id, r.dt, r.pm2_5, r.pm10, r.co, r.no2, r.o3, r.so2, w.temperature, w.humidity, w.wind_speed, w.precipitation
    FROM c_latest r CROSS JOIN bound
    LEFT JOIN weather w ON w.series_id = r.series_id AND w.event_time = make_timestamp(r.dt * 1000000)
    WHERE r.dt BETWEEN bound.as_of - 345600 AND bound.as_of
),
k AS (
    SELECT *, @AQI_CONTIGUOUS(pm2_5)@ AS aqi FROM rw
    WHERE pm2_5 IS NOT NULL AND pm10 IS NOT NULL AND co IS NOT NULL AND no2 IS NOT NULL AND o3 IS NOT NULL AND so2 IS NOT NULL
      AND temperature IS NOT NULL AND humidity IS NOT NULL AND wind_speed IS NOT NULL AND precipitation IS NOT NULL
),
f AS (
    SELECT series_id, dt, make_timestamp(dt * 1000000) AS event_time, pm2_5, pm10, co, no2, o3, so2,
           (isodow(make_timestamp(dt * 1000000)) - 1)::INT AS day_of_week,
           coalesce(aqi - lag(aqi) OVER w, 0)::DOUBLE AS aqi_change_rate, aqi,
           lag(aqi, 24) OVER w::DOUBLE AS aqi_lag_24h, lag(aqi, 48) OVER w::DOUBLE AS aqi_lag_48h, lag(aqi, 72) OVER w::DOUBLE AS aqi_lag_72h,
           avg(aqi) OVER f24 AS aqi_rolling_mean_24h, coalesce(stddev_samp(aqi) OVER f24, 0.0) AS aqi_rolling_std_24h,
           sin(2 * pi() * month(make_timestamp(dt * 1000000)) / 12.0) AS month_sin,
           cos(2 * pi() * month(make_timestamp(dt * 1000000)) / 12.0) AS month_cos,
           sin(2 * pi() * hour(make_timestamp(dt * 1000000)) / 24.0) AS hour_sin,
           cos(2 * pi() * hour(make_timestamp(dt * 1000000)) / 24.0) AS hour_cos,
           temperature, humidity, wind_speed, precipitation,
           coalesce(humidity - lag(humidity, 24) OVER w, 0.0) AS humidity_change_24h,
           avg(wind_speed) OVER f24 AS wind_speed_rolling_mean_24h, sum(precipitation) OVER f24 AS precipitation_sum_24h
    FROM k WINDOW w AS (PARTITION BY series_id ORDER BY dt), f24 AS (w ROWS BETWEEN 23 PRECEDING AND CURRENT ROW)
)
SELECT series_id, dt, event_time, pm2_5, pm10, co, no2, o3, so2, day_of_week, aqi_change_rate, aqi,
       coalesce(aqi_lag_24h, first_value(aqi_lag_24h IGNORE NULLS) OVER nxt, last_value(aqi_lag_24h IGNORE NULLS) OVER prv) AS aqi_lag_24h,
       coalesce(aqi_lag_48h, first_value(aqi_lag_48h IGNORE NULLS) OVER nxt, last_value(aqi_lag_48h IGNORE NULLS) OVER prv) AS aqi_lag_48h,
       coalesce(aqi_lag_72h, first_value(aqi_lag_72h IGNORE NULLS) OVER nxt, last_value(aqi_lag_72h IGNORE NULLS) OVER prv) AS aqi_lag_72h,
       aqi_rolling_mean_24h, aqi_rolling_std_24h, month_sin, month_cos, hour_sin, hour_cos,
       temperature, humidity, wind_speed, precipitation, humidity_change_24h, wind_speed_rolling_mean_24h, precipitation_sum_24h
FROM f
WINDOW nxt AS (PARTITION BY series_id ORDER BY dt ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING),
       prv AS (PARTITION BY series_id ORDER BY dt ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
