WITH
-- @include store_base
,
-- @include weather_base
, cr AS (SELECT *, coalesce(aqi - lag(aqi) OVER (PARTITION BY series_id ORDER BY timestamp), 0)::DOUBLE AS chg FROM base),
j AS (
    SELECT cr.*, w.temperature, w.humidity, w.wind_speed, w.precipitation
    FROM cr JOIN weather w ON w.series_id = cr.series_id AND w.event_time = make_timestamp(cr.timestamp * 1000000)
    WHERE w.temperature IS NOT NULL AND w.humidity IS NOT NULL AND w.wind_speed IS NOT NULL AND w.precipitation IS NOT NULL
),
f AS (
    SELECT series_id, timestamp, make_timestamp(timestamp * 1000000) AS event_time,
           -- NaN pollutants become NULL so the final NULL filter drops them; the
           -- text test also catches NaN bit patterns isnan() does not flag
           CASE WHEN lower(pm2_5::VARCHAR) LIKE '%nan%' THEN NULL ELSE pm2_5 END AS pm2_5,
           CASE WHEN lower(pm10::VARCHAR) LIKE '%nan%' THEN NULL ELSE pm10 END AS pm10,
           CASE WHEN lower(co::VARCHAR) LIKE '%nan%' THEN NULL ELSE co END AS co,
           CASE WHEN lower(no2::VARCHAR) LIKE '%nan%' THEN NULL ELSE no2 END AS no2,
           CASE WHEN lower(o3::VARCHAR) LIKE '%nan%' THEN NULL ELSE o3 END AS o3,
           CASE WHEN lower(so2::VARCHAR) LIKE '%nan%' THEN NULL ELSE so2 END AS so2,
           (isodow(make_timestamp(timestamp * 1000000)) - 1)::INT AS day_of_week, chg AS aqi_change_rate, aqi,
           lag(aqi, 24) OVER w AS aqi_lag_24h, lag(aqi, 48) OVER w AS aqi_lag_48h, lag(aqi, 72) OVER w AS aqi_lag_72h,
           CASE WHEN count(*) OVER f24 = 24 THEN avg(aqi) OVER f24 END AS aqi_rolling_mean_24h,
           CASE WHEN count(*) OVER f24 = 24 THEN stddev_samp(aqi) OVER f24 END AS aqi_rolling_std_24h,
           sin(2 * pi() * month(make_timestamp(timestamp * 1000000)) / 12.0) AS month_sin,
           cos(2 * pi() * month(make_timestamp(timestamp * 1000000)) / 12.0) AS month_cos,
           sin(2 * pi() * hour(make_timestamp(timestamp * 1000000)) / 24.0) AS hour_sin,
           cos(2 * pi() * hour(make_timestamp(timestamp * 1000000)) / 24.0) AS hour_cos,
           temperature, humidity, wind_speed, precipitation,
           humidity - lag(humidity, 24) OVER w AS humidity_change_24h,
           CASE WHEN count(*) OVER f24 = 24 THEN avg(wind_speed) OVER f24 END AS wind_speed_rolling_mean_24h,
           CASE WHEN count(*) OVER f24 = 24 THEN sum(precipitation) OVER f24 END AS precipitation_sum_24h,
           CASE WHEN count(*) OVER t1 = 24 AND row_number() OVER w >= 24 THEN avg(aqi) OVER t1 END AS future_aqi_day1,
           CASE WHEN count(*) OVER t2 = 24 AND row_number() OVER w >= 24 THEN avg(aqi) OVER t2 END AS future_aqi_day2,
           CASE WHEN count(*) OVER t3 = 24 AND row_number() OVER w >= 24 THEN avg(aqi) OVER t3 END AS future_aqi_day3
    FROM j WINDOW w AS (PARTITION BY series_id ORDER BY timestamp),
                  f24 AS (w ROWS BETWEEN 23 PRECEDING AND CURRENT ROW),
                  t1 AS (w ROWS BETWEEN 1 FOLLOWING AND 24 FOLLOWING),
                  t2 AS (w ROWS BETWEEN 25 FOLLOWING AND 48 FOLLOWING),
                  t3 AS (w ROWS BETWEEN 49 FOLLOWING AND 72 FOLLOWING)
)
SELECT * FROM f WHERE COLUMNS(* EXCLUDE (series_id, event_time)) IS NOT NULL
