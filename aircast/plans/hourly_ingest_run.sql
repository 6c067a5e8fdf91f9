WITH
-- @include readings_base
, new AS (
    SELECT series_id, dt AS timestamp, @AQI_GAPPED(pm2_5)@ AS aqi, pm2_5, pm10, co, no2, o3, so2,
           hour(make_timestamp(dt * 1000000))::INT AS hour, day(make_timestamp(dt * 1000000))::INT AS day,
           month(make_timestamp(dt * 1000000))::INT AS month, (isodow(make_timestamp(dt * 1000000)) - 1)::INT AS day_of_week,
           make_timestamp(dt * 1000000) AS event_time
    FROM c_latest
),
stored AS (SELECT DISTINCT ON (series_id, timestamp) * FROM aqi_features),
kept AS (SELECT s.* FROM stored s ANTI JOIN new n ON n.series_id = s.series_id AND n.timestamp = s.timestamp),
u AS (
    SELECT series_id, timestamp, aqi, false AS is_new FROM kept
    UNION ALL SELECT series_id, timestamp, aqi, true FROM new
),
p AS (SELECT series_id, timestamp, is_new, lag(aqi) OVER (PARTITION BY series_id ORDER BY timestamp) AS prev FROM u)
SELECT series_id, timestamp, aqi, pm2_5, pm10, co, no2, o3, so2, hour, day, month, day_of_week, aqi_change_rate,
       timezone('UTC', event_time) AS event_time
FROM kept
UNION ALL
SELECT n.series_id, n.timestamp, n.aqi, n.pm2_5, n.pm10, n.co, n.no2, n.o3, n.so2, n.hour, n.day, n.month, n.day_of_week,
       coalesce(n.aqi - p.prev, 0)::INT AS aqi_change_rate, n.event_time
FROM new n JOIN p ON p.is_new AND p.series_id = n.series_id AND p.timestamp = n.timestamp
