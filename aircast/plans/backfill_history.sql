WITH
-- @include readings_base
, h_win AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY series_id, dt ORDER BY arrival_seq DESC, pos DESC) AS rn FROM h_read)
    WHERE rn = 1
),
new0 AS (
    SELECT series_id, dt AS timestamp, @AQI_GAPPED(pm2_5)@ AS aqi, pm2_5, pm10, co, no2, o3, so2,
           hour(make_timestamp(dt * 1000000))::INT AS hour, day(make_timestamp(dt * 1000000))::INT AS day,
           month(make_timestamp(dt * 1000000))::INT AS month, (isodow(make_timestamp(dt * 1000000)) - 1)::INT AS day_of_week,
           make_timestamp(dt * 1000000) AS event_time
    FROM h_win
),
new AS (
    SELECT * REPLACE (event_time AS event_time),
           coalesce(aqi - lag(aqi) OVER (PARTITION BY series_id ORDER BY timestamp), 0)::INT AS aqi_change_rate
    FROM new0
),
stored AS (SELECT DISTINCT ON (series_id, timestamp) * FROM aqi_features)
SELECT series_id, timestamp, aqi, pm2_5, pm10, co, no2, o3, so2, hour, day, month, day_of_week, aqi_change_rate,
       timezone('UTC', event_time) AS event_time
FROM stored s WHERE NOT EXISTS (SELECT 1 FROM new n WHERE n.series_id = s.series_id AND n.timestamp = s.timestamp)
UNION ALL
SELECT series_id, timestamp, aqi, pm2_5, pm10, co, no2, o3, so2, hour, day, month, day_of_week, aqi_change_rate, event_time
FROM new
