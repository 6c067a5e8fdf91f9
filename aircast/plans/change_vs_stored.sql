WITH
-- @include readings_base
, new AS (SELECT series_id, dt, @AQI_GAPPED(pm2_5)@ AS aqi FROM c_latest),
stored AS (SELECT DISTINCT ON (series_id, timestamp) series_id, timestamp, aqi FROM aqi_features)
SELECT n.series_id, n.dt, n.aqi, s.timestamp AS prev_timestamp, s.aqi AS prev_aqi, coalesce(n.aqi - s.aqi, 0)::INT AS change
FROM new n ASOF LEFT JOIN stored s ON s.series_id = n.series_id AND n.dt > s.timestamp
