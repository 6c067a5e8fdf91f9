WITH
-- @include store_base
SELECT series_id, timestamp, aqi,
       lag(aqi, 24) OVER w AS aqi_lag_24h, lag(aqi, 48) OVER w AS aqi_lag_48h, lag(aqi, 72) OVER w AS aqi_lag_72h
FROM base WINDOW w AS (PARTITION BY series_id ORDER BY timestamp)
