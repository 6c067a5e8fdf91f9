WITH
-- @include store_base
SELECT series_id, timestamp, aqi,
       coalesce(aqi - lag(aqi) OVER (PARTITION BY series_id ORDER BY timestamp), 0)::INT AS aqi_change_rate
FROM base
