WITH
-- @include readings_base
, a AS (SELECT series_id, dt, @AQI_CONTIGUOUS(pm2_5)@ AS aqi FROM dedup)
SELECT series_id, dt, aqi, @CATEGORY(aqi)@ AS category FROM a
