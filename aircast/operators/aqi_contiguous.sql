WITH
-- @include readings_base
SELECT series_id, dt, pm2_5, @AQI_CONTIGUOUS(pm2_5)@ AS aqi FROM dedup
