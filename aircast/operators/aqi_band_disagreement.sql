WITH
-- @include readings_base
, both_aqi AS (
    SELECT series_id, dt, pm2_5, @AQI_GAPPED(pm2_5)@ AS gapped_aqi, @AQI_CONTIGUOUS(pm2_5)@ AS contiguous_aqi
    FROM dedup WHERE pm2_5 IS NOT NULL
)
SELECT *, gapped_aqi = 500 AND contiguous_aqi < 500 AS in_gap FROM both_aqi WHERE gapped_aqi <> contiguous_aqi
