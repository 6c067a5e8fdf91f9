WITH
-- @include readings_base
, base AS (SELECT series_id, dt, @AQI_CONTIGUOUS(pm2_5)@ AS aqi FROM dedup WHERE pm2_5 > 0 AND dt % 3600 = 0)
SELECT series_id, strftime(make_timestamp(dt * 1000000), '%Y-%m') AS month, @CATEGORY(aqi)@ AS category, count(*) AS hours
FROM base GROUP BY ALL
