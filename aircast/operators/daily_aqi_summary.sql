WITH
-- @include readings_base
, base AS (SELECT series_id, dt, @AQI_CONTIGUOUS(pm2_5)@ AS aqi FROM dedup WHERE pm2_5 > 0),
d AS (
    SELECT series_id, CAST(make_timestamp(dt * 1000000) AS DATE) AS day, count(*) AS readings, avg(aqi) AS mean_aqi,
           min(aqi) AS min_aqi, max(aqi) AS max_aqi
    FROM base GROUP BY ALL
)
SELECT *, @CATEGORY(max_aqi)@ AS worst_category FROM d
