WITH
-- @include readings_base
, hot AS (
    SELECT series_id, dt, @AQI_CONTIGUOUS(pm2_5)@ AS aqi FROM dedup
    WHERE pm2_5 > 0 AND dt % 3600 = 0 AND @AQI_CONTIGUOUS(pm2_5)@ > 150
),
runs AS (SELECT *, dt // 3600 - row_number() OVER (PARTITION BY series_id ORDER BY dt) AS run FROM hot)
SELECT series_id, min(dt) AS streak_start, max(dt) AS streak_end, count(*) AS hours, max(aqi) AS peak_aqi
FROM runs GROUP BY series_id, run
