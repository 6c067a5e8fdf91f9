WITH
-- @include readings_base
, base AS (SELECT series_id, dt, @AQI_CONTIGUOUS(pm2_5)@ AS aqi FROM dedup WHERE pm2_5 > 0),
w AS (
    SELECT series_id, dt, aqi,
           coalesce(aqi - lag(aqi) OVER (PARTITION BY series_id ORDER BY dt), 0)::INT AS change,
           CASE WHEN count(aqi) OVER (PARTITION BY series_id ORDER BY dt ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) = 24
                THEN avg(aqi) OVER (PARTITION BY series_id ORDER BY dt ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) END AS mean_24,
           row_number() OVER (PARTITION BY series_id ORDER BY dt DESC) AS r
    FROM base
)
SELECT series_id, dt, aqi, @CATEGORY(aqi)@ AS category, change, mean_24 FROM w WHERE r = 1
