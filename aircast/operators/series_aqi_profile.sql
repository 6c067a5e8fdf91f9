WITH
-- @include readings_base
, base AS (SELECT series_id, dt, @AQI_CONTIGUOUS(pm2_5)@ AS aqi FROM dedup WHERE pm2_5 > 0)
SELECT series_id, count(*) AS readings, avg(aqi) AS mean_aqi, max(aqi) AS max_aqi, min(dt) AS first_dt, max(dt) AS last_dt,
       (count(*) FILTER (WHERE aqi > 150))::DOUBLE / count(*) AS unhealthy_share
FROM base GROUP BY series_id
