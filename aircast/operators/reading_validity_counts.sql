WITH
-- @include readings_base
SELECT series_id, count(*) AS readings,
       count(*) FILTER (WHERE pm2_5 IS NULL) AS null_pm25,
       count(*) FILTER (WHERE pm2_5 = 0) AS zero_pm25,
       count(*) FILTER (WHERE pm2_5 < 0) AS negative_pm25,
       count(*) FILTER (WHERE pm2_5 > 500.45) AS over_range,
       count(*) FILTER (WHERE pm2_5 > 0) AS valid,
       count(*) FILTER (WHERE pm2_5 IS NOT NULL AND (pm10 IS NULL OR co IS NULL OR no2 IS NULL OR o3 IS NULL OR so2 IS NULL)) AS null_other
FROM dedup GROUP BY series_id
