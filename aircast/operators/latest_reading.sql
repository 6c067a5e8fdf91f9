WITH
-- @include readings_base
SELECT series_id, dt, arrival_seq, pm2_5, pm10, co, no2, o3, so2 FROM (
    SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY dt DESC) AS r FROM dedup) WHERE r = 1
