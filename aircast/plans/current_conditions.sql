WITH
-- @include readings_base
, last AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY dt DESC, arrival_seq DESC) AS r FROM c_read)
    WHERE r = 1
),
a AS (SELECT series_id, dt, pm2_5, @AQI_CONTIGUOUS(pm2_5)@ AS current_aqi FROM last)
SELECT series_id, dt, pm2_5, current_aqi, @CATEGORY(current_aqi)@ AS current_category FROM a
