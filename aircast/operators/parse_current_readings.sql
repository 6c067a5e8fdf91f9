WITH
-- @include readings_base
SELECT series_id, arrival_seq, fetched_at, dt, pm2_5, pm10, co, no2, o3, so2 FROM c_read
