WITH
-- @include readings_base
, t AS (SELECT series_id, dt, make_timestamp(dt * 1000000) AS ts FROM dedup)
SELECT series_id, dt, ts AS event_time, hour(ts)::INT AS hour, day(ts)::INT AS day, month(ts)::INT AS month,
       (isodow(ts) - 1)::INT AS day_of_week
FROM t
