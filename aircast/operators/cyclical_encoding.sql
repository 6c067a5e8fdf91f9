WITH
-- @include readings_base
, t AS (SELECT series_id, dt, make_timestamp(dt * 1000000) AS ts FROM dedup)
SELECT series_id, dt, sin(2 * pi() * month(ts) / 12.0) AS month_sin, cos(2 * pi() * month(ts) / 12.0) AS month_cos,
       sin(2 * pi() * hour(ts) / 24.0) AS hour_sin, cos(2 * pi() * hour(ts) / 24.0) AS hour_cos
FROM t
