WITH
-- @include readings_base
, per_time AS (
    SELECT series_id, dt, count(*) AS n,
           count(DISTINCT (coalesce(pm2_5::VARCHAR, 'null'), coalesce(pm10::VARCHAR, 'null'), coalesce(co::VARCHAR, 'null'),
                           coalesce(no2::VARCHAR, 'null'), coalesce(o3::VARCHAR, 'null'), coalesce(so2::VARCHAR, 'null'))) AS variants
    FROM all_read GROUP BY series_id, dt
)
SELECT series_id, sum(n)::BIGINT AS readings, count(*) AS distinct_times, count(*) FILTER (WHERE n > 1) AS repeated_times,
       count(*) FILTER (WHERE variants > 1) AS conflicting_times
FROM per_time GROUP BY series_id
