WITH
-- @include readings_base
, p AS (
    SELECT series_id, dt, max(dt) OVER (PARTITION BY series_id ORDER BY arrival_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
    FROM c_read
)
SELECT series_id, count(*) AS readings, count(*) FILTER (WHERE prior > dt) AS late_readings,
       coalesce(max(prior - dt) FILTER (WHERE prior > dt), 0)::BIGINT AS max_lateness_seconds
FROM p GROUP BY series_id
