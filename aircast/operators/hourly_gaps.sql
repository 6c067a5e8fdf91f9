WITH
-- @include readings_base
, h AS (SELECT series_id, dt, lag(dt) OVER (PARTITION BY series_id ORDER BY dt) AS prev FROM dedup WHERE dt % 3600 = 0)
SELECT series_id, prev + 3600 AS gap_start, dt - 3600 AS gap_end, ((dt - prev) // 3600 - 1)::BIGINT AS missing_hours
FROM h WHERE dt - prev > 3600
