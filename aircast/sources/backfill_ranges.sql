WITH s AS (
    SELECT series_id, epoch(backfill_end)::BIGINT AS e, epoch(backfill_end)::BIGINT - backfill_days::BIGINT * 86400 AS st
    FROM monitor_sites WHERE backfill_days > 0
),
r AS (SELECT series_id, e, unnest(range(st, e, 604800)) AS range_start FROM s)
SELECT series_id, (row_number() OVER (PARTITION BY series_id ORDER BY range_start) - 1)::INT AS range_index,
       range_start, least(range_start + 604800, e) AS range_end
FROM r
