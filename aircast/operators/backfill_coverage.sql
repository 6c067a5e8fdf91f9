WITH
-- @include readings_base
, sites AS (
    SELECT series_id, epoch(backfill_end)::BIGINT AS e, epoch(backfill_end)::BIGINT - backfill_days::BIGINT * 86400 AS s
    FROM monitor_sites
),
hrs AS (SELECT DISTINCT series_id, dt FROM h_read WHERE pm2_5 IS NOT NULL AND dt % 3600 = 0),
got AS (
    SELECT sites.series_id, count(hrs.dt) AS delivered
    FROM sites LEFT JOIN hrs ON hrs.series_id = upper(regexp_replace(sites.series_id, '^\s+|\s+$', '', 'g'))
         AND hrs.dt BETWEEN sites.s AND sites.e
    GROUP BY sites.series_id
),
x AS (
    SELECT sites.series_id, greatest(floor(e / 3600) - ceil(s / 3600) + 1, 0)::BIGINT AS expected_hours,
           coalesce(got.delivered, 0)::BIGINT AS delivered_hours
    FROM sites LEFT JOIN got USING (series_id)
)
SELECT series_id, expected_hours, delivered_hours, expected_hours - delivered_hours AS missing_hours,
       CASE WHEN expected_hours > 0 THEN delivered_hours / expected_hours END AS coverage
FROM x
