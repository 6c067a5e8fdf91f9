WITH known AS (SELECT DISTINCT upper(regexp_replace(series_id, '^\s+|\s+$', '', 'g')) AS k FROM monitor_sites),
landed AS (
    SELECT 'history' AS feed, upper(regexp_replace(series_id, '^\s+|\s+$', '', 'g')) AS k, arrival_seq FROM pollution_history
    UNION ALL SELECT 'current', upper(regexp_replace(series_id, '^\s+|\s+$', '', 'g')), arrival_seq FROM pollution_current
    UNION ALL SELECT 'weather', upper(regexp_replace(series_id, '^\s+|\s+$', '', 'g')), arrival_seq FROM weather_history
)
SELECT feed, k AS series_id, count(DISTINCT arrival_seq) AS rows FROM landed WHERE k NOT IN (SELECT k FROM known) GROUP BY ALL
