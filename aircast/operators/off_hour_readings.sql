WITH
-- @include readings_base
SELECT series_id, count(*) AS readings, count(*) FILTER (WHERE dt % 3600 <> 0) AS off_hour,
       (count(*) FILTER (WHERE dt % 3600 <> 0))::DOUBLE / count(*) AS off_hour_share
FROM dedup GROUP BY series_id
