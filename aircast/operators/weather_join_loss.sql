WITH
-- @include store_base
,
-- @include weather_base
, j AS (
    SELECT b.series_id, b.timestamp, w.event_time IS NOT NULL AS matched,
           w.temperature IS NOT NULL AND w.humidity IS NOT NULL AND w.wind_speed IS NOT NULL AND w.precipitation IS NOT NULL AS complete
    FROM base b LEFT JOIN weather w ON w.series_id = b.series_id AND w.event_time = make_timestamp(b.timestamp * 1000000)
)
SELECT series_id, count(*) AS rows,
       count(*) FILTER (WHERE timestamp % 3600 <> 0) AS off_hour,
       count(*) FILTER (WHERE timestamp % 3600 = 0 AND NOT matched) AS no_weather,
       count(*) FILTER (WHERE timestamp % 3600 = 0 AND matched AND NOT complete) AS null_weather,
       count(*) FILTER (WHERE timestamp % 3600 = 0 AND matched AND complete) AS kept
FROM j GROUP BY series_id
