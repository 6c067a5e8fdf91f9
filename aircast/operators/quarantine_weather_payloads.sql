WITH
-- @include weather_base
, r AS (
    SELECT arrival_seq, series_id,
           CASE WHEN payload IS NULL THEN 'missing'
                WHEN NOT valid THEN 'malformed'
                WHEN j.hourly IS NULL THEN 'no_hourly'
                WHEN j.hourly.time IS NULL OR j.hourly.temperature_2m IS NULL OR j.hourly.relative_humidity_2m IS NULL
                     OR j.hourly.wind_speed_10m IS NULL OR j.hourly.precipitation IS NULL
                     OR len(j.hourly.temperature_2m) <> len(j.hourly.time) OR len(j.hourly.relative_humidity_2m) <> len(j.hourly.time)
                     OR len(j.hourly.wind_speed_10m) <> len(j.hourly.time) OR len(j.hourly.precipitation) <> len(j.hourly.time)
                THEN 'ragged' END AS reason,
           len(j.hourly.time)::INT AS n
    FROM w_json
)
SELECT arrival_seq, series_id, reason, CASE WHEN reason = 'ragged' THEN n END AS hours FROM r WHERE reason IS NOT NULL
