-- Landed weather payloads zipped into hours, each landed row counted once,
-- and the keyed weather table (greatest arrival_seq, then idx, per hour).
w_landed AS (
    SELECT arrival_seq, any_value(upper(regexp_replace(series_id, '^\s+|\s+$', '', 'g'))) AS series_id,
           any_value(payload) AS payload
    FROM weather_history GROUP BY arrival_seq
),
w_json AS (
    SELECT series_id, arrival_seq, payload, json_valid(payload) AS valid,
           CASE WHEN json_valid(payload) THEN json_transform(payload,
             '{"hourly":{"time":["VARCHAR"],"temperature_2m":["DOUBLE"],"relative_humidity_2m":["DOUBLE"],"wind_speed_10m":["DOUBLE"],"precipitation":["DOUBLE"]}}') END AS j
    FROM w_landed
),
w_idx AS (
    SELECT series_id, arrival_seq, j, unnest(range(len(j.hourly.time)))::INT AS idx
    FROM w_json WHERE payload IS NOT NULL AND valid AND j.hourly IS NOT NULL AND j.hourly.time IS NOT NULL
),
w_hours AS (
    SELECT series_id, arrival_seq, idx, try_strptime(j.hourly.time[idx + 1], '%Y-%m-%dT%H:%M') AS event_time,
           CASE WHEN isnan(j.hourly.temperature_2m[idx + 1]) THEN NULL ELSE j.hourly.temperature_2m[idx + 1] END AS temperature,
           CASE WHEN isnan(j.hourly.relative_humidity_2m[idx + 1]) THEN NULL ELSE j.hourly.relative_humidity_2m[idx + 1] END AS humidity,
           CASE WHEN isnan(j.hourly.wind_speed_10m[idx + 1]) THEN NULL ELSE j.hourly.wind_speed_10m[idx + 1] END AS wind_speed,
           CASE WHEN isnan(j.hourly.precipitation[idx + 1]) THEN NULL ELSE j.hourly.precipitation[idx + 1] END AS precipitation
    FROM w_idx
),
weather AS (
    SELECT series_id, event_time, temperature, humidity, wind_speed, precipitation FROM (
        SELECT *, row_number() OVER (PARTITION BY series_id, event_time ORDER BY arrival_seq DESC, idx DESC) AS rn
        FROM w_hours WHERE event_time IS NOT NULL)
    WHERE rn = 1
)
