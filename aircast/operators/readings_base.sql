-- Parsed readings of both pollution feeds, each landed row counted once,
-- and their reduction to one reading per (series_id, dt).
h_landed AS (
    SELECT arrival_seq,
           any_value(upper(regexp_replace(series_id, '^\s+|\s+$', '', 'g'))) AS series_id,
           any_value(payload) AS payload
    FROM pollution_history GROUP BY arrival_seq
),
c_landed AS (
    SELECT arrival_seq,
           any_value(upper(regexp_replace(series_id, '^\s+|\s+$', '', 'g'))) AS series_id,
           any_value(fetched_at) AS fetched_at,
           any_value(payload) AS payload
    FROM pollution_current GROUP BY arrival_seq
),
h_json AS (
    SELECT series_id, arrival_seq, json_transform(payload,
        '{"list":[{"dt":"BIGINT","components":{"pm2_5":"DOUBLE","pm10":"DOUBLE","co":"DOUBLE","no2":"DOUBLE","o3":"DOUBLE","so2":"DOUBLE"}}]}') AS j
    FROM h_landed WHERE payload IS NOT NULL AND json_valid(payload)
),
c_json AS (
    SELECT series_id, arrival_seq, fetched_at, json_transform(payload,
        '{"list":[{"dt":"BIGINT","components":{"pm2_5":"DOUBLE","pm10":"DOUBLE","co":"DOUBLE","no2":"DOUBLE","o3":"DOUBLE","so2":"DOUBLE"}}]}') AS j
    FROM c_landed WHERE payload IS NOT NULL AND json_valid(payload)
),
h_rec AS (
    SELECT series_id, arrival_seq, unnest(range(len(j.list)))::INT AS pos, unnest(j.list) AS rec
    FROM h_json WHERE j.list IS NOT NULL
),
h_read AS (
    SELECT series_id, arrival_seq, pos, rec.dt AS dt,
           CASE WHEN isnan(rec.components.pm2_5) THEN NULL ELSE rec.components.pm2_5 END AS pm2_5,
           CASE WHEN isnan(rec.components.pm10) THEN NULL ELSE rec.components.pm10 END AS pm10,
           CASE WHEN isnan(rec.components.co) THEN NULL ELSE rec.components.co END AS co,
           CASE WHEN isnan(rec.components.no2) THEN NULL ELSE rec.components.no2 END AS no2,
           CASE WHEN isnan(rec.components.o3) THEN NULL ELSE rec.components.o3 END AS o3,
           CASE WHEN isnan(rec.components.so2) THEN NULL ELSE rec.components.so2 END AS so2
    FROM h_rec WHERE rec.dt IS NOT NULL
),
c_read AS (
    SELECT series_id, arrival_seq, fetched_at, j.list[1].dt AS dt,
           CASE WHEN isnan(j.list[1].components.pm2_5) THEN NULL ELSE j.list[1].components.pm2_5 END AS pm2_5,
           CASE WHEN isnan(j.list[1].components.pm10) THEN NULL ELSE j.list[1].components.pm10 END AS pm10,
           CASE WHEN isnan(j.list[1].components.co) THEN NULL ELSE j.list[1].components.co END AS co,
           CASE WHEN isnan(j.list[1].components.no2) THEN NULL ELSE j.list[1].components.no2 END AS no2,
           CASE WHEN isnan(j.list[1].components.o3) THEN NULL ELSE j.list[1].components.o3 END AS o3,
           CASE WHEN isnan(j.list[1].components.so2) THEN NULL ELSE j.list[1].components.so2 END AS so2
    FROM c_json WHERE len(j.list) > 0 AND j.list[1].dt IS NOT NULL
),
all_read AS (
    SELECT series_id, arrival_seq, pos, dt, pm2_5, pm10, co, no2, o3, so2, 1 AS feed_rank FROM h_read
    UNION ALL
    SELECT series_id, arrival_seq, 0 AS pos, dt, pm2_5, pm10, co, no2, o3, so2, 0 AS feed_rank FROM c_read
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY series_id, dt ORDER BY arrival_seq DESC, feed_rank DESC, pos DESC) AS rn,
           count(*) OVER (PARTITION BY series_id, dt) AS copies
    FROM all_read
),
dedup AS (
    SELECT series_id, dt, arrival_seq, pm2_5, pm10, co, no2, o3, so2, copies FROM ranked WHERE rn = 1
),
c_latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY series_id, dt ORDER BY arrival_seq DESC) AS rn FROM c_read)
    WHERE rn = 1
)
