WITH landed AS (
    SELECT 'history' AS feed, arrival_seq, any_value(series_id) AS series_id, any_value(payload) AS payload
    FROM pollution_history GROUP BY arrival_seq
    UNION ALL
    SELECT 'current', arrival_seq, any_value(series_id), any_value(payload) FROM pollution_current GROUP BY arrival_seq
),
r AS (
    SELECT feed, arrival_seq, upper(regexp_replace(series_id, '^\s+|\s+$', '', 'g')) AS series_id,
           CASE WHEN payload IS NULL THEN 'missing'
                WHEN NOT json_valid(payload) THEN 'malformed'
                WHEN json_type(payload, '$.list') IS DISTINCT FROM 'ARRAY' THEN 'no_list'
                WHEN json_array_length(payload, '$.list') = 0 THEN 'empty_list' END AS reason,
           length(payload)::INT AS payload_chars
    FROM landed
)
SELECT * FROM r WHERE reason IS NOT NULL
