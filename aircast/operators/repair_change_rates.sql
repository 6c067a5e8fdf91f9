WITH s AS (SELECT DISTINCT ON (series_id, timestamp) series_id, timestamp, aqi, aqi_change_rate FROM aqi_features),
e AS (
    SELECT series_id, timestamp, aqi_change_rate AS stored_change_rate,
           coalesce(aqi - lag(aqi) OVER (PARTITION BY series_id ORDER BY timestamp), 0)::INT AS expected_change_rate
    FROM s
)
SELECT * FROM e WHERE stored_change_rate IS DISTINCT FROM expected_change_rate
