WITH u AS (
    SELECT DISTINCT ON (series_id, timestamp) series_id, timestamp, hour AS stored_hour, day AS stored_day, month AS stored_month,
           day_of_week AS stored_day_of_week, make_timestamp(timestamp * 1000000) AS ts
    FROM aqi_features
)
SELECT series_id, timestamp, stored_hour, stored_day, stored_month, stored_day_of_week,
       hour(ts)::INT AS hour, day(ts)::INT AS day, month(ts)::INT AS month, (isodow(ts) - 1)::INT AS day_of_week
FROM u
WHERE stored_hour IS DISTINCT FROM hour(ts) OR stored_day IS DISTINCT FROM day(ts)
   OR stored_month IS DISTINCT FROM month(ts) OR stored_day_of_week IS DISTINCT FROM isodow(ts) - 1
