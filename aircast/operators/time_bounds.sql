SELECT series_id, min(timestamp) AS min_timestamp, max(timestamp) AS max_timestamp, count(*) AS rows,
       strftime(make_timestamp(min(timestamp) * 1000000), '%Y-%m-%d') AS start_date,
       strftime(make_timestamp(max(timestamp) * 1000000), '%Y-%m-%d') AS end_date
FROM aqi_features WHERE timestamp > 1700000010 GROUP BY series_id
