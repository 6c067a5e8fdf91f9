SELECT DISTINCT ON (series_id, timestamp) series_id, timestamp, pm2_5, aqi AS stored_aqi, @AQI_CONTIGUOUS(pm2_5)@ AS contiguous_aqi
FROM aqi_features WHERE aqi IS DISTINCT FROM @AQI_CONTIGUOUS(pm2_5)@
