-- Cleaned stored rows as training reads them: after the cutoff, pm2_5 > 0
-- (NaN excluded), AQI recomputed with the contiguous table.
base AS (
    SELECT DISTINCT ON (series_id, timestamp) * REPLACE (@AQI_CONTIGUOUS(pm2_5)@ AS aqi)
    FROM aqi_features WHERE timestamp > 1700000010 AND pm2_5 > 0 AND NOT isnan(pm2_5)
)
