"""Declared schemas of the landed feeds, payloads and stored tables."""

from __future__ import annotations

from pyspark.sql import types as T

from aircast.config import POLLUTANTS, WEATHER_COLUMNS

# Landed rows: one per request or poll, payload kept as the provider sent it.
POLLUTION_HISTORY = T.StructType([
    T.StructField("series_id", T.StringType()),
    T.StructField("arrival_seq", T.LongType()),
    T.StructField("range_start", T.LongType()),
    T.StructField("range_end", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("payload", T.StringType()),
])

POLLUTION_CURRENT = T.StructType([
    T.StructField("series_id", T.StringType()),
    T.StructField("arrival_seq", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

WEATHER_HISTORY = T.StructType([
    T.StructField("series_id", T.StringType()),
    T.StructField("arrival_seq", T.LongType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

MONITOR_SITES = T.StructType([
    T.StructField("series_id", T.StringType()),
    T.StructField("site_name", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("timezone", T.StringType()),
    T.StructField("elevation_m", T.DoubleType()),
    T.StructField("installed_at", T.TimestampType()),
    T.StructField("backfill_end", T.TimestampType()),
    T.StructField("backfill_days", T.IntegerType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("notes", T.StringType()),
])

MODEL_REGISTRY = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("version", T.IntegerType()),
    T.StructField("horizon", T.IntegerType()),
    T.StructField("registered_at", T.TimestampType()),
    T.StructField("artifact_path", T.StringType()),
    T.StructField("feature_columns", T.ArrayType(T.StringType())),
    T.StructField("metrics", T.StructType([
        T.StructField("rmse", T.DoubleType()),
        T.StructField("mae", T.DoubleType()),
        T.StructField("r2", T.DoubleType()),
    ])),
    T.StructField("training_rows", T.LongType()),
    T.StructField("description", T.StringType()),
])

# Stored models as regression trees: the root is the first node, a leaf has only a value.
MODEL_TREES = T.StructType([
    T.StructField("artifact_path", T.StringType()),
    T.StructField("tree", T.IntegerType()),
    T.StructField("nodes", T.ArrayType(T.StructType([
        T.StructField("feature", T.IntegerType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("left", T.IntegerType()),
        T.StructField("right", T.IntegerType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("rows", T.LongType()),
    ]))),
])

# The stored hourly feature table, keyed by (series_id, timestamp).
AQI_FEATURES = T.StructType(
    [T.StructField("series_id", T.StringType()),
     T.StructField("timestamp", T.LongType()),
     T.StructField("aqi", T.IntegerType())]
    + [T.StructField(p, T.DoubleType()) for p in POLLUTANTS]
    + [T.StructField(c, T.IntegerType()) for c in ("hour", "day", "month", "day_of_week", "aqi_change_rate")]
    + [T.StructField("event_time", T.TimestampType())]
)
FEATURE_TABLE_COLUMNS = tuple(f.name for f in AQI_FEATURES.fields)

# The keyed hourly weather table, keyed by (series_id, event_time).
WEATHER_TABLE = T.StructType(
    [T.StructField("series_id", T.StringType()), T.StructField("event_time", T.TimestampType())]
    + [T.StructField(c, T.DoubleType()) for c in WEATHER_COLUMNS]
)

# Pollution payload: {"list": [{"dt": ..., "components": {...}}, ...]}.
# Only the fields the jobs use are declared; the rest of the JSON is ignored.
COMPONENTS = T.StructType([T.StructField(p, T.DoubleType()) for p in POLLUTANTS])
POLLUTION_RECORD = T.StructType([
    T.StructField("dt", T.LongType()),
    T.StructField("components", COMPONENTS),
])
POLLUTION_PAYLOAD = T.StructType([
    T.StructField("list", T.ArrayType(POLLUTION_RECORD)),
])

# Weather payload: {"hourly": {"time": [...], "temperature_2m": [...], ...}}.
HOURLY = T.StructType([
    T.StructField("time", T.ArrayType(T.StringType())),
    T.StructField("temperature_2m", T.ArrayType(T.DoubleType())),
    T.StructField("relative_humidity_2m", T.ArrayType(T.DoubleType())),
    T.StructField("wind_speed_10m", T.ArrayType(T.DoubleType())),
    T.StructField("precipitation", T.ArrayType(T.DoubleType())),
])
WEATHER_PAYLOAD = T.StructType([
    T.StructField("hourly", HOURLY),
])

TABLE_SCHEMAS = {
    "pollution_history": POLLUTION_HISTORY,
    "pollution_current": POLLUTION_CURRENT,
    "weather_history": WEATHER_HISTORY,
    "monitor_sites": MONITOR_SITES,
    "model_registry": MODEL_REGISTRY,
    "model_trees": MODEL_TREES,
    "aqi_features": AQI_FEATURES,
}
