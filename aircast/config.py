"""Constants of the air-quality domain, stated once.

Values here must equal those of the original forecasting application so the
results agree with it: the PM2.5 breakpoint tables, the training cutoff, the
feature order the models expect and the labels shown to users.
"""

from __future__ import annotations

# US EPA PM2.5 breakpoints as (c_low, c_high, aqi_low, aqi_high), both ends
# inclusive, lowest band first. The "gapped" table is the one the hourly and
# backfill writers used; values between bands (e.g. 12.05) fall through to 500.
AQI_BANDS_GAPPED = (
    (0.0, 12.0, 0, 50),
    (12.1, 35.4, 51, 100),
    (35.5, 55.4, 101, 150),
    (55.5, 150.4, 151, 200),
    (150.5, 250.4, 201, 300),
    (250.5, 350.4, 301, 400),
    (350.5, 500.4, 401, 500),
)

# The "contiguous" table of training and serving: bands touch, and on a shared
# edge the lower band wins because it is tested first.
AQI_BANDS_CONTIGUOUS = (
    (0.0, 12.05, 0, 50),
    (12.05, 35.45, 51, 100),
    (35.45, 55.45, 101, 150),
    (55.45, 150.45, 151, 200),
    (150.45, 250.45, 201, 300),
    (250.45, 350.45, 301, 400),
    (350.45, 500.45, 401, 500),
)

# AQI given to a reading that falls in no band (negative, NaN, over range).
AQI_OUT_OF_BAND = 500

# Health categories by upper AQI bound (inclusive); above the last bound the
# category is "Hazardous".
AQI_CATEGORIES = (
    (50, "Good"),
    (100, "Moderate"),
    (150, "Unhealthy for Sensitive Groups"),
    (200, "Unhealthy"),
    (300, "Very Unhealthy"),
)
AQI_CATEGORY_TOP = "Hazardous"

# Training keeps stored rows strictly after this epoch second
# (2023-11-14 22:13:30 UTC); it removes early smoke-test rows.
TRAINING_CUTOFF = 1700000010

# Serving looks back four days from its as-of instant.
RECENT_WINDOW_SECONDS = 4 * 24 * 3600

# History requests cover seven days each.
BACKFILL_RANGE_SECONDS = 7 * 24 * 3600

POLLUTANTS = ("pm2_5", "pm10", "co", "no2", "o3", "so2")
WEATHER_COLUMNS = ("temperature", "humidity", "wind_speed", "precipitation")

# The 25 model inputs in the order the models are trained on.
FEATURE_COLUMNS = (
    "pm2_5", "pm10", "co", "no2", "o3", "so2",
    "day_of_week", "aqi_change_rate", "aqi",
    "aqi_lag_24h", "aqi_lag_48h", "aqi_lag_72h",
    "aqi_rolling_mean_24h", "aqi_rolling_std_24h",
    "month_sin", "month_cos", "hour_sin", "hour_cos",
    "temperature", "humidity", "wind_speed", "precipitation",
    "humidity_change_24h", "wind_speed_rolling_mean_24h", "precipitation_sum_24h",
)

HORIZONS = (1, 2, 3)
TARGET_COLUMNS = tuple(f"future_aqi_day{h}" for h in HORIZONS)

# Row-window sizes: lags of 24, 48 and 72 rows, 24-row trailing frames, and
# three blocks of 24 rows ahead for the targets.
LAGS = (24, 48, 72)
FRAME_ROWS = 24

# Forecast day labels shown to users, by horizon.
HORIZON_LABELS = ("Tomorrow", "In 2 Days", "In 3 Days")

# Alert thresholds on the worst forecast AQI.
ALERT_ABOVE = 150
WARNING_ABOVE = 100

# Random forest settings of the daily training job.
FOREST_TREES = 100
FOREST_DEPTH = 10
FOREST_SEED = 42
TRAIN_FRACTION = 0.85

# Registered model names are this prefix followed by the horizon.
MODEL_NAME_PREFIX = "aqi_model_day"
