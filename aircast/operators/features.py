"""Model features and targets over the stored hourly feature table.

Positions count rows per series ordered by timestamp, after the cleaning
steps, exactly like the training job: a gap between readings stretches a
"24h" lag. All windows run through ``row_window`` so a huge series is split
across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aircast.config import (
    FEATURE_COLUMNS,
    FRAME_ROWS,
    HORIZONS,
    LAGS,
    TARGET_COLUMNS,
    TRAIN_FRACTION,
    TRAINING_CUTOFF,
    WEATHER_COLUMNS,
)
from aircast.functions.aqi import aqi_contiguous
from aircast.functions.calendar import calendar_parts, cyclical, epoch_to_instant, utc_date
from aircast.operators.series import POS, row_window, with_positions
from aircast.operators.weather import join_weather, weather_complete
from aircast.session import materialize

STORE_KEY = ("series_id", "timestamp")
MAX_LAG = max(LAGS)
AHEAD = FRAME_ROWS * len(HORIZONS)


def stored_rows(aqi_features: DataFrame) -> DataFrame:
    """Stored rows with one row per key (keys are promised unique; copies collapse)."""
    return aqi_features.dropDuplicates(list(STORE_KEY))


def clean_base(aqi_features: DataFrame, cutoff: int = TRAINING_CUTOFF) -> DataFrame:
    """Rows after the cutoff with pm2_5 > 0 and AQI recomputed (contiguous table).

    NaN compares greater than every number in Spark, so it is excluded
    explicitly: it is not a valid reading.
    """
    pm = F.col("pm2_5")
    rows = aqi_features.where((F.col("timestamp") > cutoff) & (pm > 0) & ~F.isnan(pm))
    return stored_rows(rows).withColumn("aqi", aqi_contiguous("pm2_5"))


def _change(w) -> Column:
    return F.coalesce(F.col("aqi") - F.lag("aqi", 1).over(w), F.lit(0)).cast("int")


def change_rate(base: DataFrame, chunk_rows: int | None = 100_000) -> DataFrame:
    """AQI minus the previous base row's AQI per series, 0 on the first row."""
    out = row_window(base, "series_id", "timestamp", lambda w: {"aqi_change_rate": _change(w)},
                     behind=1, chunk_rows=chunk_rows)
    return out.drop(POS)


def lag_exprs(w, cast: str = "int") -> dict[str, Column]:
    return {f"aqi_lag_{k}h": F.lag("aqi", k).over(w).cast(cast) for k in LAGS}


def rolling_exprs(w, strict: bool) -> dict[str, Column]:
    """Trailing 24-row mean and sample deviation of AQI.

    Strict frames are NULL until 24 rows exist; partial frames use the rows
    there are, with deviation 0 for a single row.
    """
    frame = w.rowsBetween(-(FRAME_ROWS - 1), 0)
    mean = F.avg("aqi").over(frame)
    std = F.stddev_samp("aqi").over(frame)
    if strict:
        full = F.count("aqi").over(frame) == FRAME_ROWS
        return {"mean": F.when(full, mean), "std": F.when(full, std)}
    return {"mean": mean, "std": F.coalesce(std, F.lit(0.0))}


def weather_window_exprs(w, strict: bool) -> dict[str, Column]:
    """Humidity change over 24 rows, trailing mean wind speed and rain total."""
    frame = w.rowsBetween(-(FRAME_ROWS - 1), 0)
    change = F.col("humidity") - F.lag("humidity", FRAME_ROWS).over(w)
    wind = F.avg("wind_speed").over(frame)
    rain = F.sum("precipitation").over(frame)
    if strict:
        full = F.count(F.lit(1)).over(frame) == FRAME_ROWS
        return {"humidity_change_24h": change,
                "wind_speed_rolling_mean_24h": F.when(full, wind),
                "precipitation_sum_24h": F.when(full, rain)}
    return {"humidity_change_24h": F.coalesce(change, F.lit(0.0)),
            "wind_speed_rolling_mean_24h": wind,
            "precipitation_sum_24h": rain}


def target_exprs(w) -> dict[str, Column]:
    """Mean AQI over rows p+1..p+24, p+25..p+48 and p+49..p+72.

    NULL unless all 24 rows of the block exist, and NULL for p < 23.
    """
    out = {}
    for h, name in zip(HORIZONS, TARGET_COLUMNS):
        frame = w.rowsBetween(FRAME_ROWS * h - (FRAME_ROWS - 1), FRAME_ROWS * h)
        ok = (F.count("aqi").over(frame) == FRAME_ROWS) & (F.col(POS) >= FRAME_ROWS - 1)
        out[name] = F.when(ok, F.avg("aqi").over(frame))
    return out


def aqi_lags(base: DataFrame, chunk_rows: int | None = 100_000) -> DataFrame:
    out = row_window(base, "series_id", "timestamp", lag_exprs, behind=MAX_LAG, chunk_rows=chunk_rows)
    return out.select(*STORE_KEY, "aqi", *[f"aqi_lag_{k}h" for k in LAGS])


def rolling_aqi_stats(base: DataFrame, chunk_rows: int | None = 100_000) -> DataFrame:
    def exprs(w):
        s, p = rolling_exprs(w, True), rolling_exprs(w, False)
        return {"mean_24_strict": s["mean"], "std_24_strict": s["std"],
                "mean_24_partial": p["mean"], "std_24_partial": p["std"]}
    out = row_window(base, "series_id", "timestamp", exprs, behind=FRAME_ROWS - 1, chunk_rows=chunk_rows)
    return out.select(*STORE_KEY, "mean_24_strict", "std_24_strict", "mean_24_partial", "std_24_partial")


def future_aqi_targets(base: DataFrame, chunk_rows: int | None = 100_000) -> DataFrame:
    out = row_window(base, "series_id", "timestamp", target_exprs, ahead=AHEAD, chunk_rows=chunk_rows)
    return out.select(*STORE_KEY, *TARGET_COLUMNS)


def with_event_time(base: DataFrame) -> DataFrame:
    return base.withColumn("event_time", epoch_to_instant("timestamp"))


def joined_weather(base: DataFrame, weather: DataFrame) -> DataFrame:
    """Cleaned rows left-joined to the weather hour of the same instant."""
    w = weather.withColumn("_matched", F.lit(True))
    out = join_weather(with_event_time(base), w.select("series_id", "event_time", *WEATHER_COLUMNS, "_matched"))
    return out.withColumn("_matched", F.coalesce("_matched", F.lit(False)))


def weather_rolling_features(base: DataFrame, weather: DataFrame, chunk_rows: int | None = 100_000) -> DataFrame:
    rows = joined_weather(base, weather).where(weather_complete())
    out = row_window(rows, "series_id", "timestamp", lambda w: weather_window_exprs(w, True),
                     behind=FRAME_ROWS, chunk_rows=chunk_rows)
    return out.select(*STORE_KEY, "humidity_change_24h", "wind_speed_rolling_mean_24h", "precipitation_sum_24h")


def _no_nulls(columns) -> Column:
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double"))
    return cond


TRAINING_COLUMNS = ("series_id", "timestamp", "event_time", *FEATURE_COLUMNS, *TARGET_COLUMNS)


def training_set(aqi_features: DataFrame, weather: DataFrame, cutoff: int = TRAINING_CUTOFF,
                 chunk_rows: int | None = 100_000, materialize_steps: bool = True) -> DataFrame:
    """Labelled training rows: 25 inputs and three day-ahead targets.

    Order matters and follows the training job: change rate over the cleaned
    rows, then the weather join and drop, then windows over what remains,
    then a drop of any row with a NULL or NaN. With ``materialize_steps`` the
    weather-complete rows are written once under the shared folder before
    the feature windows, which read them in several branches.
    """
    base = change_rate(clean_base(aqi_features, cutoff), chunk_rows)
    rows = joined_weather(base, weather).where(weather_complete()).drop("_matched")
    if materialize_steps:
        rows = materialize(rows.sparkSession, rows, "training_rows")

    def exprs(w):
        roll = rolling_exprs(w, True)
        return {**lag_exprs(w, "int"),
                "aqi_rolling_mean_24h": roll["mean"], "aqi_rolling_std_24h": roll["std"],
                **weather_window_exprs(w, True), **target_exprs(w)}
    feats = row_window(rows, "series_id", "timestamp", exprs, behind=MAX_LAG, ahead=AHEAD, chunk_rows=chunk_rows)
    cal = calendar_parts("timestamp", "UTC")
    msin, mcos = cyclical(cal["month"], 12)
    hsin, hcos = cyclical(cal["hour"], 24)
    feats = (feats.withColumn("day_of_week", cal["day_of_week"])
             .withColumn("month_sin", msin).withColumn("month_cos", mcos)
             .withColumn("hour_sin", hsin).withColumn("hour_cos", hcos)
             .withColumn("aqi_change_rate", F.col("aqi_change_rate").cast("double")))
    out = feats.select(*TRAINING_COLUMNS)
    return out.where(_no_nulls([c for c in TRAINING_COLUMNS if c not in ("series_id",)]))


def chronological_split(training: DataFrame, fraction: float = TRAIN_FRACTION) -> DataFrame:
    """Label each series' first floor(n * fraction) rows 'train', the rest 'test'."""
    pos = with_positions(training, "series_id", "timestamp", total="_n")
    split = F.when(F.col(POS) < F.floor(F.col("_n") * F.lit(fraction)), F.lit("train")).otherwise(F.lit("test"))
    return pos.withColumn("split", split).drop(POS, "_n")


def time_bounds(aqi_features: DataFrame, cutoff: int = TRAINING_CUTOFF) -> DataFrame:
    """Per series: first and last stored reading after the cutoff and their UTC dates."""
    rows = aqi_features.where(F.col("timestamp") > cutoff)
    agg = rows.groupBy("series_id").agg(F.min("timestamp").alias("min_timestamp"),
                                        F.max("timestamp").alias("max_timestamp"),
                                        F.count(F.lit(1)).alias("rows"))
    return agg.select("*", utc_date("min_timestamp").cast("string").alias("start_date"),
                      utc_date("max_timestamp").cast("string").alias("end_date"))

