"""The keyed hourly weather table and its joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aircast.config import WEATHER_COLUMNS
from aircast.operators.readings import latest_per_key
from aircast.operators.series import fill_nulls

WEATHER_KEY = ("series_id", "event_time")


def weather_table(hours: DataFrame) -> DataFrame:
    """One row per (series_id, event_time): greatest arrival_seq, then greatest idx.

    The winner's four values are taken whole, NULLs included. Re-landed
    copies need no separate pass: they tie on (arrival_seq, idx) and carry
    equal values. The reduction is an aggregate keyed by hour, so it is
    combined map-side and never gathers a series in one task.
    """
    rows = hours.select(*WEATHER_KEY, "arrival_seq", "idx", *WEATHER_COLUMNS)
    best = latest_per_key(rows, list(WEATHER_KEY), ["arrival_seq", "idx"])
    return best.select(*WEATHER_KEY, *WEATHER_COLUMNS)


def gap_fill(weather: DataFrame) -> DataFrame:
    """Fill NULL weather values per series from the next known value, then the previous."""
    filled = fill_nulls(weather.withColumn("_t", F.unix_seconds("event_time")), "series_id", "_t",
                        list(WEATHER_COLUMNS))
    return filled.select(*WEATHER_KEY, *WEATHER_COLUMNS)


def join_weather(rows: DataFrame, weather: DataFrame) -> DataFrame:
    """Left join on series_id and the exact instant; off-hour rows never match.

    Both sides grow with the data, so the planner chooses the strategy; no
    broadcast is forced.
    """
    return rows.join(weather, list(WEATHER_KEY), "left")


def weather_complete(c_prefix: str = "") -> F.Column:
    cond = F.lit(True)
    for c in WEATHER_COLUMNS:
        cond = cond & F.col(f"{c_prefix}{c}").isNotNull()
    return cond


def weather_join_loss(joined: DataFrame, weather: DataFrame) -> DataFrame:
    """Per series: cleaned rows lost to the weather join, by reason.

    ``joined`` must carry ``_matched`` (a weather hour exists for the row).
    """
    off = F.pmod("timestamp", F.lit(3600)) != 0
    matched = F.col("_matched")
    complete = weather_complete()
    return joined.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(off).cast("long").alias("off_hour"),
        F.count_if(~off & ~matched).cast("long").alias("no_weather"),
        F.count_if(~off & matched & ~complete).cast("long").alias("null_weather"),
        F.count_if(~off & matched & complete).cast("long").alias("kept"),
    )
