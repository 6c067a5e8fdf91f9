"""Audits of the stored feature table: stale change rates, restated AQI, zones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aircast.functions.aqi import aqi_contiguous
from aircast.functions.calendar import calendar_parts
from aircast.operators.features import STORE_KEY, stored_rows
from aircast.operators.series import POS, row_window

CALENDAR_FIELDS = ("hour", "day", "month", "day_of_week")


def expected_change_rates(aqi_features: DataFrame, chunk_rows: int | None = 100_000) -> DataFrame:
    """Stored rows with ``expected_change_rate``: stored AQI minus the previous row's."""
    def exprs(w):
        return {"expected_change_rate":
                F.coalesce(F.col("aqi") - F.lag("aqi", 1).over(w), F.lit(0)).cast("int")}
    return row_window(stored_rows(aqi_features), "series_id", "timestamp", exprs, behind=1,
                      chunk_rows=chunk_rows).drop(POS)


def repair_change_rates(aqi_features: DataFrame, chunk_rows: int | None = 100_000) -> DataFrame:
    """Stored rows whose change rate no longer matches their stored neighbours."""
    rows = expected_change_rates(aqi_features, chunk_rows)
    bad = rows.where(~F.col("aqi_change_rate").eqNullSafe(F.col("expected_change_rate")))
    return bad.select(*STORE_KEY, F.col("aqi_change_rate").alias("stored_change_rate"), "expected_change_rate")


def repaired_table(aqi_features: DataFrame, chunk_rows: int | None = 100_000) -> DataFrame:
    """The feature table with every change rate recomputed; other columns unchanged."""
    cols = aqi_features.columns
    rows = expected_change_rates(aqi_features, chunk_rows)
    return rows.withColumn("aqi_change_rate", F.col("expected_change_rate")).select(*cols)


def restate_store_aqi(aqi_features: DataFrame) -> DataFrame:
    """Stored rows whose gapped-table AQI differs from the contiguous-table AQI."""
    rows = aqi_features.select(*STORE_KEY, "pm2_5", F.col("aqi").alias("stored_aqi"),
                               aqi_contiguous("pm2_5").alias("contiguous_aqi"))
    return rows.where(~F.col("stored_aqi").eqNullSafe(F.col("contiguous_aqi"))).dropDuplicates(list(STORE_KEY))


def recompute_calendar_fields(aqi_features: DataFrame) -> DataFrame:
    """Stored rows whose calendar fields differ from the UTC values of their timestamp."""
    utc = calendar_parts("timestamp", "UTC")
    rows = aqi_features.select(*STORE_KEY, *[F.col(c).alias(f"stored_{c}") for c in CALENDAR_FIELDS],
                               *[utc[c].alias(c) for c in CALENDAR_FIELDS])
    differs = F.lit(False)
    for c in CALENDAR_FIELDS:
        differs = differs | ~F.col(f"stored_{c}").eqNullSafe(F.col(c))
    return rows.where(differs).dropDuplicates(list(STORE_KEY))
