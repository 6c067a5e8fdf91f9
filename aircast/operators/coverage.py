"""Coverage of the landed feeds against the site registry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aircast.sources.tables import normalise_key


def backfill_coverage(monitor_sites: DataFrame, history_readings: DataFrame) -> DataFrame:
    """Per site: on-the-hour instants of its backfill window, and how many history delivered.

    The window is [backfill_end - backfill_days days, backfill_end]. A
    delivered hour is a distinct on-the-hour ``dt`` inside it with a
    non-NULL pm2_5. The site table is one row per site; the planner picks the
    join strategy from its measured size.
    """
    end = F.unix_seconds("backfill_end")
    sites = monitor_sites.select("series_id", normalise_key("series_id").alias("_key"), end.alias("_end"),
                                 (end - F.col("backfill_days").cast("long") * 86400).alias("_start"))
    first_hour = F.ceil(F.col("_start") / 3600)
    last_hour = F.floor(F.col("_end") / 3600)
    expected = F.greatest(last_hour - first_hour + 1, F.lit(0)).cast("long")
    hours = (history_readings.where(F.col("pm2_5").isNotNull() & (F.pmod("dt", F.lit(3600)) == 0))
             .select(F.col("series_id").alias("_key"), "dt").distinct())
    inside = (hours.join(sites.select("_key", "_start", "_end"), "_key")
              .where(F.col("dt").between(F.col("_start"), F.col("_end")))
              .groupBy("_key").agg(F.count(F.lit(1)).alias("_delivered")))
    out = sites.join(inside, "_key", "left").select(
        "series_id", expected.alias("expected_hours"),
        F.coalesce("_delivered", F.lit(0)).cast("long").alias("delivered_hours"))
    return (out.withColumn("missing_hours", F.col("expected_hours") - F.col("delivered_hours"))
            .withColumn("coverage", F.when(F.col("expected_hours") > 0,
                                           F.col("delivered_hours") / F.col("expected_hours"))))


def orphan_readings(monitor_sites: DataFrame, feeds: dict[str, DataFrame]) -> DataFrame:
    """Per feed and normalised key: distinct landed rows whose site is not registered."""
    known = monitor_sites.select(normalise_key("series_id").alias("series_id")).distinct()
    parts = []
    for feed, landed in feeds.items():
        rows = landed.select(F.lit(feed).alias("feed"), normalise_key("series_id").alias("series_id"), "arrival_seq")
        parts.append(rows.join(known, "series_id", "left_anti"))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return (rows.distinct()
            .groupBy("feed", "series_id").agg(F.count(F.lit(1)).alias("rows")))
