"""History backfill request ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aircast.config import BACKFILL_RANGE_SECONDS


def backfill_ranges(monitor_sites: DataFrame, step_seconds: int = BACKFILL_RANGE_SECONDS) -> DataFrame:
    """Cut each site's backfill window into request ranges of ``step_seconds``.

    The window ends at ``backfill_end`` and reaches back ``backfill_days`` days.
    Adjacent ranges share an endpoint and the last range is clipped to the end.
    Sites with a non-positive window give no rows. Runs per site with no
    shuffle: ``sequence`` generates the range starts inside the task.
    """
    end = F.unix_seconds(F.col("backfill_end"))
    sites = (monitor_sites.where(F.col("backfill_days") > 0)
             .select("series_id", end.alias("_end"),
                     (end - F.col("backfill_days").cast("long") * 86400).alias("_start")))
    starts = F.sequence(F.col("_start"), F.col("_end") - 1, F.lit(step_seconds).cast("long"))
    return (sites.select("series_id", "_end", F.posexplode(starts).alias("range_index", "range_start"))
            .select("series_id", F.col("range_index").cast("int").alias("range_index"), "range_start",
                    F.least(F.col("range_start") + step_seconds, F.col("_end")).alias("range_end")))
