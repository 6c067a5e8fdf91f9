"""Operators over parsed pollution readings.

``dedupe_readings`` is the base of most reading queries: one row per
(series_id, dt), the last arrival winning. It needs one shuffle, keyed by
(series_id, dt); re-landed copies are removed inside the same partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aircast.config import POLLUTANTS
from aircast.functions.aqi import aqi_category, aqi_contiguous, aqi_gapped
from aircast.functions.calendar import calendar_parts, cyclical, epoch_to_instant, utc_date
from aircast.operators.series import POS, prior_max, row_window, with_positions

READING_KEY = ("series_id", "dt")


def all_readings(history: DataFrame, current: DataFrame) -> DataFrame:
    """History and current readings together, tagged with their feed.

    ``feed_rank`` orders a tie of arrival_seq: history (1) beats current (0).
    Current readings have list position 0.
    """
    cols = ["series_id", "arrival_seq", "pos", "dt", *POLLUTANTS]
    h = history.select(*cols, F.lit(1).alias("feed_rank"))
    c = current.select("series_id", "arrival_seq", F.lit(0).alias("pos"), "dt", *POLLUTANTS,
                       F.lit(0).alias("feed_rank"))
    return h.select(*cols, "feed_rank").unionByName(c.select(*cols, "feed_rank"))


def dedupe_readings(readings: DataFrame) -> DataFrame:
    """One reading per (series_id, dt): greatest arrival_seq, then history, then position.

    The winner's pollutants are taken whole (NULLs included). ``copies``
    counts the distinct readings of the key; verbatim re-landed copies of one
    landed row count once. Copy removal is an aggregate combined map-side,
    so even a very large group of copies collapses inside each task before
    any shuffle; the reduction then shuffles only distinct readings.
    """
    order = F.struct("arrival_seq", "feed_rank", "pos")
    distinct = (readings
                .groupBy(*READING_KEY, "arrival_seq", "feed_rank", "pos")
                .agg(*[F.first(p).alias(p) for p in POLLUTANTS]))
    reduced = distinct.groupBy(*READING_KEY).agg(
        F.max_by(F.struct("arrival_seq", *POLLUTANTS), order).alias("w"),
        F.count(F.lit(1)).alias("copies"),
    )
    return reduced.select(*READING_KEY, "w.arrival_seq", *[f"w.{p}" for p in POLLUTANTS], "copies")


def latest_per_key(df: DataFrame, key, order_cols: list[str]) -> DataFrame:
    """The row with the greatest ``order_cols`` per key, via an aggregate.

    ``max_by`` is combined map-side, so a hot key never gathers its rows in
    one task the way a ranking window would.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in df.columns if c not in keys]
    best = df.groupBy(*keys).agg(F.max_by(F.struct(*rest), F.struct(*order_cols)).alias("_w"))
    return best.select(*keys, *[f"_w.{c}" for c in rest])


def latest_reading(deduped: DataFrame) -> DataFrame:
    """Most recent deduplicated reading of each series."""
    return latest_per_key(deduped.select(*READING_KEY, "arrival_seq", *POLLUTANTS), "series_id", ["dt"])


def with_aqi(deduped: DataFrame) -> DataFrame:
    """Readings with contiguous-table ``aqi``."""
    return deduped.withColumn("aqi", aqi_contiguous("pm2_5"))


def aqi_contiguous_table(deduped: DataFrame) -> DataFrame:
    return deduped.select(*READING_KEY, "pm2_5", aqi_contiguous("pm2_5").alias("aqi"))


def aqi_gapped_table(deduped: DataFrame) -> DataFrame:
    return deduped.select(*READING_KEY, "pm2_5", aqi_gapped("pm2_5").alias("aqi"))


def aqi_band_disagreement(deduped: DataFrame) -> DataFrame:
    """Readings whose gapped and contiguous AQI differ; ``in_gap`` marks gap hits."""
    both = deduped.where(F.col("pm2_5").isNotNull()).select(
        *READING_KEY, "pm2_5", aqi_gapped("pm2_5").alias("gapped_aqi"),
        aqi_contiguous("pm2_5").alias("contiguous_aqi"))
    return (both.where(F.col("gapped_aqi") != F.col("contiguous_aqi"))
            .withColumn("in_gap", (F.col("gapped_aqi") == 500) & (F.col("contiguous_aqi") < 500)))


def aqi_categories(deduped: DataFrame) -> DataFrame:
    a = aqi_contiguous("pm2_5")
    return deduped.select(*READING_KEY, a.alias("aqi"), aqi_category(a).alias("category"))


def calendar_table(deduped: DataFrame, tz: str = "UTC") -> DataFrame:
    parts = calendar_parts("dt", tz)
    return deduped.select(*READING_KEY, epoch_to_instant("dt").alias("event_time"),
                          *[c.alias(n) for n, c in parts.items()])


def cyclical_table(deduped: DataFrame) -> DataFrame:
    parts = calendar_parts("dt", "UTC")
    msin, mcos = cyclical(parts["month"], 12)
    hsin, hcos = cyclical(parts["hour"], 24)
    return deduped.select(*READING_KEY, msin.alias("month_sin"), mcos.alias("month_cos"),
                          hsin.alias("hour_sin"), hcos.alias("hour_cos"))


def _count_if(cond) -> F.Column:
    return F.count_if(cond).cast("long")


def reading_validity_counts(deduped: DataFrame) -> DataFrame:
    """Per series: readings training keeps (pm2_5 > 0) and why others drop."""
    pm = F.col("pm2_5")
    others_null = F.lit(False)
    for p in POLLUTANTS[1:]:
        others_null = others_null | F.col(p).isNull()
    return deduped.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("readings"),
        _count_if(pm.isNull()).alias("null_pm25"),
        _count_if(pm == 0).alias("zero_pm25"),
        _count_if(pm < 0).alias("negative_pm25"),
        _count_if(pm > 500.45).alias("over_range"),
        _count_if(pm > 0).alias("valid"),
        _count_if(pm.isNotNull() & others_null).alias("null_other"),
    )


def off_hour_readings(deduped: DataFrame) -> DataFrame:
    """Per series: readings whose time is not on the hour."""
    return (deduped.groupBy("series_id")
            .agg(F.count(F.lit(1)).alias("readings"), _count_if(F.pmod("dt", F.lit(3600)) != 0).alias("off_hour"))
            .withColumn("off_hour_share", F.col("off_hour") / F.col("readings")))


def hourly_gaps(deduped: DataFrame, chunk_rows: int | None = 100_000) -> DataFrame:
    """Runs of missing hours between consecutive on-the-hour readings."""
    on_hour = deduped.where(F.pmod("dt", F.lit(3600)) == 0).select("series_id", "dt")
    prev = row_window(on_hour, "series_id", "dt", lambda w: {"_prev": F.lag("dt", 1).over(w)},
                      behind=1, chunk_rows=chunk_rows)
    gaps = prev.where(F.col("dt") - F.col("_prev") > 3600)
    return gaps.select("series_id", (F.col("_prev") + 3600).alias("gap_start"),
                       (F.col("dt") - 3600).alias("gap_end"),
                       ((F.col("dt") - F.col("_prev")) / 3600 - 1).cast("long").alias("missing_hours"))


def duplicate_reading_report(readings: DataFrame) -> DataFrame:
    """Per series: readings, distinct times, repeated times and conflicting times.

    ``readings`` is ``all_readings`` output; verbatim re-landed copies of one
    landed row count once. Two readings of one time conflict when any
    pollutant differs, NULL equal to NULL. Copy removal combines map-side,
    and so do the per-series totals, so neither a large group of copies nor
    a hot series is ever gathered in one task.
    """
    values = F.struct(*POLLUTANTS)
    distinct = (readings
                .groupBy(*READING_KEY, "arrival_seq", "feed_rank", "pos")
                .agg(F.first(values).alias("v")))
    per_time = distinct.groupBy(*READING_KEY).agg(
        F.count(F.lit(1)).alias("n"), F.min("v").alias("_lo"), F.max("v").alias("_hi"))
    return per_time.groupBy("series_id").agg(
        F.sum("n").cast("long").alias("readings"),
        F.count(F.lit(1)).alias("distinct_times"),
        _count_if(F.col("n") > 1).alias("repeated_times"),
        _count_if(~F.col("_lo").eqNullSafe(F.col("_hi"))).alias("conflicting_times"),
    )


def late_reading_report(current: DataFrame, block_micros: int = 7 * 24 * 3600 * 1_000_000) -> DataFrame:
    """Per series: current readings that landed after a reading of a later time.

    Lateness is the greatest earlier-landed dt minus the reading's own dt.
    """
    prior = prior_max(current.select("series_id", "arrival_seq", "dt"), "series_id", "arrival_seq",
                      "dt", "_prior", block_micros)
    late = F.col("_prior") > F.col("dt")
    return prior.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("readings"),
        _count_if(late).alias("late_readings"),
        F.coalesce(F.max(F.when(late, F.col("_prior") - F.col("dt"))), F.lit(0)).cast("long")
        .alias("max_lateness_seconds"),
    )


def valid_aqi_readings(deduped: DataFrame) -> DataFrame:
    """Readings with pm2_5 > 0 and their contiguous-table AQI (NaN is not > 0)."""
    return deduped.where(F.col("pm2_5") > 0).withColumn("aqi", aqi_contiguous("pm2_5"))


def latest_status(deduped: DataFrame, chunk_rows: int | None = 100_000) -> DataFrame:
    """Per series: latest valid AQI, category, change and 24-reading mean."""
    base = valid_aqi_readings(deduped).select("series_id", "dt", "aqi")

    def exprs(w):
        frame = w.rowsBetween(-23, 0)
        return {
            "change": F.coalesce(F.col("aqi") - F.lag("aqi", 1).over(w), F.lit(0)).cast("int"),
            "mean_24": F.when(F.count("aqi").over(frame) == 24, F.avg("aqi").over(frame)),
        }
    stats = row_window(base, "series_id", "dt", exprs, behind=23, chunk_rows=chunk_rows).drop("_pos")
    last = latest_per_key(stats, "series_id", ["dt"])
    return last.select("series_id", "dt", "aqi", aqi_category("aqi").alias("category"), "change", "mean_24")


def series_aqi_profile(deduped: DataFrame) -> DataFrame:
    base = valid_aqi_readings(deduped)
    return base.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("aqi").alias("mean_aqi"),
        F.max("aqi").alias("max_aqi"),
        F.min("dt").alias("first_dt"),
        F.max("dt").alias("last_dt"),
        (F.count_if(F.col("aqi") > 150) / F.count(F.lit(1))).alias("unhealthy_share"),
    )


def daily_aqi_summary(deduped: DataFrame) -> DataFrame:
    base = valid_aqi_readings(deduped).withColumn("day", utc_date("dt"))
    return (base.groupBy("series_id", "day").agg(
        F.count(F.lit(1)).alias("readings"), F.avg("aqi").alias("mean_aqi"),
        F.min("aqi").alias("min_aqi"), F.max("aqi").alias("max_aqi"))
        .withColumn("worst_category", aqi_category("max_aqi")))


def monthly_category_hours(deduped: DataFrame) -> DataFrame:
    base = valid_aqi_readings(deduped).where(F.pmod("dt", F.lit(3600)) == 0)
    return (base.select("series_id", F.date_format(utc_date("dt"), "yyyy-MM").alias("month"),
                        aqi_category("aqi").alias("category"))
            .groupBy("series_id", "month", "category").agg(F.count(F.lit(1)).alias("hours")))


def aqi_percentiles_approx(deduped: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of AQI per series.

    ``percentile_approx`` keeps a mergeable sketch per task, so a hot series
    is summarised in parallel; its rank error is at most 1/accuracy of n.
    """
    base = valid_aqi_readings(deduped)
    return base.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.percentile_approx("aqi", 0.5, accuracy).cast("int").alias("p50"),
        F.percentile_approx("aqi", 0.95, accuracy).cast("int").alias("p95"),
    )


def unhealthy_streaks(deduped: DataFrame, threshold: int = 150) -> DataFrame:
    """Per series, runs of consecutive on-the-hour readings with AQI above ``threshold``.

    Among the qualifying readings of a series, ``dt / 3600 - position`` is
    constant exactly within a run of consecutive hours, so runs are groups of
    that key: positions come from the balanced numbering and the grouping is
    combined map-side, so a long-polluted hot site is never one task.
    """
    hot = (valid_aqi_readings(deduped).where((F.pmod("dt", F.lit(3600)) == 0) & (F.col("aqi") > threshold))
           .select("series_id", "dt", "aqi"))
    pos = with_positions(hot, "series_id", "dt")
    runs = pos.withColumn("_run", F.floor(F.col("dt") / 3600).cast("long") - F.col(POS))
    return (runs.groupBy("series_id", "_run")
            .agg(F.min("dt").alias("streak_start"), F.max("dt").alias("streak_end"),
                 F.count(F.lit(1)).alias("hours"), F.max("aqi").alias("peak_aqi"))
            .drop("_run"))
