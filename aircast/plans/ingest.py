"""Ingest pipelines: readings become stored feature rows.

* ``feature_rows`` turns deduplicated readings into feature-table rows.
* ``merge_batch`` measures each new row's AQI change against the table the
  batch leaves behind and upserts it (one batch, the hourly run and backfill).
* ``replay_batches`` applies many batches in order in a single pass, exactly
  as if each batch had been merged into the table the previous one left.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aircast.config import POLLUTANTS
from aircast.functions.aqi import aqi_gapped
from aircast.functions.calendar import calendar_parts, epoch_to_instant, utc_date
from aircast.operators.readings import latest_per_key
from aircast.operators.series import carry_last, row_window
from aircast.schemas import FEATURE_TABLE_COLUMNS
from aircast.session import materialize

STORE_KEY = ["series_id", "timestamp"]


def feature_rows(readings: DataFrame, aqi=aqi_gapped, tz: str = "UTC", keep=()) -> DataFrame:
    """Readings (series_id, dt, pollutants) as feature rows without a change rate."""
    cal = calendar_parts("dt", tz)
    return readings.select(*keep,
        "series_id", F.col("dt").alias("timestamp"), aqi("pm2_5").alias("aqi"),
        *[F.col(p).cast("double").alias(p) for p in POLLUTANTS],
        *[cal[c].alias(c) for c in ("hour", "day", "month", "day_of_week")],
        F.lit(None).cast("int").alias("aqi_change_rate"),
        epoch_to_instant("dt").alias("event_time"),
    ).select(*FEATURE_TABLE_COLUMNS, *keep)


def latest_per_reading_key(readings: DataFrame) -> DataFrame:
    """One reading per (series_id, dt): the greatest arrival_seq wins."""
    cols = ["series_id", "dt", "arrival_seq", *POLLUTANTS]
    return latest_per_key(readings.select(*cols), ["series_id", "dt"], ["arrival_seq"])


def _change(aqi: Column, prev: Column) -> Column:
    return F.coalesce(aqi - prev, F.lit(0)).cast("int")


def with_change_vs_table(stored: DataFrame, new: DataFrame, chunk_rows: int | None = 100_000,
                         lookback_seconds: int | None = None, keep=()) -> DataFrame:
    """New rows with ``aqi_change_rate`` against the table after the merge.

    The previous row of a new row is the row with the greatest smaller
    timestamp among stored rows not replaced by the batch and the new rows.
    Only stored rows of series present in the batch are read, and only their
    key and AQI.

    With ``lookback_seconds`` only stored rows from that long before the
    batch's earliest row are read at first (a date-partitioned table prunes
    the rest). New rows that find no predecessor there take the latest
    stored row before that bound, looked up in the older rows of just those
    series; the result is the same as reading everything.
    """
    series = new.select("series_id").distinct()
    lo = None
    if lookback_seconds is not None:
        first = new.agg(F.min("timestamp")).first()[0]
        lo = None if first is None else int(first) - int(lookback_seconds)
    window = stored if lo is None else stored.where(_from_time(stored, lo))
    recent = window.select(*STORE_KEY, "aqi").join(series, "series_id", "left_semi")
    context = (recent.join(new.select(*STORE_KEY), STORE_KEY, "left_anti")
               .withColumn("_new", F.lit(False)))
    both = context.unionByName(new.select(*STORE_KEY, "aqi").withColumn("_new", F.lit(True)))
    # Written once, as numbering and windowing the rows each read them.
    both = materialize(new.sparkSession, both, "change_context")
    prev = row_window(both, "series_id", "timestamp",
                      lambda w: {"_prev": F.lag("aqi", 1).over(w), "_prev_ts": F.lag("timestamp", 1).over(w)},
                      behind=1, chunk_rows=chunk_rows)
    prev = prev.where("_new").select(*STORE_KEY, "_prev", "_prev_ts")
    if lo is not None:
        # Rows with nothing earlier in the window may have an older predecessor.
        missing = prev.where(F.col("_prev_ts").isNull()).select("series_id").distinct()
        older = (stored.where(~_from_time(stored, lo)).select(*STORE_KEY, "aqi")
                 .join(missing, "series_id", "left_semi")
                 .groupBy("series_id").agg(F.max_by("aqi", "timestamp").alias("_old")))
        prev = (prev.join(older, "series_id", "left")
                .withColumn("_prev", F.when(F.col("_prev_ts").isNull(), F.col("_old")).otherwise(F.col("_prev")))
                .drop("_old"))
    return (new.drop("aqi_change_rate").join(prev.drop("_prev_ts"), STORE_KEY)
            .withColumn("aqi_change_rate", _change(F.col("aqi"), F.col("_prev")))
            .select(*FEATURE_TABLE_COLUMNS, *keep))


def _from_time(stored: DataFrame, lo: int) -> Column:
    """Rows with timestamp >= lo; on a date-partitioned table the date bound prunes partitions."""
    cond = F.col("timestamp") >= F.lit(lo)
    if "event_date" in stored.columns:
        cond = cond & (F.col("event_date") >= utc_date(F.lit(lo)))
    return cond


def merge_batch(stored: DataFrame, new: DataFrame, chunk_rows: int | None = 100_000) -> DataFrame:
    """The whole table after upserting ``new``: unreplaced stored rows plus new rows."""
    new = with_change_vs_table(stored, new, chunk_rows)
    kept = stored.select(*FEATURE_TABLE_COLUMNS).join(new.select(*STORE_KEY), STORE_KEY, "left_anti")
    return kept.unionByName(new)


def change_vs_stored(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Each new reading against the latest strictly earlier stored row of its series.

    ``new`` has series_id, dt and aqi. Stored rows at exactly dt do not count:
    in the merged order a new row sorts before a stored row of the same time.
    The stored predecessor may be any distance back, so it is carried forward
    over the ordered union rather than looked up with a fixed lag.
    """
    series = new.select("series_id").distinct()
    st = (stored.select("series_id", "timestamp", "aqi").join(series, "series_id", "left_semi")
          .dropDuplicates(STORE_KEY)
          .select("series_id", F.col("timestamp").alias("t"), F.lit(None).cast("int").alias("aqi"),
                  F.struct(F.col("timestamp").alias("t"), F.col("aqi").alias("aqi")).alias("_stored"),
                  (F.col("timestamp") * 2 + 1).alias("_order")))
    nw = new.select("series_id", F.col("dt").alias("t"), "aqi", F.lit(None).alias("_stored"),
                    (F.col("dt") * 2).alias("_order"))
    both = st.unionByName(nw.withColumn("_stored", F.col("_stored").cast(st.schema["_stored"].dataType)))
    prev = carry_last(both, "series_id", "_order", {"_prev": "_stored"}, block=2 * 24 * 3600)
    out = prev.where(F.col("_stored").isNull())
    return out.select("series_id", F.col("t").alias("dt"), "aqi",
                      F.col("_prev.t").alias("prev_timestamp"), F.col("_prev.aqi").alias("prev_aqi"),
                      _change(F.col("aqi"), F.col("_prev.aqi")).alias("change"))


def landing_hour(arrival_seq) -> Column:
    """UTC clock hour (epoch hours) in which a landed row arrived."""
    c = F.col(arrival_seq) if isinstance(arrival_seq, str) else arrival_seq
    return F.floor(F.floor(c / 1_000_000) / 3600).cast("long")


# Widths of the search levels below: a day of seconds, 32 days, 32 times 32 days, everything.
_LEVELS = (24 * 3600, 32, 32, None)


def _group(at: Column, width: int | None) -> Column:
    return F.lit(0).cast("long") if width is None else F.floor(at / F.lit(width)).cast("long")


def _latest_member(queries: DataFrame, level: DataFrame, group: Column, before: Column, out: str) -> DataFrame:
    """Add ``out``: the latest member of a group that lies before a bound and existed by the query's batch."""
    held = level.select("series_id", F.col("group").alias("_group"), "members")
    fits = F.filter("members", lambda m: (m["first"] <= F.col("batch")) & (m["at"] < before))
    return (queries.withColumn("_group", group).join(held, ["series_id", "_group"], "left")
            .withColumn(out, F.array_max(fits)["at"]).drop("_group", "members"))


def previous_existing(keys: DataFrame, queries: DataFrame) -> DataFrame:
    """For each query (series_id, timestamp, batch): ``prev_ts``, the nearest earlier key existing by that batch.

    ``keys`` holds every key with ``first_batch`` (when it first existed);
    ``prev_ts`` is NULL when there is none. Keys are summed up per day, per 32
    days and so on, each with the earliest batch inside. A query looks in its
    own day first, and only if nothing there existed yet goes up to the latest
    earlier day or group that did and down again to its latest key. No list
    is longer than a day's keys, however late a backlog lands.
    """
    spark, columns = keys.sparkSession, queries.columns
    levels, members = [], keys.select("series_id", F.col("timestamp").alias("at"), F.col("first_batch").alias("first"))
    for width in _LEVELS:
        level = (members.groupBy("series_id", _group(F.col("at"), width).alias("group"))
                 .agg(F.collect_list(F.struct("at", "first")).alias("members"), F.min("first").alias("first")))
        levels.append(materialize(spark, level, "replay_level"))
        members = levels[-1].select("series_id", F.col("group").alias("at"), "first")

    found, rest = [], queries.withColumn("_at", F.col("timestamp"))
    for depth, width in enumerate(_LEVELS):
        rest = rest.withColumn("_up", _group(F.col("_at"), width))
        step = materialize(spark, _latest_member(rest, levels[depth], F.col("_up"), F.col("_at"), "_hit"), "replay_step")
        hits = step.where(F.col("_hit").isNotNull())
        for lower in reversed(levels[:depth]):
            hits = _latest_member(hits.withColumnRenamed("_hit", "_in"), lower, F.col("_in"),
                                  F.col("timestamp"), "_hit").drop("_in")
        found.append(hits.select(*columns, F.col("_hit").alias("prev_ts")))
        rest = step.where(F.col("_hit").isNull()).select(*columns, F.col("_up").alias("_at"))
        if rest.isEmpty():
            break
    found.append(rest.select(*columns, F.lit(None).cast("long").alias("prev_ts")))
    return reduce(DataFrame.unionByName, found)


def _value_as_of(versions: DataFrame, prev: DataFrame) -> DataFrame:
    """``prev`` with ``prev_aqi``: the AQI that the row at ``prev_ts`` had once the batch was written.

    Versions and questions of a key are put in batch order and the last version is carried on.
    """
    told = versions.select("series_id", F.col("timestamp").alias("prev_ts"), "batch", F.struct("aqi").alias("_told"),
                           F.lit(None).cast("long").alias("timestamp"))
    asked = prev.where(F.col("prev_ts").isNotNull()).withColumn("_told", F.lit(None).cast(told.schema["_told"].dataType))
    order = Window.partitionBy("series_id", "prev_ts").orderBy("batch", F.col("timestamp").isNotNull())
    return (told.unionByName(asked)
            .withColumn("_last", F.last("_told", ignorenulls=True).over(order))
            .where(F.col("timestamp").isNotNull())
            .select(*STORE_KEY, "batch", F.col("_last.aqi").alias("prev_aqi")))


def replay_batches(stored: DataFrame, readings: DataFrame, batch: Column) -> tuple[DataFrame, DataFrame]:
    """Apply batches of readings in order, as successive upserts, in one pass.

    Each batch keeps one reading per (series_id, dt) (greatest arrival_seq)
    and replaces stored rows of those keys. A written row's change rate is
    its AQI minus that of the latest strictly earlier row of its series in
    the table as the batch leaves it: a key counts once it was stored or
    written by that batch, with its value as of that batch.

    Returns (log, table): ``log`` holds every row each batch wrote, with its
    ``batch`` and change rate; ``table`` is the final feature table. The log
    up to batch b gives the table after batch b (``table_as_of``), so no
    per-batch job is needed, and replaying only the later batches on that
    table ends in the same final table.
    """
    cols = ["series_id", "dt", "arrival_seq", *POLLUTANTS]
    per_batch = latest_per_key(readings.select(*cols).withColumn("batch", batch),
                               ["series_id", "dt", "batch"], ["arrival_seq"])
    versions = materialize(readings.sparkSession, feature_rows(per_batch, keep=("batch",)), "replay_versions")
    stored_rows = stored.select(*FEATURE_TABLE_COLUMNS).dropDuplicates(STORE_KEY)
    all_versions = (stored_rows.select(*STORE_KEY, "aqi").withColumn("batch", F.lit(-1).cast("long"))
                    .unionByName(versions.select(*STORE_KEY, "aqi", "batch")))
    keys = all_versions.groupBy(*STORE_KEY).agg(F.min("batch").alias("first_batch"))

    prev = previous_existing(keys, versions.select(*STORE_KEY, "batch"))
    value = _value_as_of(all_versions, prev)
    log = (versions.drop("aqi_change_rate").join(value, [*STORE_KEY, "batch"], "left")
           .withColumn("aqi_change_rate", _change(F.col("aqi"), F.col("prev_aqi")))
           .select(*FEATURE_TABLE_COLUMNS, "batch"))
    return log, final_table(stored_rows, log)


def final_table(stored: DataFrame, log: DataFrame) -> DataFrame:
    """Stored rows not rewritten by any batch, plus each key's last written row."""
    last = latest_per_key(log, STORE_KEY, ["batch"]).select(*FEATURE_TABLE_COLUMNS)
    kept = stored.select(*FEATURE_TABLE_COLUMNS).join(last.select(*STORE_KEY), STORE_KEY, "left_anti")
    return kept.unionByName(last)


def table_as_of(stored: DataFrame, log: DataFrame, batch: int) -> DataFrame:
    """The feature table as it stood right after a batch: the log up to it over the first table."""
    return final_table(stored.dropDuplicates(STORE_KEY), log.where(F.col("batch") <= batch))
