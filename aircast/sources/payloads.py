"""Parsing landed pollution and weather payloads into rows.

Payloads are parsed once with a declared schema (``from_json``); records are
exploded with their list position so later steps can break ties. Unusable
payloads are classified with a reason so they can be written to a quarantine
table instead of silently vanishing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aircast.config import POLLUTANTS
from aircast.functions.aqi import nan_to_null
from aircast.schemas import POLLUTION_PAYLOAD, WEATHER_PAYLOAD
from aircast.sources.tables import normalise_key

# Weather payload arrays and the column each one feeds.
WEATHER_ARRAYS = (
    ("temperature_2m", "temperature"),
    ("relative_humidity_2m", "humidity"),
    ("wind_speed_10m", "wind_speed"),
    ("precipitation", "precipitation"),
)


def is_json(text) -> Column:
    """Whether a text is one JSON value and nothing else.

    Spark's JSON functions ignore text after the first value. Put in brackets,
    a single value makes a list of one; put behind a key, it makes an object.
    Text that is not one value fails at least one of the two. The feeds write
    missing numbers as a bare NaN, which counts as a number here.
    """
    c = F.col(text) if isinstance(text, str) else text
    c = F.when(c.contains("NaN"), F.regexp_replace(c, r"([:,\[]\s*)NaN(?=\s*[,\]}])", "$1null")).otherwise(c)
    alone = F.json_array_length(F.concat(F.lit("["), c, F.lit("]"))) == 1
    whole = F.json_object_keys(F.concat(F.lit('{"value":'), c, F.lit("}"))).isNotNull()
    return F.coalesce(alone & whole, F.lit(False))


def _parse_once(df: DataFrame, schema) -> DataFrame:
    """Add ``valid`` (the payload is JSON) and ``parsed`` (an object read with ``schema``), once per row.

    Both sit inside a generator (``explode`` of a one-element array), so
    filters and field reads above use the parsed struct instead of the
    optimizer substituting, and re-running, the parse in each of them.
    """
    is_object = F.col("payload").rlike(r"^\s*\{")
    once = F.struct(is_json("payload").alias("valid"),
                    F.when(is_object, F.from_json(F.col("payload"), schema)).alias("parsed"))
    return (df.select("*", F.explode(F.array(once)).alias("_once"))
            .select(*df.columns, F.col("_once.valid").alias("valid"), F.col("_once.parsed").alias("parsed")))


def pollution_status(df: DataFrame) -> DataFrame:
    """Landed pollution rows with ``series_id`` normalised, ``parsed`` and ``reason``.

    ``reason`` is NULL for a usable payload, otherwise the first of
    'missing', 'malformed', 'no_list', 'empty_list' that applies.
    """
    out = _parse_once(df.withColumn("series_id", normalise_key("series_id")), POLLUTION_PAYLOAD)
    p = F.col("parsed")
    reason = (F.when(F.col("payload").isNull(), F.lit("missing"))
              .when(~F.col("valid"), F.lit("malformed"))
              .when(p["list"].isNull(), F.lit("no_list"))
              .when(F.size(p["list"]) == 0, F.lit("empty_list")))
    return out.withColumn("reason", reason)


def explode_pollution(status: DataFrame, keep=("series_id", "arrival_seq")) -> DataFrame:
    """One row per list record of usable payloads: ``pos``, ``dt`` and pollutants.

    Records with a NULL ``dt`` are dropped; NaN and JSON null pollutants
    become NULL. Verbatim re-landed copies are not removed here.
    """
    rows = (status.where(F.col("reason").isNull())
            .select(*keep, F.posexplode(F.col("parsed")["list"]).alias("pos", "rec")))
    return rows.where(F.col("rec")["dt"].isNotNull()).select(
        *keep,
        F.col("pos").cast("int").alias("pos"),
        F.col("rec")["dt"].alias("dt"),
        *[nan_to_null(F.col("rec")["components"][p]).alias(p) for p in POLLUTANTS],
    )


def history_readings(pollution_history: DataFrame) -> DataFrame:
    """Every record of every usable history payload (copies of a landed row kept)."""
    return explode_pollution(pollution_status(pollution_history))


def current_readings(pollution_current: DataFrame) -> DataFrame:
    """Record 0 of every usable current-conditions payload (copies kept)."""
    return first_records(pollution_status(pollution_current))


def first_records(status: DataFrame) -> DataFrame:
    """Record 0 of the usable rows of ``pollution_status``."""
    rec = F.get(F.col("parsed")["list"], 0)
    return status.where(F.col("reason").isNull()).where(rec["dt"].isNotNull()).select(
        "series_id", "arrival_seq", "fetched_at",
        rec["dt"].alias("dt"),
        *[nan_to_null(rec["components"][p]).alias(p) for p in POLLUTANTS],
    )


def parse_history_readings(pollution_history: DataFrame) -> DataFrame:
    """History readings with re-landed copies counted once, keyed by (arrival_seq, pos)."""
    return history_readings(pollution_history).dropDuplicates(["arrival_seq", "pos"])


def parse_current_readings(pollution_current: DataFrame) -> DataFrame:
    """Current readings with re-landed copies counted once, keyed by arrival_seq."""
    return current_readings(pollution_current).dropDuplicates(["arrival_seq"])


def pollution_quarantine(pollution_history: DataFrame, pollution_current: DataFrame) -> DataFrame:
    """Landed pollution payloads that give no reading, with their reason."""
    return (rejected(pollution_status(pollution_history.select("series_id", "arrival_seq", "payload")), "history")
            .unionByName(rejected(pollution_status(pollution_current.select("series_id", "arrival_seq", "payload")), "current")))


def rejected(status: DataFrame, feed: str) -> DataFrame:
    """The unusable rows of ``pollution_status``, each landed row once."""
    return (status.where(F.col("reason").isNotNull())
            .select(F.lit(feed).alias("feed"), "arrival_seq", "series_id", "reason",
                    F.length("payload").cast("int").alias("payload_chars"))
            .dropDuplicates(["feed", "arrival_seq"]))


def weather_status(df: DataFrame) -> DataFrame:
    """Landed weather rows with ``parsed``, ``reason`` and ``hours``.

    ``reason`` is NULL for a clean payload, otherwise the first of 'missing',
    'malformed', 'no_hourly', 'ragged' (a value array missing or of another
    length than ``time``). ``hours`` is the length of ``hourly.time``.
    """
    out = _parse_once(df.withColumn("series_id", normalise_key("series_id")), WEATHER_PAYLOAD)
    h = F.col("parsed")["hourly"]
    n = F.size(h["time"])
    ragged = F.lit(False)
    for src, _ in WEATHER_ARRAYS:
        ragged = ragged | h[src].isNull() | (F.size(h[src]) != n)
    ragged = ragged | h["time"].isNull()
    reason = (F.when(F.col("payload").isNull(), F.lit("missing"))
              .when(~F.col("valid"), F.lit("malformed"))
              .when(h.isNull(), F.lit("no_hourly"))
              .when(ragged, F.lit("ragged")))
    return out.withColumn("reason", reason).withColumn("hours", n.cast("int"))


def weather_quarantine(weather_history: DataFrame) -> DataFrame:
    """Landed weather payloads that are unusable or ragged, with their reason."""
    return (weather_status(weather_history.select("series_id", "arrival_seq", "payload"))
            .where(F.col("reason").isNotNull())
            .select("arrival_seq", "series_id", "reason",
                    F.when(F.col("reason") == "ragged", F.col("hours")).alias("hours"))
            .dropDuplicates(["arrival_seq"]))


def parse_time_utc(text) -> Column:
    """'yyyy-MM-ddTHH:mm' read as a UTC instant; NULL when it does not parse."""
    c = F.col(text) if isinstance(text, str) else text
    return F.try_to_timestamp(F.concat(c, F.lit("Z")), F.lit("yyyy-MM-dd'T'HH:mmX"))


def weather_hours(weather_history: DataFrame) -> DataFrame:
    """One row per index of ``hourly.time`` of every payload with ``hourly``.

    Ragged payloads contribute their rows with NULL where an array is short.
    Rows whose time does not parse are dropped. Copies are not removed here.
    """
    status = weather_status(weather_history.select("series_id", "arrival_seq", "payload"))
    usable = status.where(F.col("reason").isNull() | (F.col("reason") == "ragged"))
    h = F.col("parsed")["hourly"]
    rows = usable.select("series_id", "arrival_seq", "parsed",
                         F.posexplode(h["time"]).alias("idx", "time_text"))
    rows = rows.withColumn("event_time", parse_time_utc("time_text")).where(F.col("event_time").isNotNull())
    return rows.select(
        "series_id", "arrival_seq", F.col("idx").cast("int").alias("idx"), "event_time",
        *[nan_to_null(F.get(h[src], F.col("idx"))).alias(dst) for src, dst in WEATHER_ARRAYS],
    )


def parse_weather_hours(weather_history: DataFrame) -> DataFrame:
    """Weather hours with re-landed copies counted once, keyed by (arrival_seq, idx)."""
    return weather_hours(weather_history).dropDuplicates(["arrival_seq", "idx"])
