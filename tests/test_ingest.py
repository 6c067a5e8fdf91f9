import datetime

import pytest
from pyspark.sql import functions as F

from aircast import jobs
from aircast.config import POLLUTANTS
from aircast.functions.calendar import utc_date
from aircast.plans import ingest as IN
from aircast.schemas import AQI_FEATURES, FEATURE_TABLE_COLUMNS
from aircast.session import work_path
from aircast.sources import payloads as P
from aircast.sources.tables import read_table

from tests.helpers import rows


def smoke_rows(spark):
    """Five constant rows of the original manual insert script (timestamps 1700000001..5)."""
    data = [("S", t, 50, 10.0, 20.0, 100.0, 1.0, 50.0, 1.0, 12, 1, 1, 1, 0,
             datetime.datetime.fromtimestamp(t, datetime.timezone.utc).replace(tzinfo=None))
            for t in range(1700000001, 1700000006)]
    return spark.createDataFrame(data, AQI_FEATURES)


def _reading(sid, dt, seq, pm):
    return (sid, dt, seq, pm, 1.0, 2.0, 3.0, 4.0, 5.0)


def test_replay_equals_literal_batch_loop(spark):
    """One-pass replay versus merging each batch into the table the previous one left."""
    H = 3600
    stored = [("A", 10 * H, 60), ("A", 12 * H, 70), ("B", 11 * H, 40)]
    stored_df = spark.createDataFrame(
        [(s, t, a, 20.0, 1.0, 2.0, 3.0, 4.0, 5.0, 0, 1, 1, 0, 0,
          datetime.datetime.fromtimestamp(t, datetime.timezone.utc).replace(tzinfo=None)) for s, t, a in stored],
        AQI_FEATURES)
    # batch: readings (sid, dt hour, pm2_5); later batches revise, arrive late, or fill gaps
    batches = {
        0: [("A", 13, 30.0), ("A", 14, 31.0), ("B", 12, 5.0)],
        1: [("A", 11, 90.0), ("A", 15, 32.0), ("B", 12, 6.0), ("B", 9, 50.0)],
        2: [("A", 12, 80.0), ("A", 14, 10.0), ("A", 13, 33.0), ("C", 1, 7.0)],
        3: [("A", 16, 12.0), ("B", 10, 44.0), ("A", 11, 91.0)],
    }
    readings, seq = [], 0
    for b, items in batches.items():
        for sid, h, pm in items:
            seq += 1
            readings.append(_reading(sid, h * H, (b * H + seq) * 1_000_000, pm))
            if sid == "A" and h == 13:
                seq += 1
                readings.append(_reading(sid, h * H, (b * H + seq) * 1_000_000, pm + 1))
    schema = "series_id string, dt long, arrival_seq long, " + ", ".join(f"{p} double" for p in POLLUTANTS)
    rdf = spark.createDataFrame(readings, schema)

    log, table = IN.replay_batches(stored_df, rdf, IN.landing_hour("arrival_seq"))
    got = rows(table.select(*FEATURE_TABLE_COLUMNS))

    current = stored_df
    for b in sorted(batches):
        part = rdf.where(IN.landing_hour("arrival_seq") == b)
        new = IN.feature_rows(IN.latest_per_reading_key(part))
        current = spark.createDataFrame(IN.merge_batch(current, new).collect(), AQI_FEATURES)
    assert got == rows(current.select(*FEATURE_TABLE_COLUMNS))
    assert log.select("batch").distinct().count() == len(batches)

    # Going on from the table after any batch ends in the same table.
    log = spark.createDataFrame(log.collect(), log.schema)
    for b in (0, 2):
        then = IN.table_as_of(stored_df, log, b)
        later = rdf.where(IN.landing_hour("arrival_seq") > b)
        assert rows(IN.replay_batches(then, later, IN.landing_hour("arrival_seq"))[1]) == got
    assert rows(IN.table_as_of(stored_df, log, -1)) == rows(stored_df)


def test_change_vs_stored_excludes_same_time(spark):
    stored = spark.createDataFrame([("A", 100, 10), ("A", 200, 20), ("B", 50, 5)],
                                   "series_id string, timestamp long, aqi int")
    new = spark.createDataFrame([("A", 200, 25), ("A", 150, 12), ("A", 90, 1), ("C", 10, 3)],
                                "series_id string, dt long, aqi int")
    got = {(r.series_id, r.dt): (r.prev_timestamp, r.prev_aqi, r.change) for r in IN.change_vs_stored(stored, new).collect()}
    assert got == {("A", 200): (100, 10, 15), ("A", 150): (100, 10, 2), ("A", 90): (None, None, 0),
                   ("C", 10): (None, None, 0)}


def test_backfill_change_rate_between_new_rows(spark, sf0001):
    from aircast import jobs
    out = jobs.backfill_history(spark, sf0001)
    assert out.groupBy("series_id", "timestamp").count().where("count > 1").count() == 0
    stored_keys = read_table(spark, sf0001, "aqi_features").select("series_id", "timestamp").distinct().count()
    assert out.count() >= stored_keys
    assert out.where(F.col("aqi_change_rate").isNull()).count() == 0


def test_lookback_equals_full_history(spark, sf0001):
    from aircast.sources import payloads as P
    stored = read_table(spark, sf0001, "aqi_features")
    new = IN.feature_rows(IN.latest_per_reading_key(P.current_readings(read_table(spark, sf0001, "pollution_current"))))
    full = rows(IN.with_change_vs_table(stored, new))
    for lookback in (0, 3600, 2 * 24 * 3600):
        assert rows(IN.with_change_vs_table(stored, new, lookback_seconds=lookback)) == full


def test_lookback_finds_predecessor_far_back(spark):
    H = 3600
    stored = spark.createDataFrame(
        [(s, t, a, 20.0, 1.0, 2.0, 3.0, 4.0, 5.0, 0, 1, 1, 0, 0,
          datetime.datetime.fromtimestamp(t, datetime.timezone.utc).replace(tzinfo=None))
         for s, t, a in [("A", 1 * H, 11), ("A", 2 * H, 12), ("B", 500 * H, 50), ("B", 900 * H, 90)]],
        AQI_FEATURES)
    new = IN.feature_rows(spark.createDataFrame(
        [("A", 1000 * H, 5.0), ("A", 1001 * H, 6.0), ("B", 999 * H, 7.0), ("C", 999 * H, 8.0)],
        "series_id string, dt long, pm2_5 double").select(
            "series_id", "dt", "pm2_5", *[F.lit(1.0).alias(p) for p in POLLUTANTS[1:]]))
    full = rows(IN.with_change_vs_table(stored, new))
    assert rows(IN.with_change_vs_table(stored, new, lookback_seconds=H)) == full
    got = {(r.series_id, r.timestamp): r.aqi_change_rate for r in IN.with_change_vs_table(stored, new, lookback_seconds=H).collect()}
    aqi = {(r.series_id, r.timestamp): r.aqi for r in new.collect()}
    assert got[("A", 1000 * H)] == aqi[("A", 1000 * H)] - 12
    assert got[("B", 999 * H)] == aqi[("B", 999 * H)] - 90
    assert got[("C", 999 * H)] == 0


def test_previous_existing_looks_past_days_that_came_later(spark):
    """Only one key, years back, existed by the batch; all nearer ones were landed afterwards."""
    day = 24 * 3600
    data = [("A", 5, 0), ("A", 7, 9)] + [("A", 3000 * day + h * 3600, 9) for h in range(200)]
    keys = spark.createDataFrame(data, "series_id string, timestamp long, first_batch long")
    asked = [("A", 3000 * day + 199 * 3600, 8), ("A", 3000 * day + 199 * 3600, 9), ("A", 5, 9), ("B", 7, 9), ("A", 3000 * day, 9)]
    found = IN.previous_existing(keys, spark.createDataFrame(asked, "series_id string, timestamp long, batch long"))
    assert {(r.series_id, r.timestamp, r.batch): r.prev_ts for r in found.collect()} == dict(zip(
        asked, [5, 3000 * day + 198 * 3600, None, None, 7]))


def test_scheduled_runs_continue_a_lasting_table(spark, sf0001):
    path = work_path(spark, "test_lasting")
    once = rows(jobs.hourly_ingest_run(spark, sf0001, path))
    assert rows(jobs.hourly_ingest_run(spark, sf0001, path)) == once
    runs = spark.read.parquet(path)
    polled = P.current_readings(read_table(spark, sf0001, "pollution_current")).select(utc_date("dt")).distinct().collect()
    # The first run holds the stored rows; each later one appends only what was polled.
    assert {r[0] for r in runs.where("run = 3").select("event_date").distinct().collect()} == {r[0] for r in polled}
    assert runs.where("run = 1").count() == read_table(spark, sf0001, "aqi_features").count()


def test_refresh_equals_both_runs_in_turn_and_repeats_without_change(spark, sf0001):
    path = work_path(spark, "test_refresh")
    refreshed = rows(jobs.feature_store_refresh(spark, sf0001, path))
    assert rows(jobs.hourly_ingest_run(spark, sf0001, path)) == refreshed
    # The same by joins over whole tables: history first, then polls measured against what it left.
    filled = spark.createDataFrame(jobs.backfill_history(spark, sf0001).collect(), AQI_FEATURES)
    polls = IN.feature_rows(IN.latest_per_reading_key(P.current_readings(read_table(spark, sf0001, "pollution_current"))))
    assert rows(IN.merge_batch(filled, polls)) == refreshed


def test_table_as_of_a_batch_comes_from_the_kept_log(spark, sf0001, monkeypatch):
    root = work_path(spark, "test_replay_log")
    final = rows(jobs.hourly_run_replay(spark, sf0001, root))
    monkeypatch.setattr(IN, "replay_batches", None)
    assert rows(jobs.replay_table_as_of(spark, sf0001, 10**9, root)) == final
    assert rows(jobs.replay_table_as_of(spark, sf0001, 0, root)) == rows(read_table(spark, sf0001, "aqi_features").select(*FEATURE_TABLE_COLUMNS))
