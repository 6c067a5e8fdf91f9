"""Physical plans stay JVM-side, never window a whole table in one task and never pair all rows."""

import datetime

import pytest

from aircast import jobs
from aircast.sources.ranges import backfill_ranges

BAD = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.mark.parametrize("name", ["dedupe_readings", "latest_status", "hourly_gaps", "late_reading_report",
                                  "training_set", "gap_fill", "live_features", "change_vs_stored",
                                  "weather_join_loss", "aqi_percentiles_approx"])
def test_plan_has_no_python_or_all_pairs(spark, sf0001, name):
    plan = getattr(jobs, name)(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    for bad in BAD:
        assert bad not in plan, (name, bad)
    for line in plan.splitlines():
        if "Window [" in line or "Exchange SinglePartition" in line:
            assert "SinglePartition" not in line, (name, line)


def test_parquet_scans_prune_columns(spark, sf0001):
    plan = jobs.time_bounds(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.splitlines() if "FileScan" in line][0]
    assert "ReadSchema: struct<series_id:string,timestamp:bigint>" in scan
    assert "GreaterThan(timestamp,1700000010)" in scan


def test_backfill_range_counts(spark):
    end = datetime.datetime(2025, 1, 1, 0, 0)
    sites = spark.createDataFrame([("A", end, 180), ("B", end, 1080), ("C", end, 0), ("D", end, -3)],
                                  "series_id string, backfill_end timestamp, backfill_days int")
    counts = {r.series_id: r["count"] for r in backfill_ranges(sites).groupBy("series_id").count().collect()}
    assert counts == {"A": 26, "B": 155}
    a = sorted(backfill_ranges(sites).where("series_id = 'A'").collect(), key=lambda r: r.range_index)
    assert a[0].range_end == a[1].range_start
    assert a[-1].range_end == int(end.replace(tzinfo=datetime.timezone.utc).timestamp())
    assert a[-1].range_end - a[-1].range_start < 604800


@pytest.mark.parametrize("name", ["quarantine_pollution_payloads", "quarantine_weather_payloads", "weather_ingest"])
def test_publishing_jobs_return_their_written_table(spark, sf0001, name):
    from aircast.session import checkpoint_root
    df = getattr(jobs, name)(spark, sf0001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    root = checkpoint_root(spark).replace("file:", "")
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    assert len(scans) == 1 and root in scans[0] and "payload:string" not in scans[0]
