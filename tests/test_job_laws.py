"""Laws of jobs whose output has no exact reference SQL."""

import math

from pyspark.sql import functions as F

from aircast import jobs
from aircast.operators import audit as AU
from aircast.sources.tables import read_table

from tests.helpers import rows


def test_percentiles_within_rank_error(spark, sf001):
    approx = {r.series_id: r for r in jobs.aqi_percentiles_approx(spark, sf001).collect()}
    base = jobs.R.valid_aqi_readings(jobs.deduped_readings(spark, sf001)).select("series_id", "aqi").collect()
    by_series: dict[str, list[int]] = {}
    for r in base:
        by_series.setdefault(r.series_id, []).append(r.aqi)
    for sid, values in by_series.items():
        values.sort()
        n = len(values)
        got = approx[sid]
        assert got.readings == n and got.p50 <= got.p95
        for q, v in ((0.5, got.p50), (0.95, got.p95)):
            exact = values[math.ceil(q * n) - 1]
            rank = lambda x: sum(1 for y in values if y <= x)
            assert v in values
            assert abs(rank(v) - rank(exact)) <= max(1, 0.01 * n)


def test_stage_counts_never_grow(spark, sf0001):
    counts = {}
    for r in jobs.stage_counts(spark, sf0001).collect():
        counts.setdefault(r.series_id, {})[r.stage] = r.rows
    stages = ["loaded", "after_cutoff", "valid", "with_weather", "features"]
    series = read_table(spark, sf0001, "aqi_features").select("series_id").distinct().count()
    assert len(counts) == series
    for c in counts.values():
        assert all(c[a] >= c[b] for a, b in zip(stages, stages[1:]))
        assert c["train"] + c["test"] == c["features"]


def test_split_takes_the_first_85_percent(spark, sf0001):
    split = jobs.chronological_split(spark, sf0001).collect()
    by_series: dict[str, list] = {}
    for r in split:
        by_series.setdefault(r.series_id, []).append((r.timestamp, r.split))
    for items in by_series.values():
        items.sort()
        n_train = math.floor(len(items) * 0.85)
        assert [s for _, s in items] == ["train"] * n_train + ["test"] * (len(items) - n_train)


def test_daily_training_registers_next_versions(spark, sf0001):
    new = {r.horizon: r for r in jobs.daily_training(spark, sf0001).collect()}
    registry = read_table(spark, sf0001, "model_registry")
    latest = {r.model_name: r.v for r in registry.groupBy("model_name").agg(F.max("version").alias("v")).collect()}
    metrics = {r.horizon: r for r in jobs.holdout_metrics(spark, sf0001).collect()}
    for h in (1, 2, 3):
        row = new[h]
        assert row.model_name == f"aqi_model_day{h}"
        assert row.version == latest.get(row.model_name, 0) + 1
        assert row.artifact_path and row.description
        assert row.metrics.rmse == metrics[h].rmse and row.metrics.mae == metrics[h].mae


def test_repaired_table_has_no_stale_rates(spark, sf0001):
    features = read_table(spark, sf0001, "aqi_features")
    repaired = AU.repaired_table(features)
    assert AU.repair_change_rates(repaired).count() == 0
    cols = [c for c in features.columns if c != "aqi_change_rate"]
    assert rows(repaired.select(*cols)) == rows(features.dropDuplicates(["series_id", "timestamp"]).select(*cols))
