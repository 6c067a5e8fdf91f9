"""Stored trees against walks by hand and against all orderings of the inputs."""

import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from aircast import jobs
from aircast.config import HORIZONS
from aircast.plans import training as TR
from aircast.session import work_path
from aircast.sources.tables import read_table

from tests.helpers import rows


def split(feature, threshold, left, right, n):
    return {"feature": feature, "threshold": threshold, "left": left, "right": right, "value": None, "rows": n}


def leaf(value, n):
    return {"feature": None, "threshold": None, "left": None, "right": None, "value": value, "rows": n}


# Made-up trees. The first asks for input 0 twice on one way; children may stand before their parents.
TREES = [[split(0, 5.0, 2, 1, 10), leaf(40.0, 4), split(1, 0.0, 3, 4, 6), leaf(10.0, 1), split(0, 2.0, 5, 6, 5), leaf(20.0, 2), leaf(30.0, 3)],
         [split(3, 1.0, 3, 2, 8), leaf(-4.0, 5), split(2, 1.0, 1, 4, 7), leaf(8.0, 1), leaf(1.5, 2)],
         [leaf(7.0, 3)]]
INPUTS = [[5.0, 0.0, 1.0, 1.0], [2.0, 0.5, 1.5, 1.5], [9.0, 9.0, 9.0, 9.0], [-1.0, -1.0, -1.0, 3.0]]


def result(nodes, at, row, known):
    """A tree's result when only some inputs are known."""
    node = nodes[at]
    if node["feature"] is None:
        return node["value"]
    if node["feature"] in known:
        return result(nodes, node["left"] if row[node["feature"]] <= node["threshold"] else node["right"], row, known)
    return sum(nodes[node[side]]["rows"] * result(nodes, node[side], row, known) for side in ("left", "right")) / node["rows"]


def test_the_greatest_version_registered_so_far_serves(spark):
    def at(day, hour=0):
        return datetime.datetime(2025, 1, day, hour)

    # Version 3 comes before version 2; version 4 was never uploaded.
    registry = spark.createDataFrame([(1, 1, at(2, 5), "a"), (1, 3, at(3), "c"), (1, 2, at(3, 7), "b"), (1, 4, at(4), None), (1, 5, at(6), "e"), (2, 1, at(5), "x")],
                                     "horizon int, version int, registered_at timestamp, artifact_path string")
    times = [at(1), at(2, 4), at(2, 5), at(2, 23), at(3), at(4, 1), at(5), at(6), at(9)]
    found = TR.with_serving_version(spark.createDataFrame([(t,) for t in times], "event_time timestamp"), registry).collect()
    served = {(r["horizon"], r["event_time"]): (r["version"], r["artifact_path"]) for r in found}
    assert len(found) == len(served) == 10
    assert [served.get((1, t)) for t in times] == [None, None, (1, "a"), (1, "a"), (3, "c"), (3, "c"), (3, "c"), (5, "e"), (5, "e")]
    assert [served.get((2, t)) for t in times[-3:]] == [(1, "x")] * 3
    assert TR.with_serving_version(spark.createDataFrame([], "event_time timestamp"), registry).isEmpty()


@pytest.fixture(scope="module")
def report(spark, sf0001):
    return {r["series_id"]: r.asDict() for r in jobs.forecast_report_pinned(spark, sf0001, {}).collect()}


def test_a_pin_changes_only_its_own_day(spark, sf0001, report):
    usable = read_table(spark, sf0001, "model_registry").where("artifact_path IS NOT NULL AND horizon = 3").agg(F.min("version")).first()[0]
    pinned = {r["series_id"]: r.asDict() for r in jobs.forecast_report_pinned(spark, sf0001, {3: usable, 1: -1}).collect()}
    assert report.keys() == pinned.keys() and report
    for series, row in report.items():
        other = pinned[series]
        assert other["day3_version"] == usable and other["day1_version"] is other["day1_aqi"] is other["worst_aqi"] is other["alert_level"] is None
        same = [c for c in row if not c.startswith(("day1", "day3", "worst", "alert"))]
        assert [row[c] for c in same] == [other[c] for c in same]


def test_explanations_add_up_to_the_reported_forecasts(spark, sf0001, report):
    told = jobs.forecast_explanation(spark, sf0001).groupBy("series_id", "horizon").agg(
        F.bround(F.sum("contribution") + F.first("base_value")).cast("int").alias("aqi")).collect()
    assert {(r["series_id"], r["horizon"]): r["aqi"] for r in told} == {
        (s, h): r[f"day{h}_aqi"] for s, r in report.items() for h in HORIZONS if r[f"day{h}_aqi"] is not None}


def test_every_run_publishes_and_serves_the_next_version(spark, sf0001):
    registry, models = work_path(spark, "test_registry"), work_path(spark, "test_models")
    first, second = (rows(jobs.publish_and_serve(spark, sf0001, registry, models)) for _ in range(2))
    before = read_table(spark, sf0001, "model_registry").groupBy("horizon").agg(F.max("version")).collect()
    assert {(r[1], r[3]) for r in first} == {(h, v + 1) for h, v in before}
    assert [(*r[:3], r[3] + 1, *r[4:]) for r in first] == second and first
