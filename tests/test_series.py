"""Row windows, fills and running maxima on small built series.

The chunked operators must equal plain whole-series windows; the tests force
tiny chunks and blocks so halos and carries across boundaries are exercised.
"""

import math

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from aircast.operators import features as FE
from aircast.operators.series import carry_last, fill_nulls, prior_max, row_window


def series(spark, n=200, sid="S1", step=3600):
    return spark.createDataFrame([(sid, i * step, i) for i in range(n)], "series_id string, timestamp long, aqi int")


def test_lags_rolling_targets_on_ramp(spark):
    base = series(spark)
    lags = {r.timestamp // 3600: r for r in FE.aqi_lags(base, chunk_rows=75).collect()}
    roll = {r.timestamp // 3600: r for r in FE.rolling_aqi_stats(base, chunk_rows=50).collect()}
    tgt = {r.timestamp // 3600: r for r in FE.future_aqi_targets(base, chunk_rows=80).collect()}
    for i in range(200):
        assert lags[i].aqi_lag_24h == (i - 24 if i >= 24 else None)
        assert lags[i].aqi_lag_72h == (i - 72 if i >= 72 else None)
        if i >= 23:
            assert roll[i].mean_24_strict == pytest.approx(i - 11.5)
            assert roll[i].std_24_strict == pytest.approx(math.sqrt(50))
        else:
            assert roll[i].mean_24_strict is None
        assert roll[0].std_24_partial == 0.0 and roll[0].mean_24_partial == 0.0
        d1 = tgt[i].future_aqi_day1
        assert d1 == (pytest.approx(i + 12.5) if 23 <= i <= 175 else None)
        d3 = tgt[i].future_aqi_day3
        assert d3 == (pytest.approx(i + 60.5) if 23 <= i <= 127 else None)


def test_chunked_window_equals_plain_window(spark):
    rows = [(f"S{s}", t * 3600 + (s * 7) % 3600, (t * 31 + s * 17) % 97) for s in range(3) for t in range(0, 700, 1 + s)]
    df = spark.createDataFrame(rows, "series_id string, timestamp long, aqi int")

    def exprs(w):
        return {"lag1": F.lag("aqi", 1).over(w), "lag30": F.lag("aqi", 30).over(w),
                "lead20": F.lead("aqi", 20).over(w), "m": F.avg("aqi").over(w.rowsBetween(-9, 5))}
    plain = row_window(df, "series_id", "timestamp", exprs, behind=30, ahead=20, chunk_rows=None)
    chunked = row_window(df, "series_id", "timestamp", exprs, behind=30, ahead=20, chunk_rows=37, block=5 * 3600)
    key = ["series_id", "timestamp"]
    a = sorted(plain.select(*key, "_pos", "lag1", "lag30", "lead20", "m").collect())
    b = sorted(chunked.select(*key, "_pos", "lag1", "lag30", "lead20", "m").collect())
    assert a == b


def test_fill_nulls_example_and_blocks(spark):
    vals = [None, 1.0, None, 3.0, None]
    df = spark.createDataFrame([("S", i * 10, v) for i, v in enumerate(vals)], "series_id string, t long, v double")
    for block in (10, 1000):
        out = [r.v for r in fill_nulls(df, "series_id", "t", ["v"], block=block).orderBy("t").collect()]
        assert out == [1.0, 1.0, 3.0, 3.0, 3.0]
    empty = spark.createDataFrame([("S", 1, None), ("S", 2, None)], "series_id string, t long, v double")
    assert [r.v for r in fill_nulls(empty, "series_id", "t", ["v"]).collect()] == [None, None]


def test_prior_max_and_carry_last_match_brute_force(spark):
    data = [("S", i, (i * 37) % 23, (i * 11) % 5 if i % 3 else None) for i in range(60)]
    df = spark.createDataFrame(data, "series_id string, o long, v long, x long")
    pm = {r.o: r.p for r in prior_max(df, "series_id", "o", "v", "p", block=7).collect()}
    cl = {r.o: r.c for r in carry_last(df, "series_id", "o", {"c": "x"}, block=7).collect()}
    for i in range(60):
        earlier = [d for d in data if d[1] < i]
        assert pm[i] == (max(d[2] for d in earlier) if earlier else None)
        known = [d[3] for d in earlier if d[3] is not None]
        assert cl[i] == (known[-1] if known else None)


def test_split_sizes(spark):
    rows = [("S", i * 3600) for i in range(56)]
    df = spark.createDataFrame(rows, "series_id string, timestamp long")
    out = FE.chronological_split(df).groupBy("split").count().collect()
    assert {r.split: r["count"] for r in out} == {"train": 47, "test": 9}
    train_max = FE.chronological_split(df).where("split = 'train'").agg(F.max("timestamp")).first()[0]
    assert train_max == 46 * 3600


def test_series_do_not_affect_each_other(spark):
    a = series(spark, 120, "A")
    b = series(spark, 90, "B").withColumn("aqi", F.col("aqi") * 3)
    both = FE.aqi_lags(a.unionByName(b)).where("series_id = 'A'").orderBy("timestamp").collect()
    alone = FE.aqi_lags(a).orderBy("timestamp").collect()
    assert both == alone


def test_window_plan_has_no_single_partition_or_cartesian(spark):
    df = series(spark, 50)
    plan = FE.aqi_lags(df)._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan and "CartesianProduct" not in plan
    assert "BatchEvalPython" not in plan
    w = Window.partitionBy("series_id").orderBy("timestamp")
    assert w is not None


def test_unhealthy_streaks_islands(spark):
    from aircast.operators.readings import unhealthy_streaks
    H = 3600
    # pm2_5 of 100 is AQI 174 (unhealthy), 10 is AQI 41; one reading is off the hour
    pms = {0: 100.0, 1: 100.0, 2: 10.0, 3: 100.0, 4: 100.0, 5: 100.0, 7: 100.0}
    rows = [("S", h * H, pm) for h, pm in pms.items()] + [("S", 8 * H + 60, 100.0)]
    df = spark.createDataFrame(rows, "series_id string, dt long, pm2_5 double")
    got = sorted((r.streak_start // H, r.streak_end // H, r.hours, r.peak_aqi)
                 for r in unhealthy_streaks(df).collect())
    assert got == [(0, 1, 2, 174), (3, 5, 3, 174), (7, 7, 1, 174)]
