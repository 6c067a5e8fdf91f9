import pytest
from pyspark.sql import functions as F

from aircast.functions import aqi_category, aqi_contiguous, aqi_gapped, calendar_parts

# PM2.5 -> (gapped AQI, contiguous AQI), worked out from the breakpoint tables.
AQI_CASES = [
    (0.0, 0, 0), (0.6, 2, 2), (10.0, 42, 41), (12.0, 50, 50), (12.05, 500, 50), (12.07, 500, 51),
    (12.1, 51, 51), (35.45, 500, 100), (100.0, 174, 174), (500.4, 500, 500), (600.0, 500, 500),
    (-9999.0, 500, 500), (float("nan"), 500, 500), (None, None, None),
]


def test_aqi_tables(spark):
    df = spark.createDataFrame([(c[0],) for c in AQI_CASES], "pm double")
    got = {(r.pm if r.pm == r.pm else "nan"): (r.g, r.c)
           for r in df.select("pm", aqi_gapped("pm").alias("g"), aqi_contiguous("pm").alias("c")).collect()}
    for pm, g, c in AQI_CASES:
        key = pm if pm == pm else "nan"
        assert got[key] == (g, c), pm


def test_categories_change_at_edges(spark):
    vals = [50, 51, 100, 101, 150, 151, 200, 201, 300, 301, None]
    df = spark.createDataFrame([(v,) for v in vals], "a int")
    cats = [r.c for r in df.select(aqi_category("a").alias("c")).collect()]
    assert cats == ["Good", "Moderate", "Moderate", "Unhealthy for Sensitive Groups",
                    "Unhealthy for Sensitive Groups", "Unhealthy", "Unhealthy", "Very Unhealthy",
                    "Very Unhealthy", "Hazardous", None]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Karachi"])
def test_calendar_independent_of_session_zone(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(1700000001,)], "dt long")
        r = df.select(*[c.alias(n) for n, c in calendar_parts("dt", "UTC").items()]).first()
        assert (r.hour, r.day, r.month, r.day_of_week) == (22, 14, 11, 1)
        k = df.select(*[c.alias(n) for n, c in calendar_parts("dt", "Asia/Karachi").items()]).first()
        assert (k.hour, k.day, k.month, k.day_of_week) == (3, 15, 11, 2)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_no_python_udf_in_aqi_plan(spark):
    df = spark.range(10).select(aqi_contiguous(F.col("id").cast("double")).alias("a"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
