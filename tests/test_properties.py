"""Order independence and causality of the series features, on generated series."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from aircast.operators import features as FE

from tests.helpers import rows

series_strategy = st.lists(
    st.tuples(st.sampled_from(["A", "B", "HOT"]), st.integers(0, 400), st.integers(0, 500)),
    min_size=1, max_size=120, unique_by=lambda r: (r[0], r[1]))


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=series_strategy)
def test_order_and_partitioning_do_not_matter(spark, data):
    df = spark.createDataFrame([(s, t * 3600, a) for s, t, a in data], "series_id string, timestamp long, aqi int")
    shuffled = df.repartition(5, F.rand(seed=7)).orderBy(F.rand(seed=3))
    for fn in (FE.change_rate, FE.aqi_lags, FE.rolling_aqi_stats, FE.future_aqi_targets):
        assert rows(fn(df, chunk_rows=80)) == rows(fn(shuffled, chunk_rows=80))
        assert rows(fn(df, chunk_rows=80)) == rows(fn(df, chunk_rows=None))


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=series_strategy, bump=st.integers(1, 300))
def test_changing_the_last_row_changes_no_earlier_feature(spark, data, bump):
    df = spark.createDataFrame([(s, t * 3600, a) for s, t, a in data], "series_id string, timestamp long, aqi int")
    last = df.agg(F.max("timestamp")).first()[0]
    changed = df.withColumn("aqi", F.when(F.col("timestamp") == last, F.col("aqi") + bump).otherwise(F.col("aqi")))
    for fn in (FE.change_rate, FE.aqi_lags, FE.rolling_aqi_stats):
        before = fn(df).where(F.col("timestamp") < last)
        after = fn(changed).where(F.col("timestamp") < last)
        assert rows(before) == rows(after)
