"""Jobs give the same instants and calendar values whatever the session time zone."""

import pytest
from pyspark.sql import functions as F

from aircast import jobs

from tests.helpers import rows


def _as_epoch(df):
    ts = [f.name for f in df.schema.fields if f.dataType.typeName() == "timestamp"]
    return df.select(*[F.unix_micros(c).alias(c) if c in ts else F.col(c) for c in df.columns])


@pytest.mark.parametrize("name", ["calendar_parts", "daily_aqi_summary", "monthly_category_hours", "time_bounds",
                                  "backfill_ranges", "parse_weather_hours", "recompute_calendar_fields"])
def test_session_zone_does_not_change_results(spark, sf0001, name):
    utc = rows(_as_epoch(getattr(jobs, name)(spark, sf0001)))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        local = rows(_as_epoch(getattr(jobs, name)(spark, sf0001)))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert local == utc
