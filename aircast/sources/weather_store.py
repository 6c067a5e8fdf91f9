"""The keyed hourly weather table on Parquet, merged by arrival order.

Every batch is appended as a run of its own. Rows keep the ``arrival_seq`` and ``idx`` they came
from, and for each (series_id, event_time) the row with the greatest of them counts, so batches
may come in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aircast.config import WEATHER_COLUMNS
from aircast.functions.calendar import utc_date
from aircast.operators.readings import latest_per_key
from aircast.schemas import WEATHER_TABLE
from aircast.sources.runs import DATE, append_run, finished_runs, read_runs

KEY = ["series_id", "event_time"]
STORED = T.StructType([*WEATHER_TABLE.fields, T.StructField("arrival_seq", T.LongType()),
                       T.StructField("idx", T.IntegerType())])


class WeatherTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def exists(self) -> bool:
        return bool(finished_runs(self.spark, self.path))

    def read(self) -> DataFrame:
        """One row per (series_id, event_time). Filters on ``event_date`` reach the scan."""
        rows = read_runs(self.spark, self.path, STORED).select(DATE, *STORED.names)
        return latest_per_key(rows, [DATE, *KEY], ["arrival_seq", "idx"]).select(*KEY, *WEATHER_COLUMNS)

    def upsert(self, hours: DataFrame) -> None:
        """Merge parsed weather hours (with arrival_seq and idx) into the table; a missing table starts empty."""
        rows = latest_per_key(hours.select(*STORED.names), KEY, ["arrival_seq", "idx"])
        append_run(rows.withColumn(DATE, utc_date(F.unix_seconds("event_time"))), self.path)
