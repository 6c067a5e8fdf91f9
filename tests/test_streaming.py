from pyspark.sql import functions as F

from aircast import jobs
from aircast.schemas import AQI_FEATURES, FEATURE_TABLE_COLUMNS, POLLUTION_CURRENT
from aircast.session import work_path
from aircast.sources.tables import read_table

from tests.helpers import rows


def _land_in_parts(spark, df, parts, order="arrival_seq"):
    """Write ``df`` into a landing folder as ``parts`` files in ``order``, one per write."""
    landing = work_path(spark, "test_landing")
    bounds = df.approxQuantile(order, [i / parts for i in range(1, parts)], 0.0)
    lo = None
    pieces = []
    for b in bounds + [None]:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col(order) > lo)
        if b is not None:
            cond = cond & (F.col(order) <= b)
        pieces.append(df.where(cond))
        lo = b
    return landing, pieces


def test_stream_in_batches_matches_batch_run_and_restart(spark, sf0001):
    current = read_table(spark, sf0001, "pollution_current")
    stored = read_table(spark, sf0001, "aqi_features")
    landing, pieces = _land_in_parts(spark, current, 3)
    for p in pieces[:2]:
        p.coalesce(1).write.mode("append").parquet(landing)
    table, root = jobs.run_feature_stream(spark, landing, stored, max_files_per_trigger=1)
    pieces[2].coalesce(1).write.mode("append").parquet(landing)
    resumed = jobs.resume_feature_stream(spark, landing, root, max_files_per_trigger=1).read()

    landing2 = work_path(spark, "test_landing_all")
    for p in pieces:
        p.coalesce(1).write.mode("append").parquet(landing2)
    straight, _ = jobs.run_feature_stream(spark, landing2, stored, max_files_per_trigger=1)
    assert rows(resumed) == rows(straight.read())

    batch = jobs.hourly_ingest_run(spark, sf0001)
    cols = [c for c in FEATURE_TABLE_COLUMNS if c != "aqi_change_rate"]
    assert rows(resumed.select(*cols)) == rows(batch.select(*cols))


def test_streams_go_on_in_their_folder(spark, sf0001):
    for job in (jobs.weather_ingest_stream, jobs.streaming_latest_status):
        root = work_path(spark, "test_lasting_stream")
        once = rows(job(spark, sf0001, root))
        assert once and rows(job(spark, sf0001, root)) == once
        # The second call found nothing new to read.
        assert len(spark.read.text(f"{root}/checkpoint/offsets").select("_metadata.file_name").distinct().collect()) == 1


def test_old_poll_landing_again_keeps_the_newer_reading(spark):
    """Made-up polls: a copy of the first lands after the second, which corrected it."""
    def poll(seq, pm):
        return ("S", seq, None, '{"list": [{"dt": 1750000000, "components": {"pm2_5": %s}}]}' % pm)

    landing = work_path(spark, "test_relanded")
    for polls in ([poll(1, 10.0)], [poll(2, 90.0)], [poll(1, 10.0)]):
        frame = spark.createDataFrame(polls, "series_id string, arrival_seq long, fetched_at timestamp, payload string")
        frame.select(*POLLUTION_CURRENT.names).coalesce(1).write.mode("append").parquet(landing)
    table, _ = jobs.run_feature_stream(spark, landing, spark.createDataFrame([], AQI_FEATURES), max_files_per_trigger=1)
    assert [r.pm2_5 for r in table.read().collect()] == [90.0]
