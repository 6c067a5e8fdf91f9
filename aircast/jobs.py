"""Runnable jobs: each takes a SparkSession and a data folder and returns a DataFrame.

The data folder holds the landed feeds and stored tables as Parquet
(``<name>.parquet``). Jobs that publish tables write them under the session's
shared checkpoint folder and return a scan of what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aircast.config import HORIZONS, RECENT_WINDOW_SECONDS, TRAINING_CUTOFF, WEATHER_COLUMNS
from aircast.operators import audit as AU
from aircast.operators import coverage as CV
from aircast.operators import features as FE
from aircast.operators import readings as R
from aircast.operators import weather as W
from aircast.functions.aqi import aqi_gapped as aqi_gapped_fn
from aircast.functions.calendar import utc_date
from aircast.plans import ingest as IN
from aircast.plans import serving as SV
from aircast.plans import stored_trees as SM
from aircast.plans import training as TR
from aircast.schemas import FEATURE_TABLE_COLUMNS, POLLUTION_CURRENT, WEATHER_TABLE
from aircast.sources.feature_store import FeatureTable
from aircast.sources.runs import finished_runs, next_run
from aircast.sources.weather_store import WeatherTable
from aircast.streaming import ingest as ST
from aircast.sources import payloads as P
from aircast.sources.ranges import backfill_ranges as _backfill_ranges
from aircast.sources.tables import normalise_key, read_table, table_path
from aircast.session import checkpoint_root, materialize, path_exists, path_signature, work_path


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pollution_history")


def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pollution_current")


def deduped_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """History and current readings reduced to one per (series_id, dt)."""
    readings = R.all_readings(P.history_readings(_history(spark, data_dir)),
                              P.current_readings(_current(spark, data_dir)))
    return R.dedupe_readings(readings)


def _write_and_scan(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    path = work_path(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- landed feeds

def backfill_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-day history request ranges of each site's backfill window."""
    return _backfill_ranges(read_table(spark, data_dir, "monitor_sites"))


def parse_history_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per pollution record of the landed history payloads."""
    return P.parse_history_readings(_history(spark, data_dir))


def parse_current_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record 0 of every landed current-conditions payload."""
    return P.parse_current_readings(_current(spark, data_dir))


def parse_weather_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly rows zipped from the landed weather payload arrays."""
    return P.parse_weather_hours(read_table(spark, data_dir, "weather_history"))


def quarantine_pollution_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pollution payloads that give no reading, written to a quarantine table."""
    bad = P.pollution_quarantine(_history(spark, data_dir), _current(spark, data_dir))
    return _write_and_scan(spark, bad, "quarantine_pollution")


def quarantine_weather_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather payloads that are unusable or ragged, written to a quarantine table."""
    bad = P.weather_quarantine(read_table(spark, data_dir, "weather_history"))
    return _write_and_scan(spark, bad, "quarantine_weather")


# ---------------------------------------------------------------- readings

def dedupe_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One reading per (series_id, dt), last arrival winning, with its copy count."""
    return deduped_readings(spark, data_dir)


def latest_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.latest_reading(deduped_readings(spark, data_dir))


def aqi_contiguous(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.aqi_contiguous_table(deduped_readings(spark, data_dir))


def aqi_gapped(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.aqi_gapped_table(deduped_readings(spark, data_dir))


def aqi_band_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.aqi_band_disagreement(deduped_readings(spark, data_dir))


def aqi_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.aqi_categories(deduped_readings(spark, data_dir))


def calendar_parts(spark: SparkSession, data_dir: str, tz: str = "UTC") -> DataFrame:
    return R.calendar_table(deduped_readings(spark, data_dir), tz)


def cyclical_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.cyclical_table(deduped_readings(spark, data_dir))


def reading_validity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.reading_validity_counts(deduped_readings(spark, data_dir))


def off_hour_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.off_hour_readings(deduped_readings(spark, data_dir))


def _deduped_for_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated readings written once, for jobs whose windows read them in several branches."""
    return materialize(spark, deduped_readings(spark, data_dir), "deduped_readings")


def hourly_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.hourly_gaps(_deduped_for_windows(spark, data_dir))


def duplicate_reading_report(spark: SparkSession, data_dir: str) -> DataFrame:
    readings = R.all_readings(P.history_readings(_history(spark, data_dir)),
                              P.current_readings(_current(spark, data_dir)))
    return R.duplicate_reading_report(readings)


def late_reading_report(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = materialize(spark, P.parse_current_readings(_current(spark, data_dir)), "current_readings")
    return R.late_reading_report(parsed)


def latest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series: latest valid AQI, its category, change and 24-reading mean."""
    return R.latest_status(_deduped_for_windows(spark, data_dir))


def unhealthy_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site, runs of consecutive on-the-hour readings above AQI 150 (prolonged exposure)."""
    return R.unhealthy_streaks(_deduped_for_windows(spark, data_dir))


def series_aqi_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.series_aqi_profile(deduped_readings(spark, data_dir))


def daily_aqi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.daily_aqi_summary(deduped_readings(spark, data_dir))


def monthly_category_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.monthly_category_hours(deduped_readings(spark, data_dir))


def aqi_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.aqi_percentiles_approx(deduped_readings(spark, data_dir))


# ---------------------------------------------------------------- weather

def _weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyed hourly weather table built from the landed weather payloads.

    Materialised once per job: windowed consumers read it in several
    branches, and a written table keeps the payloads from being re-parsed.
    """
    return materialize(spark, W.weather_table(P.weather_hours(read_table(spark, data_dir, "weather_history"))),
                       "weather_table")


def weather_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the keyed hourly weather table, last arrival winning per hour."""
    weather_history = read_table(spark, data_dir, "weather_history")
    _write_and_scan(spark, P.weather_quarantine(weather_history), "quarantine_weather")
    table = W.weather_table(P.weather_hours(weather_history))
    path = work_path(spark, "weather")
    table.write.mode("overwrite").parquet(path)
    return spark.read.schema(WEATHER_TABLE).parquet(path)


def gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather table with NULL values filled from the next, then previous, known value."""
    return W.gap_fill(_weather(spark, data_dir))


# ---------------------------------------------------------------- stored features

def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "aqi_features")


def _base(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.clean_base(_features(spark, data_dir))


def time_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.time_bounds(_features(spark, data_dir))


def change_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.change_rate(_base(spark, data_dir)).select("series_id", "timestamp", "aqi", "aqi_change_rate")


def aqi_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.aqi_lags(_base(spark, data_dir))


def rolling_aqi_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.rolling_aqi_stats(_base(spark, data_dir))


def future_aqi_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.future_aqi_targets(_base(spark, data_dir))


def join_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    joined = FE.joined_weather(_base(spark, data_dir), _weather(spark, data_dir))
    return joined.select("series_id", "timestamp", "event_time", "aqi", *WEATHER_COLUMNS)


def weather_join_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    weather = _weather(spark, data_dir)
    return W.weather_join_loss(FE.joined_weather(_base(spark, data_dir), weather), weather)


def weather_rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.weather_rolling_features(_base(spark, data_dir), _weather(spark, data_dir))


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled training rows built from the stored features and the weather table."""
    return FE.training_set(_features(spark, data_dir), _weather(spark, data_dir))


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    split = FE.chronological_split(training_set(spark, data_dir))
    return split.select("series_id", "timestamp", "split")


def repair_change_rates(spark: SparkSession, data_dir: str, rewrite: bool = False) -> DataFrame:
    """Stored rows whose change rate no longer matches their stored neighbours.

    With ``rewrite`` the feature table is also written again, under the shared
    folder, with every change rate recomputed and all other columns unchanged.
    """
    features = _features(spark, data_dir)
    if rewrite:
        _new_table(spark, AU.repaired_table(features), "features_repaired")
    return AU.repair_change_rates(features)


def restate_store_aqi(spark: SparkSession, data_dir: str) -> DataFrame:
    return AU.restate_store_aqi(_features(spark, data_dir))


def recompute_calendar_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return AU.recompute_calendar_fields(_features(spark, data_dir))


# ---------------------------------------------------------------- ingest

def _parsed_once(spark: SparkSession, landed: DataFrame, feed: str) -> DataFrame:
    """Landed pollution rows with their payload parsed, written once; unusable ones also go to the quarantine table."""
    status = P.pollution_status(landed)
    kept = F.when(F.col("reason").isNotNull(), F.col("payload")).alias("payload")
    status = materialize(spark, status.select("series_id", "arrival_seq", "fetched_at", "parsed", "reason", kept), f"parsed_{feed}")
    _write_and_scan(spark, P.rejected(status, feed), "quarantine_pollution")
    return status


def _stored_table(spark: SparkSession, data_dir: str, path: str | None, name: str) -> FeatureTable:
    """The lasting feature table at ``path``, or a new one; a missing table starts as the stored features."""
    table = FeatureTable(spark, path or work_path(spark, name))
    if not table.exists():
        table.create(_features(spark, data_dir))
    return table


def _new_table(spark: SparkSession, rows: DataFrame, name: str) -> DataFrame:
    table = FeatureTable(spark, work_path(spark, name))
    table.create(rows)
    return table.read()


def backfill_history(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Landed history payloads become feature rows upserted into the stored table.

    Readings are deduplicated by key before the change rate, which is
    measured between consecutive new rows as the backfill writer does. Name
    the lasting table with ``table_path``: only new rows are written to it.
    """
    history = P.explode_pollution(_parsed_once(spark, _history(spark, data_dir), "history"))
    readings = R.all_readings(history, P.current_readings(spark.createDataFrame([], POLLUTION_CURRENT)))
    new = materialize(spark, IN.feature_rows(R.dedupe_readings(readings)), "backfill_rows")
    new = FE.change_rate(new.drop("aqi_change_rate"))
    new = materialize(spark, new.select(*FEATURE_TABLE_COLUMNS), "backfill_batch")
    table = _stored_table(spark, data_dir, table_path, "features_backfill")
    table.upsert(new)
    return table.read()


def hourly_ingest_run(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """One ingest run over all landed current polls, merged into the stored table.

    Name the lasting table with ``table_path``: only new rows are written to it.
    """
    current = P.first_records(_parsed_once(spark, _current(spark, data_dir), "current"))
    keep = ("arrival_seq",)
    batch = materialize(spark, IN.feature_rows(IN.latest_per_reading_key(current), keep=keep),
                        "ingest_batch")
    table = _stored_table(spark, data_dir, table_path, "features_hourly")
    table.upsert(batch, merge=lambda stored, new: IN.with_change_vs_table(
        stored, new, lookback_seconds=ST.LOOKBACK_SECONDS, keep=keep))
    return table.read()


def feature_store_refresh(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """The history backfill, then the current polls, into one lasting feature table.

    Each run appends to the table the last one left, so a poll replaces the backfilled reading
    of its hour, and its change is measured against the backfilled rows. A run that
    stops midway changes nothing; call again with the same ``table_path`` to repeat it.
    """
    path = table_path or work_path(spark, "features_lasting")
    backfill_history(spark, data_dir, path)
    return hourly_ingest_run(spark, data_dir, path)


def change_vs_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each new current reading against the latest earlier stored row of its series."""
    new = IN.latest_per_reading_key(P.current_readings(_current(spark, data_dir)))
    new = materialize(spark, new.select("series_id", "dt", aqi_gapped_fn("pm2_5").alias("aqi")), "new_readings")
    return IN.change_vs_stored(_features(spark, data_dir), new)


def _replay_log(spark: SparkSession, data_dir: str, log_root: str | None = None) -> DataFrame:
    """The change log of the replayed hourly runs, split by landing day.

    It is written once per state of the landed polls and the stored table, in a folder under ``log_root`` named
    after them, and read from there afterwards. Without ``log_root`` it lasts as long as the checkpoint folder.
    """
    inputs = [path_signature(spark, table_path(data_dir, t)) for t in ("pollution_current", "aqi_features")]
    root = f"{(log_root or checkpoint_root(spark) + '/aircast/replay_log').rstrip('/')}/{TR.fingerprint(inputs)}"
    written = finished_runs(spark, root)
    if not written:
        current = P.current_readings(_current(spark, data_dir))
        log, _ = IN.replay_batches(_features(spark, data_dir), current, IN.landing_hour("arrival_seq"))
        written = [next_run(spark, root)]
        (log.withColumn("landing_day", F.floor(F.col("batch") / 24).cast("long"))
         .repartitionByRange("landing_day", "series_id", "timestamp")
         .write.partitionBy("landing_day").parquet(written[0]))
    return spark.read.parquet(written[0])


def hourly_run_replay(spark: SparkSession, data_dir: str, log_root: str | None = None) -> DataFrame:
    """Replay the hourly run once per landing hour, each merging into the previous table.

    Every batch's writes land in a change log, so the table after any batch is
    the log up to it (``replay_table_as_of``). Replaying later batches on that
    table gives the same final table.
    """
    stored = _features(spark, data_dir).dropDuplicates(IN.STORE_KEY)
    return _new_table(spark, IN.final_table(stored, _replay_log(spark, data_dir, log_root)), "features_replay")


def replay_table_as_of(spark: SparkSession, data_dir: str, batch: int | None = None, log_root: str | None = None) -> DataFrame:
    """The feature table right after one replayed landing hour, to audit it or resume from there.

    ``batch`` counts hours since 1970; the default is the middle one of the hours in which polls landed.
    The answer comes from the log of an earlier replay of the same inputs if there is one.
    """
    log = _replay_log(spark, data_dir, log_root)
    if batch is None:
        hours = _current(spark, data_dir).select(IN.landing_hour("arrival_seq").alias("hour")).distinct()
        batch = hours.agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY hour)")).first()[0]
    return IN.table_as_of(_features(spark, data_dir), log, batch)


# ---------------------------------------------------------------- training

# Materialised training splits of this driver process, by (application, inputs).
_SPLITS: dict[tuple[str, str], DataFrame] = {}


def _inputs_key(spark: SparkSession, data_dir: str) -> str:
    return "|".join(path_signature(spark, table_path(data_dir, t)) for t in ("aqi_features", "weather_history"))


def _split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows with their split, materialised once: fits, scoring and counts reuse them."""
    memo = (spark.sparkContext.applicationId, _inputs_key(spark, data_dir))
    if memo not in _SPLITS:
        _SPLITS[memo] = materialize(spark, FE.chronological_split(training_set(spark, data_dir)), "training_split")
    return _SPLITS[memo]


def _models(spark: SparkSession, data_dir: str, models_root: str | None = None) -> list:
    """The three horizon models trained on this folder's stored features and weather."""
    return TR.train_horizon_models(spark, lambda: _split(spark, data_dir).where(F.col("split") == "train"),
                                   _inputs_key(spark, data_dir), models_root=models_root)


def train_horizon_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one forest per forecast day on all series' training rows and save it."""
    return TR.model_summary(spark, _models(spark, data_dir))


def score_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    models = _models(spark, data_dir)
    test = _split(spark, data_dir).where(F.col("split") == "test")
    return TR.score_holdout(models, test)


def holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.holdout_metrics(spark, score_holdout(spark, data_dir))


def holdout_metrics_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout error per site and horizon, to find sites the shared models serve poorly."""
    return TR.holdout_metrics_by_site(score_holdout(spark, data_dir))


def daily_training(spark: SparkSession, data_dir: str, registry_path: str | None = None,
                   models_root: str | None = None) -> DataFrame:
    """The daily job: build and split the training set, fit, evaluate and register three models.

    Stage row counts are recorded in a table of their own. The three new rows
    are appended to the registry at ``registry_path`` and returned. A missing
    registry starts as the data folder's; without a path a new one is made.
    Serving from a later application needs a lasting ``models_root`` too.
    """
    _write_and_scan(spark, stage_counts(spark, data_dir), "training_stage_counts")
    models = _models(spark, data_dir, models_root)
    test = _split(spark, data_dir).where(F.col("split") == "test")
    metrics = TR.holdout_metrics(spark, TR.score_holdout(models, test))
    path = registry_path or work_path(spark, "model_registry")
    if not path_exists(spark, path):
        read_table(spark, data_dir, "model_registry").coalesce(1).write.parquet(path)
    new = materialize(spark, TR.registry_entries(spark, models, metrics, TR.registered(spark, path)), "registry_entries")
    TR.register(new, path)
    return new


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per series left after each stage of building the training data."""
    feats = _features(spark, data_dir)
    after = F.col("timestamp") > TRAINING_CUTOFF
    first = feats.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("loaded"),
        F.count_if(after).cast("long").alias("after_cutoff"))
    base = FE.clean_base(feats)
    valid = base.groupBy("series_id").agg(F.count(F.lit(1)).alias("valid"))
    weathered = (FE.joined_weather(base, _weather(spark, data_dir)).where(W.weather_complete())
                 .groupBy("series_id").agg(F.count(F.lit(1)).alias("with_weather")))
    split = _split(spark, data_dir).groupBy("series_id").agg(
        F.count(F.lit(1)).alias("features"),
        F.count_if(F.col("split") == "train").cast("long").alias("train"),
        F.count_if(F.col("split") == "test").cast("long").alias("test"))
    wide = first.join(valid, "series_id", "left").join(weathered, "series_id", "left").join(split, "series_id", "left")
    stages = ["loaded", "after_cutoff", "valid", "with_weather", "features", "train", "test"]
    wide = wide.select("series_id", *[F.coalesce(F.col(s), F.lit(0)).cast("long").alias(s) for s in stages])
    return wide.unpivot("series_id", stages, "stage", "rows")


def select_models(spark: SparkSession, data_dir: str, pins: dict[int, int] | None = None) -> DataFrame:
    """Model version each horizon serves: the pinned one, else the latest usable."""
    return TR.select_models(read_table(spark, data_dir, "model_registry"), pins)


# ---------------------------------------------------------------- serving

def _parsed_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current readings parsed once for a serving job and materialised, so the
    as-of bound, the recent window and the current conditions share one parse."""
    return materialize(spark, P.current_readings(_current(spark, data_dir)), "current_readings")


def _window_inputs(spark: SparkSession, data_dir: str, as_of: int | None) -> tuple[DataFrame, DataFrame]:
    """Parsed current readings, and the recent window; only payloads requested for its days are parsed."""
    current = _parsed_current(spark, data_dir)
    as_of = (SV.default_as_of(current) or 0) if as_of is None else as_of
    first, last = (utc_date(F.lit(t)) for t in (as_of - RECENT_WINDOW_SECONDS, as_of))
    landed = read_table(spark, data_dir, "weather_history").where((F.col("end_date") >= first) & (F.col("start_date") <= last))
    weather = W.weather_table(P.weather_hours(landed))
    return current, SV.recent_window(IN.latest_per_reading_key(current), materialize(spark, weather, "recent_weather"), as_of)


def recent_window(spark: SparkSession, data_dir: str, as_of: int | None = None) -> DataFrame:
    """Readings and weather of the four days up to ``as_of`` (default: the latest reading)."""
    return _window_inputs(spark, data_dir, as_of)[1]


def live_features(spark: SparkSession, data_dir: str, as_of: int | None = None) -> DataFrame:
    return SV.live_features(recent_window(spark, data_dir, as_of))


def current_conditions(spark: SparkSession, data_dir: str, as_of: int | None = None) -> DataFrame:
    return SV.current_conditions(P.current_readings(_current(spark, data_dir)), as_of)


def forecast_latest(spark: SparkSession, data_dir: str, as_of: int | None = None) -> DataFrame:
    return SV.forecast_latest(live_features(spark, data_dir, as_of), _models(spark, data_dir))


def worst_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return SV.worst_day(forecast_latest(spark, data_dir))


def health_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return SV.health_alerts(SV.worst_day(forecast_latest(spark, data_dir)))


def forecast_report(spark: SparkSession, data_dir: str, as_of: int | None = None,
                    registry_path: str | None = None, models_root: str = "",
                    pins: dict[int, int] | None = None) -> DataFrame:
    """The serving job: current AQI, forecasts, worst day and alert per series, written as a table.

    With ``registry_path`` the models are the latest that ``daily_training``
    registered there, or the versions that ``pins`` names by horizon; relative
    artifact paths are taken from ``models_root``. Otherwise the models trained
    on this folder's stored features are used.
    """
    current, recent = _window_inputs(spark, data_dir, as_of)
    bound = SV.default_as_of(current) if as_of is None else as_of
    if registry_path:
        models = TR.load_models(spark, TR.select_models(TR.registered(spark, registry_path), pins), models_root)
    else:
        models = _models(spark, data_dir)
    forecasts = SV.forecast_latest(SV.live_features(recent), models)
    current = SV.current_conditions(current, bound)
    return _write_and_scan(spark, SV.forecast_report(forecasts, current), "forecast_report")


def _anchors_by_site(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Parsed current readings, and each series' latest live row as of its own latest reading.

    Of the landed weather only payloads requested for a site's own recent days are parsed.
    """
    current = _parsed_current(spark, data_dir)
    latest = materialize(spark, SV.latest_times(current), "latest_times")
    asked = latest.select(F.col("series_id").alias("site"), utc_date(F.col("as_of") - RECENT_WINDOW_SECONDS).alias("first"),
                          utc_date("as_of").alias("last"))
    landed = read_table(spark, data_dir, "weather_history")
    landed = landed.join(asked, (normalise_key(landed["series_id"]) == asked["site"]) & (landed["end_date"] >= asked["first"])
                         & (landed["start_date"] <= asked["last"]), "left_semi")
    weather = materialize(spark, W.weather_table(P.weather_hours(landed)), "recent_weather")
    recent = SV.recent_window_by_site(IN.latest_per_reading_key(current), weather, latest)
    return current, materialize(spark, SV.anchor_rows(SV.live_features(recent)), "anchors")


def _anchors_with_models(anchors: DataFrame, models: DataFrame) -> DataFrame:
    """Each anchor row once per horizon, with the version and the artifact that the horizon serves, if any."""
    each = anchors.withColumn("horizon", F.explode(F.array(*map(F.lit, HORIZONS)))).withColumnRenamed("event_time", "anchor_time")
    return each.join(models.select("horizon", "version", "artifact_path"), "horizon", "left")


def forecast_report_pinned(spark: SparkSession, data_dir: str, pins: dict[int, int] | None = None) -> DataFrame:
    """The serving report with each forecast day's model loaded from the registry's stored trees.

    Every site is served as of its own latest reading, also one that fell silent. ``pins`` names
    versions by horizon, others serve their latest. By default the second day is pinned
    to its oldest usable version, which shows the effect of a roll-back. A pin
    changes only its own day, the worst day and the alert.
    """
    if pins is None:
        usable = read_table(spark, data_dir, "model_registry").where("artifact_path IS NOT NULL AND horizon = 2")
        oldest = usable.agg(F.min("version")).first()[0]
        pins = {} if oldest is None else {2: oldest}
    current, anchors = _anchors_by_site(spark, data_dir)
    models = TR.select_models(read_table(spark, data_dir, "model_registry"), pins)
    keep = ["series_id", "anchor_time", "horizon", "version"]
    scored = SM.score_stored(_anchors_with_models(anchors, models), models, read_table(spark, data_dir, "model_trees"), keep)
    forecasts = materialize(spark, scored.withColumn("predicted_aqi", F.bround("predicted", 0).cast("int")), "forecasts")
    report = SV.forecast_report(forecasts, SV.current_conditions(current))
    versions = forecasts.groupBy("series_id").pivot("horizon", list(HORIZONS)).agg(F.first("version"))
    report = report.join(versions, "series_id").select(*(
        F.col(str(name)).alias(f"day{name}_version") if name in HORIZONS else F.col(name) for name in SV.PINNED_COLUMNS))
    return _write_and_scan(spark, report, "forecast_report_pinned")


def forecast_explanation(spark: SparkSession, data_dir: str, pins: dict[int, int] | None = None) -> DataFrame:
    """How much every model input raises or lowers each site's forecasts, in AQI points.

    The contributions and the base value add up to the unrounded forecast.
    """
    models = TR.select_models(read_table(spark, data_dir, "model_registry"), pins)
    rows = _anchors_with_models(_anchors_by_site(spark, data_dir)[1], models)
    told = SM.explain_stored(rows, models, read_table(spark, data_dir, "model_trees"), ["series_id", "horizon", "anchor_time", "version"])
    return told.select("series_id", "horizon", "input", "anchor_time", "version", "input_value", "contribution", "base_value")


def _backtest_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast and outcome of every past hour and horizon, by the version that was serving then."""
    stored = materialize(spark, feature_store_refresh(spark, data_dir), "refreshed")
    registry = read_table(spark, data_dir, "model_registry")
    rows = materialize(spark, FE.training_set(stored, _weather(spark, data_dir)), "backtest_rows")
    served = TR.with_serving_version(rows, registry)
    actual = F.get(F.array(*(f"future_aqi_day{h}" for h in HORIZONS)), F.col("horizon") - 1)
    served = materialize(spark, served.withColumn("actual", actual), "backtest_served")
    return SM.score_stored(served, registry, read_table(spark, data_dir, "model_trees"),
                           ["series_id", "timestamp", "horizon", "version", "actual"])


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every registered version did on the hours that it served, beside its holdout error.

    A large gap to ``holdout_rmse`` shows a version that did not hold up in service.
    """
    found = TR.error_metrics(_backtest_errors(spark, data_dir), "horizon", "version")
    listed = read_table(spark, data_dir, "model_registry").select("horizon", "version", F.col("metrics.rmse").alias("holdout_rmse"))
    return found.join(listed, ["horizon", "version"]).select(
        "horizon", "version", F.col("rows").alias("forecasts"), "rmse", "mae", "r2", "holdout_rmse")


def publish_and_serve(spark: SparkSession, data_dir: str, registry_path: str | None = None,
                      models_root: str | None = None) -> DataFrame:
    """The daily cycle: train and publish three models, then serve every site from what was published.

    Serving runs in a session of its own that knows only the registry and the saved models.
    With a lasting ``registry_path`` every call publishes and serves the next version.
    """
    path = registry_path or work_path(spark, "model_registry")
    daily_training(spark, data_dir, path, models_root)
    serving = spark.newSession()
    chosen = TR.select_models(TR.registered(serving, path))
    models = TR.load_models(serving, chosen, models_root or "")
    forecasts = SV.forecast_latest(_anchors_by_site(serving, data_dir)[1], models)
    served = forecasts.join(chosen.select("horizon", "version"), "horizon")
    return _write_and_scan(spark, served.select("series_id", "horizon", "anchor_time", "version", "predicted_aqi", "category"), "forecasts")


# ---------------------------------------------------------------- streaming

def _landed(data_dir: str, name: str) -> str:
    """Stream source matching exactly one landed table file of a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def run_feature_stream(spark: SparkSession, source: str, initial: DataFrame, max_files_per_trigger: int | None = None,
                       root: str | None = None) -> tuple[FeatureTable, str]:
    """Start a feature table from ``initial`` and stream landed polls from ``source`` into it.

    A table that ``root`` already holds is continued, since its checkpoint is too.
    Returns the table and the folder holding its checkpoint, so the stream
    can be restarted later with ``resume_feature_stream``.
    """
    root = root or work_path(spark, "feature_stream")
    table = FeatureTable(spark, f"{root}/table")
    if not table.exists():
        table.create(initial)
    resume_feature_stream(spark, source, root, max_files_per_trigger)
    return table, root


def resume_feature_stream(spark: SparkSession, source: str, root: str, max_files_per_trigger: int | None = None) -> FeatureTable:
    """(Re)start the feature stream of ``root`` from its checkpoint and run until caught up."""
    table = FeatureTable(spark, f"{root}/table")
    ST.feature_ingest_stream(spark, source, table, f"{root}/checkpoint", f"{root}/quarantine",
                             max_files_per_trigger)
    return table


def incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed current polls into a feature table that starts as the stored one."""
    table, _ = run_feature_stream(spark, _landed(data_dir, "pollution_current"), _features(spark, data_dir))
    return table.read()


def weather_ingest_stream(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stream landed weather payloads into the keyed hourly weather table.

    ``root`` holds the table and the checkpoint; name the same one again to go on after a stop.
    """
    root = root or work_path(spark, "weather_stream")
    table = WeatherTable(spark, f"{root}/table")
    ST.weather_ingest_stream(spark, _landed(data_dir, "weather_history"), table, f"{root}/checkpoint",
                             f"{root}/quarantine")
    return table.read()


def streaming_latest_status(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Continuously updated latest reading, AQI and category per series from the poll stream.

    ``root`` holds the status table and the checkpoint; name the same one again to go on after a stop.
    """
    root = root or work_path(spark, "status_stream")
    ST.latest_status_stream(spark, _landed(data_dir, "pollution_current"), f"{root}/status", f"{root}/checkpoint")
    return ST.read_latest_version(spark, f"{root}/status")


# ---------------------------------------------------------------- coverage

def backfill_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site: hours of its backfill window the landed history delivered."""
    return CV.backfill_coverage(read_table(spark, data_dir, "monitor_sites"),
                                P.parse_history_readings(_history(spark, data_dir)))


def orphan_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows of each feed whose site is not in the site registry."""
    feeds = {"history": _history(spark, data_dir), "current": _current(spark, data_dir),
             "weather": read_table(spark, data_dir, "weather_history")}
    return CV.orphan_readings(read_table(spark, data_dir, "monitor_sites"), feeds)
