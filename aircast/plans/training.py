"""Daily training: split, fit one forest per forecast day, score and publish.

The training set is built lazily, materialised once (``persist``) and shared
by the three fits; only model metadata and metrics reach the driver. Fitted
pipelines are saved under a models folder, keyed by a fingerprint of the
inputs and settings, and registered with their path, so serving loads them.
"""

from __future__ import annotations

import hashlib
import json
import math
import re
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aircast.config import (
    FEATURE_COLUMNS,
    FOREST_DEPTH,
    FOREST_SEED,
    FOREST_TREES,
    HORIZONS,
    MODEL_NAME_PREFIX,
)
from aircast.functions.calendar import utc_date
from aircast.schemas import MODEL_REGISTRY
from aircast.session import checkpoint_root, list_names, read_lines, write_new_text


@dataclass(frozen=True)
class ForestSettings:
    """Random forest settings; defaults are those of the daily job."""
    num_trees: int = FOREST_TREES
    max_depth: int = FOREST_DEPTH
    seed: int = FOREST_SEED
    max_bins: int = 32
    # Executor memory for node statistics per task and fit. More means fewer passes over the rows.
    max_memory_mb: int = 64
    # Horizons fitted at the same time.
    concurrent_fits: int = len(HORIZONS)
    # Training rows worth a task of their own. Every task sends the statistics of all tree nodes, however few rows it has.
    rows_per_task: int = 50_000


@dataclass
class HorizonModel:
    horizon: int
    model: PipelineModel
    feature_columns: list[str]
    path: str
    training_rows: int


def forest_pipeline(target: str, features=FEATURE_COLUMNS, settings: ForestSettings = ForestSettings()) -> Pipeline:
    """Assemble the ordered inputs and fit a regression forest on ``target``.

    Every split considers all inputs, as the original job's forest did.
    """
    assembler = VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="keep")
    forest = RandomForestRegressor(featuresCol="features", labelCol=target, predictionCol="prediction",
                                   numTrees=settings.num_trees, maxDepth=settings.max_depth,
                                   seed=settings.seed, featureSubsetStrategy="all",
                                   maxBins=settings.max_bins, maxMemoryInMB=settings.max_memory_mb)
    return Pipeline(stages=[assembler, forest])


# Models loaded or fitted in this driver process, by (application, folder).
_LOADED: dict[tuple[str, str], list] = {}


def fingerprint(*parts) -> str:
    """Stable short hash of the inputs that determine a model."""
    return hashlib.sha256(json.dumps(parts, sort_keys=True, default=str).encode()).hexdigest()[:20]


def _saved_fit(spark: SparkSession, root: str) -> list[dict]:
    """What a complete earlier fit under ``root`` noted of its models; empty without one."""
    notes = sorted(n for n in list_names(spark, root) if n.endswith(".json"))
    return json.loads("".join(read_lines(spark, f"{root}/{notes[0]}"))) if notes else []


def _for_fits(rows: DataFrame, count: int, settings: ForestSettings) -> DataFrame:
    """The rows in as few partitions as keep all cores busy with the concurrent fits, in a fixed order.

    What a fit shuffles grows with its partitions, not with its rows, so more of them only cost.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    tasks = min(math.ceil(cores / settings.concurrent_fits), math.ceil(count / settings.rows_per_task))
    return rows.repartition(max(tasks, 1)).sortWithinPartitions(*rows.columns)


def train_horizon_models(spark: SparkSession, train_rows, key: str,
                         settings: ForestSettings = ForestSettings(),
                         features=FEATURE_COLUMNS, models_root: str | None = None) -> list[HorizonModel]:
    """Fit (or reload) one forest per horizon on the 'train' rows.

    ``train_rows`` is a DataFrame or a callable returning one; a callable is
    only evaluated when the models must be fitted; it is read twice. ``key`` identifies the input
    data; with the settings it names the folder under ``models_root``, so a
    later job or application over the same inputs loads instead of refitting.
    Without ``models_root`` models last as long as this application's
    checkpoint folder. A fit never overwrites an earlier one's files.
    """
    models_root = models_root or f"{checkpoint_root(spark).rstrip('/')}/aircast/models"
    root = f"{models_root.rstrip('/')}/{fingerprint(key, settings.__dict__, list(features))}"
    memo = (spark.sparkContext.applicationId, root)
    if memo in _LOADED:
        return _LOADED[memo]
    saved = _saved_fit(spark, root)
    if saved:
        _LOADED[memo] = [HorizonModel(model=PipelineModel.load(m["path"]), **m) for m in saved]
        return _LOADED[memo]
    if callable(train_rows):
        train_rows = train_rows()
    run = uuid.uuid4().hex
    n = train_rows.count()
    inputs = train_rows.select(*features, *[f"future_aqi_day{h}" for h in HORIZONS])
    cached = _for_fits(inputs, n, settings).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        cached.count()

        def fit(h: int) -> HorizonModel:
            model = forest_pipeline(f"future_aqi_day{h}", features, settings).fit(cached)
            path = f"{root}/{run}/day{h}"
            model.write().save(path)
            return HorizonModel(h, model, list(features), path, n)
        with ThreadPoolExecutor(max_workers=settings.concurrent_fits) as pool:
            out = list(pool.map(fit, HORIZONS))
    finally:
        cached.unpersist()
    notes = [{k: v for k, v in vars(m).items() if k != "model"} for m in out]
    write_new_text(spark, f"{root}/{run}.json", json.dumps(notes))
    _LOADED[memo] = out
    return out


def model_summary(spark: SparkSession, models: list[HorizonModel], settings: ForestSettings = ForestSettings()) -> DataFrame:
    rows = [(m.horizon, m.feature_columns, m.training_rows, settings.num_trees, settings.max_depth) for m in models]
    return spark.createDataFrame(rows, "horizon int, feature_columns array<string>, training_rows long, "
                                       "num_trees int, max_depth int")


def predict(model: HorizonModel, rows: DataFrame, keep: list[str]) -> DataFrame:
    """Unrounded predictions; NULL where any input of the row is NULL or NaN."""
    complete = F.lit(True)
    for c in model.feature_columns:
        complete = complete & F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double"))
    scored = model.model.transform(rows.withColumn("_complete", complete))
    return scored.select(*keep, F.when(F.col("_complete"), F.col("prediction")).alias("predicted"))


def score_holdout(models: list[HorizonModel], test_rows: DataFrame) -> DataFrame:
    """Predictions of each horizon's model beside the true target, one row per test row and horizon."""
    parts = []
    for m in models:
        target = f"future_aqi_day{m.horizon}"
        scored = predict(m, test_rows, ["series_id", "timestamp", target])
        parts.append(scored.select("series_id", "timestamp", F.lit(m.horizon).alias("horizon"),
                                   F.col(target).alias("actual"), "predicted"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def error_metrics(scored: DataFrame, *keys: str) -> DataFrame:
    """Number of rows, RMSE, MAE and R-squared per key; R-squared is NULL when the actuals are constant."""
    err = F.col("actual") - F.col("predicted")
    agg = scored.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
        F.sum(err * err).alias("_sse"),
        F.var_pop("actual").alias("_var"),
    )
    r2 = F.when(F.col("_var") > 0, 1 - F.col("_sse") / (F.col("_var") * F.col("rows")))
    return agg.select(*keys, "rows", "rmse", "mae", r2.alias("r2"))


def holdout_metrics(spark: SparkSession, scored: DataFrame) -> DataFrame:
    """Test rows, RMSE, MAE and R-squared of each horizon."""
    horizons = spark.createDataFrame([(h,) for h in HORIZONS], "horizon int")
    out = horizons.join(error_metrics(scored, "horizon"), "horizon", "left")
    return out.select("horizon", F.coalesce("rows", F.lit(0)).cast("long").alias("test_rows"), "rmse", "mae", "r2")


def serving_spans(registry: DataFrame, until: Column) -> DataFrame:
    """(horizon, day, since, before, version, artifact_path): which version served when, split by UTC day up to ``until``.

    From a usable version's registration on, the greatest version registered so far serves.
    ``before`` is NULL for the versions that serve last.
    """
    usable = registry.where(F.col("artifact_path").isNotNull()).groupBy("horizon", "registered_at").agg(F.max_by(
        F.struct("version", "artifact_path"), "version").alias("model"))
    order = Window.partitionBy("horizon").orderBy("registered_at")
    spans = usable.select("horizon", F.col("registered_at").alias("since"), F.lead("registered_at").over(order).alias("before"),
                          F.max("model").over(order).alias("model")).select("*", "model.*").drop("model")
    first, last = (utc_date(F.unix_seconds(t)) for t in (F.col("since"), F.least("before", until)))
    return spans.where(F.col("since") <= until).select("*", F.explode(F.sequence(first, last)).alias("day"))


def with_serving_version(rows: DataFrame, registry: DataFrame) -> DataFrame:
    """Each row once per horizon that had a usable version at its ``event_time``, with that ``version`` and its artifact."""
    last = rows.agg(F.max("event_time")).first()[0]
    spans = serving_spans(registry, F.lit(last).cast("timestamp"))
    each = rows.withColumn("day", utc_date(F.unix_seconds("event_time"))).withColumn("horizon", F.explode(F.array(*map(F.lit, HORIZONS))))
    served = each.join(spans, ["horizon", "day"]).where((F.col("event_time") >= F.col("since"))
                                                        & (F.col("before").isNull() | (F.col("event_time") < F.col("before"))))
    return served.drop("day", "since", "before")


def registry_entries(spark: SparkSession, models: list[HorizonModel], metrics: DataFrame,
                     registry: DataFrame) -> DataFrame:
    """The registry rows a training run appends: next version per model name."""
    meta = spark.createDataFrame(
        [(f"{MODEL_NAME_PREFIX}{m.horizon}", m.horizon, m.path, m.feature_columns, m.training_rows) for m in models],
        "model_name string, horizon int, artifact_path string, feature_columns array<string>, training_rows long")
    latest = registry.groupBy("model_name").agg(F.max("version").alias("_v"))
    desc = F.format_string("Random forest (%d trees, depth %d) for day %d ahead, trained on %d rows",
                           F.lit(FOREST_TREES), F.lit(FOREST_DEPTH), F.col("horizon"), F.col("training_rows"))
    return (meta.join(latest, "model_name", "left").join(metrics, "horizon", "left")
            .select("model_name", (F.coalesce("_v", F.lit(0)) + 1).cast("int").alias("version"), "horizon",
                    F.current_timestamp().alias("registered_at"), "artifact_path", "feature_columns",
                    F.struct("rmse", "mae", "r2").alias("metrics"), "training_rows", desc.alias("description")))


def registered(spark: SparkSession, path: str) -> DataFrame:
    """All rows of the model registry stored at ``path``."""
    return spark.read.schema(MODEL_REGISTRY).parquet(path)


def register(entries: DataFrame, path: str) -> None:
    """Append a training run's rows to the registry at ``path``.

    They go into one file, so readers see all of them or none. Versions are
    counted from the stored rows: let one training run publish at a time.
    """
    rows = entries.withColumn("run_id", F.xxhash64("model_name", "version"))
    rows.select(*MODEL_REGISTRY.names).coalesce(1).write.mode("append").parquet(path)


def select_models(registry: DataFrame, pins: dict[int, int] | None = None) -> DataFrame:
    """Per horizon the usable registry row to serve: the pinned version, else the latest."""
    usable = registry.where(F.col("artifact_path").isNotNull())
    if pins:
        pinned = F.lit(False)
        for h, v in pins.items():
            pinned = pinned | ((F.col("horizon") == h) & (F.col("version") == v))
        unpinned = ~F.col("horizon").isin(list(pins))
        usable = usable.where(pinned | unpinned)
    best = usable.groupBy("horizon").agg(F.max_by(F.struct("model_name", "version", "run_id", "artifact_path",
                                                            "feature_columns"), "version").alias("_w"))
    return best.select("horizon", "_w.model_name", "_w.version", "_w.run_id", "_w.artifact_path",
                       "_w.feature_columns")


def load_models(spark: SparkSession, selected: DataFrame, root: str = "") -> list[HorizonModel]:
    """Load each selected horizon's pipeline with its own feature order.

    Relative artifact paths are taken from ``root``; absolute ones, as training registers, stand.
    The order is read from the pipeline's assembler, which is what scoring
    uses; a registry entry that lists a different order is an error, since
    its metrics would not describe the stored artifact.
    """
    out = []
    for r in selected.collect():
        path = r["artifact_path"]
        if root and not re.match(r"/|[A-Za-z][\w+.-]*:", path):
            path = f"{root.rstrip('/')}/{path}"
        model = PipelineModel.load(path)
        order = list(model.stages[0].getInputCols())
        if list(r["feature_columns"]) != order:
            raise ValueError(f"registry feature order of horizon {r['horizon']} does not match {path}")
        out.append(HorizonModel(r["horizon"], model, order, path, 0))
    return sorted(out, key=lambda m: m.horizon)


def holdout_metrics_by_site(scored: DataFrame) -> DataFrame:
    """RMSE, MAE and test rows per site and horizon, from scored holdout rows."""
    err = F.col("actual") - F.col("predicted")
    return scored.groupBy("series_id", "horizon").agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
    )
