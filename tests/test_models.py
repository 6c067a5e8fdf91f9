import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from aircast.config import FEATURE_COLUMNS
from aircast.plans import training as TR
from aircast.session import work_path


def test_holdout_metrics_check_values(spark):
    scored = spark.createDataFrame([(1, 1.0, 1.0), (1, 2.0, 2.0), (1, 3.0, 3.0), (1, 4.0, 6.0),
                                    (2, 5.0, 4.0), (2, 5.0, 6.0)], "horizon int, actual double, predicted double")
    m = {r.horizon: r for r in TR.holdout_metrics(spark, scored).collect()}
    assert m[1].rmse == pytest.approx(1.0) and m[1].mae == pytest.approx(0.5) and m[1].r2 == pytest.approx(0.2)
    assert m[2].r2 is None
    assert m[3].test_rows == 0 and m[3].rmse is None


def test_forest_learns_and_round_trips(spark):
    rows = []
    for i in range(400):
        feats = [float((i * (k + 3)) % 17) for k in range(len(FEATURE_COLUMNS))]
        target = 3.0 * feats[8] + 0.5 * feats[0]
        rows.append(("S", i, *feats, target, target + 1, target + 2))
    cols = ["series_id", "timestamp", *FEATURE_COLUMNS, "future_aqi_day1", "future_aqi_day2", "future_aqi_day3"]
    df = spark.createDataFrame(rows, cols)
    settings = TR.ForestSettings(num_trees=8, max_depth=5)
    models = TR.train_horizon_models(spark, df, work_path(spark, "test_forest"), settings)
    assert [m.horizon for m in models] == [1, 2, 3]
    scored = TR.score_holdout(models, df)
    err = scored.agg(F.avg((F.col("actual") - F.col("predicted")) ** 2).alias("mse"),
                     F.var_pop("actual").alias("var")).first()
    assert err.mse < err.var
    reloaded = PipelineModel.load(models[0].path)
    a = models[0].model.transform(df).select("prediction").collect()
    b = reloaded.transform(df).select("prediction").collect()
    assert a == b
    lo, hi = df.agg(F.min("future_aqi_day1"), F.max("future_aqi_day1")).first()
    p = scored.where("horizon = 1").agg(F.min("predicted"), F.max("predicted")).first()
    assert lo <= p[0] and p[1] <= hi


def test_fits_do_not_take_a_task_per_partition(spark, monkeypatch):
    cols = ["series_id", "timestamp", *FEATURE_COLUMNS, "future_aqi_day1", "future_aqi_day2", "future_aqi_day3"]
    df = spark.createDataFrame([("S", i, *[float(i % (k + 2)) for k in range(len(cols) - 2)]) for i in range(400)], cols).repartition(16)
    fitted, pipeline = [], TR.forest_pipeline

    class Recorded:
        def __init__(self, *args):
            self.args = args

        def fit(self, rows):
            fitted.append((rows.rdd.getNumPartitions(), rows.count()))
            return pipeline(*self.args).fit(rows)
    monkeypatch.setattr(TR, "forest_pipeline", Recorded)
    for rows_per_task, tasks in ((1000, 1), (10, -(-spark.sparkContext.defaultParallelism // 3))):
        fitted.clear()
        settings = TR.ForestSettings(num_trees=2, max_depth=2, rows_per_task=rows_per_task)
        models = TR.train_horizon_models(spark, df, work_path(spark, "test_tasks"), settings)
        assert fitted == [(tasks, 400)] * 3 and models[0].training_rows == 400


def test_select_models_latest_unless_pinned(spark):
    reg = spark.createDataFrame(
        [(1, "aqi_model_day1", 1, 1, "p1", ["a"]), (2, "aqi_model_day1", 2, 1, "p2", ["b", "a"]),
         (3, "aqi_model_day1", 3, 1, None, ["a"]), (4, "aqi_model_day2", 1, 2, "q1", ["a"])],
        "run_id long, model_name string, version int, horizon int, artifact_path string, feature_columns array<string>")
    latest = {r.horizon: (r.version, r.feature_columns) for r in TR.select_models(reg).collect()}
    assert latest == {1: (2, ["b", "a"]), 2: (1, ["a"])}
    pinned = {r.horizon: r.version for r in TR.select_models(reg, {1: 1, 2: 7}).collect()}
    assert pinned == {1: 1}


def test_holdout_by_site_adds_up(spark):
    scored = spark.createDataFrame([("A", 1, 1.0, 2.0), ("A", 1, 3.0, 3.0), ("B", 1, 5.0, 1.0), ("B", 2, 2.0, 2.0)],
                                   "series_id string, horizon int, actual double, predicted double")
    by_site = {(r.series_id, r.horizon): r for r in TR.holdout_metrics_by_site(scored).collect()}
    assert by_site[("A", 1)].test_rows == 2 and by_site[("A", 1)].mae == pytest.approx(0.5)
    assert by_site[("B", 1)].rmse == pytest.approx(4.0)
    total = {r.horizon: r.test_rows for r in TR.holdout_metrics(spark, scored).collect()}
    assert sum(r.test_rows for k, r in by_site.items() if k[1] == 1) == total[1]


def rows_sorted(df):
    return sorted(tuple(r) for r in df.collect())


def test_training_publishes_what_a_later_report_serves(spark, sf0001, monkeypatch):
    from aircast import jobs

    registry, models = work_path(spark, "test_registry"), work_path(spark, "test_models")
    before = {r.horizon: r.version for r in jobs.read_table(spark, sf0001, "model_registry")
              .groupBy("horizon").agg(F.max("version").alias("version")).collect()}
    for run in (1, 2):
        new = {r.horizon: r.version for r in jobs.daily_training(spark, sf0001, registry, models).collect()}
        assert new == {h: before.get(h, 0) + run for h in (1, 2, 3)}
    chosen = TR.select_models(TR.registered(spark, registry)).collect()
    assert {r.horizon: r.version for r in chosen} == new and all(r.artifact_path.startswith(models) for r in chosen)

    trained = rows_sorted(jobs.forecast_report(spark, sf0001))

    def refuse(*args, **kwargs):
        raise AssertionError("serving must not fit models")

    monkeypatch.setattr(TR, "train_horizon_models", refuse)
    assert rows_sorted(jobs.forecast_report(spark, sf0001, registry_path=registry)) == trained
    pinned = {h: v - 1 for h, v in new.items()}
    assert rows_sorted(jobs.forecast_report(spark, sf0001, registry_path=registry, pins=pinned)) == trained


def test_saved_models_load_without_fitting(spark):
    rows = [(*[float((i * (k + 3)) % 17) for k in range(len(FEATURE_COLUMNS))], float(i), 1.0, 2.0) for i in range(60)]
    df = spark.createDataFrame(rows, [*FEATURE_COLUMNS, "future_aqi_day1", "future_aqi_day2", "future_aqi_day3"])
    root, settings = work_path(spark, "test_models"), TR.ForestSettings(num_trees=2, max_depth=2)
    fitted = TR.train_horizon_models(spark, df, "key", settings, models_root=root)
    TR._LOADED.clear()
    loaded = TR.train_horizon_models(spark, None, "key", settings, models_root=root)
    assert [(m.horizon, m.path, m.training_rows) for m in loaded] == [(m.horizon, m.path, 60) for m in fitted]
