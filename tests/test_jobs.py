"""Laws of the whole jobs: model quality, save/load, resumable writes, merges and streams."""

from __future__ import annotations

import tempfile
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from fleetwear.plans import intake, training


def same_rows(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


def test_training_laws(spark, folder):
    m = training.train_rul_model(spark, folder).first()
    feats = training.training_features(spark, folder)
    assert m["n_train"] + m["n_test"] == feats.count()
    holdout = training.holdout_predictions(spark, folder)
    split = training.holdout_split(spark, folder)
    assert same_rows(holdout.select("unit", "time"), split.filter("split = 'test'").select("unit", "time"))
    train_rows = feats.join(split.filter("split = 'train'"), ["unit", "time"])
    stats = train_rows.agg(F.avg("rul").alias("m"), F.min("rul").alias("lo"), F.max("rul").alias("hi")).first()
    baseline = holdout.agg(F.avg(F.abs(F.col("rul") - F.lit(stats["m"])))).first()[0]
    assert m["mae"] < baseline and m["r2"] > 0
    bounds = holdout.agg(F.min("predicted_rul"), F.max("predicted_rul")).first()
    assert stats["lo"] <= bounds[0] and bounds[1] <= stats["hi"]


def test_importance_laws(spark, folder):
    imp = training.feature_importances(spark, folder)
    rows = {r["feature"]: r["importance"] for r in imp.collect()}
    assert len(rows) == 90 and all(v >= 0 for v in rows.values())
    assert sum(rows.values()) == pytest.approx(1.0, abs=1e-9)
    for flat in ("s1", "s5", "s10", "s16", "s18", "s19"):
        assert rows[f"{flat}_roll_mean"] == 0 and rows[f"{flat}_roll_std"] == 0
    assert rows["op3"] == 0


def test_by_unit_split_holds_out_engines(spark, folder):
    m = training.train_rul_model_by_unit_split(spark, folder).first()
    split = training.holdout_split_by_unit(spark, folder)
    assert split.groupBy("unit").agg(F.countDistinct("split").alias("k")).filter("k > 1").count() == 0
    assert m["n_train"] + m["n_test"] == split.count()


def test_intake_job_loads_each_file_once(spark, folder):
    out = tempfile.mkdtemp(prefix="run-")
    report = intake.run_intake(spark, folder, out)
    assert report.filter("lines != blank + parsed + quarantined").count() == 0
    loaded = report.filter("status = 'loaded'").count()
    readings = spark.read.parquet(f"{out}/readings")
    cols = intake.clean_service_readings(spark, folder).columns
    assert same_rows(readings.select(*cols), intake.clean_service_readings(spark, folder))
    before = readings.select(*cols).collect()
    intake.run_intake(spark, folder, out)
    assert spark.read.parquet(f"{out}/deliveries").filter("status = 'loaded'").count() == loaded
    after = spark.read.parquet(f"{out}/readings").select(*cols)
    assert same_rows(after, spark.createDataFrame(before, after.schema))


def test_retraining_gives_the_same_model(spark, data_root, monkeypatch):
    folder = f"{data_root}/sf0.001"
    a = training.run_training(spark, folder, tempfile.mkdtemp(prefix="run-"))
    # The second run prepares its data again, with another number of partitions.
    monkeypatch.setattr(training, "_DATA", {})
    monkeypatch.setattr(training, "_LABELLED", {})
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = training.run_training(spark, folder, tempfile.mkdtemp(prefix="run-"))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    assert same_rows(a.table(spark, "holdout_predictions"), b.table(spark, "holdout_predictions"))
    assert same_rows(a.table(spark, "feature_importances"), b.table(spark, "feature_importances"))


def test_evaluation_job_overwrites_or_keeps_tables(spark, folder):
    from fleetwear.plans import evaluation

    out = tempfile.mkdtemp(prefix="run-")
    metrics = evaluation.run_evaluation(spark, folder, out)
    assert same_rows(metrics, evaluation.evaluate_service_predictions(spark, folder))
    for name in ("service_prediction_errors", "unit_error_summary", "representative_units", "unit_timelines",
                 "true_vs_predicted", "residual_histogram", "residual_density", "model_run_summary",
                 "label_range", "batch_metrics", "fleet_metrics", "final_cycle_metrics"):
        assert spark.read.parquet(f"{out}/{name}").count() > 0
    assert same_rows(spark.read.parquet(f"{out}/final_cycle_metrics"), evaluation.final_cycle_metrics(spark, folder))
    assert same_rows(spark.read.parquet(f"{out}/fleet_metrics"), evaluation.fleet_metrics(spark, folder))
    spark.createDataFrame([(1,)], "x int").write.mode("overwrite").parquet(f"{out}/residual_density")
    evaluation.run_evaluation(spark, folder, out, skip_existing=True)
    assert spark.read.parquet(f"{out}/residual_density").columns == ["x"]
    evaluation.run_evaluation(spark, folder, out)
    assert "density" in spark.read.parquet(f"{out}/residual_density").columns


def test_fleet_models_laws(spark, data_root):
    folder = f"{data_root}/sf0.001"
    out = training.train_fleet_models(spark, folder).collect()
    assert out
    for row in out:
        data = training.prepare_training_data(spark, folder, row["fleet_id"])
        assert row["n_train"] + row["n_test"] == data.features.count()
        assert row["n_features"] == len(data.feature_names) == 3 + 2 * 21 + 3 * (21 - len(data.flat))
        holdout = training.trained(spark, folder, training.TrainingSpec(fleet_id=row["fleet_id"])).table(
            spark, "holdout_predictions"
        )
        split = training.holdout_split(spark, folder, fleet_id=row["fleet_id"])
        mean = data.features.join(split.filter("split = 'train'"), ["unit", "time"]).agg(F.avg("rul")).first()[0]
        baseline = holdout.agg(F.avg(F.abs(F.col("rul") - F.lit(mean)))).first()[0]
        assert row["mae"] < baseline
