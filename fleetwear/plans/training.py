"""Training: from raw run histories to a saved remaining-life model and its evaluation.

Steps: clean the histories, label remaining life, keep one fleet's engines, fit and apply the
scaler, find flat sensors, build the window features, split train/test by a seeded hash, fit
the random forest, predict the test rows and measure accuracy. ``run_training`` writes every
artefact below an output folder: the model bundle (scaler, flat sensors, feature order,
forest), feature importances, holdout predictions, per-engine errors and the metrics row.

The query functions of this module share one training run per session, state of the input files
and settings, so asking for importances after the metrics does not fit the forest again. Once the
run histories have changed, the next query prepares and trains anew.
"""

from __future__ import annotations

import datetime as dt
import os
import threading
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetwear.operators import forest as forest_ops
from fleetwear.operators import labels
from fleetwear.operators.cleaning import clean_histories
from fleetwear.operators.features import build_features, rolling_profile as rolling_profile_op
from fleetwear.operators.features import trend_features as trend_features_op
from fleetwear.operators.metrics import prediction_errors, regression_metrics
from fleetwear.operators.scaling import Scaler, apply_scaler as apply_scaler_op
from fleetwear.operators.scaling import fit_scaler as fit_scaler_op
from fleetwear.operators.scaling import flat_sensor_list, flat_sensors as flat_sensors_op
from fleetwear.operators.scaling import sensor_stddev as sensor_stddev_op
from fleetwear.operators.split import SPLIT, holdout_split as holdout_split_op
from fleetwear.operators.split import split_counts as split_counts_op
from fleetwear.plans.history import CLEAN_RUN_HISTORIES_SQL
from fleetwear.schema import MEASURES, RUL, SENSORS, feature_names, readings_schema
from fleetwear.session import new_run_dir, prefer_fast_planning, stage_table
from fleetwear.sources.bundle import ModelBundle, save_bundle
from fleetwear.sources.tables import read_table, table_version

# The single-condition fleet that the classic setup trains on.
DEFAULT_FLEET = 11


@dataclass(frozen=True)
class TrainingSpec:
    """What to train: which fleet (None = all rows), how to split, and the forest settings."""

    fleet_id: int | None = DEFAULT_FLEET
    test_fraction: float = 0.2
    seed: int = 42
    split_by: str = "row"
    forest: forest_ops.ForestParams = field(default_factory=forest_ops.ForestParams)

    def key(self) -> str:
        return repr(self)


def check_histories(raw: DataFrame) -> DataFrame:
    """Fail early when the run histories lack a column or carry an unusable type."""
    expected = {f.name: f.dataType for f in readings_schema().fields}
    expected.update({"fleet_id": T.LongType(), "logged_at": T.TimestampType()})
    present = {f.name: f.dataType for f in raw.schema.fields}
    missing = [c for c in expected if c not in present]
    if missing:
        raise ValueError(f"run histories lack columns: {missing}")
    numeric = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
    bad = [c for c, t in expected.items() if c != "logged_at" and not isinstance(present[c], numeric)]
    if bad or not isinstance(present["logged_at"], (T.TimestampType, T.TimestampNTZType)):
        raise ValueError(f"run histories have unusable column types: {bad or ['logged_at']}")
    return raw


def labelled_histories(raw: DataFrame) -> DataFrame:
    """Cleaned histories of all fleets labelled with ``rul`` (keeps ``fleet_id``)."""
    clean = clean_histories(check_histories(raw)).select("unit", "time", *MEASURES, "fleet_id")
    return labels.label_rul(clean)


def labelled_training_rows(raw: DataFrame, fleet_id: int | None) -> DataFrame:
    """Cleaned histories labelled with ``rul``, restricted to one fleet when given."""
    return for_fleet(labelled_histories(raw), fleet_id)


def for_fleet(labelled: DataFrame, fleet_id: int | None) -> DataFrame:
    rows = labelled if fleet_id is None else labelled.filter(F.col("fleet_id") == F.lit(fleet_id))
    return rows.select("unit", "time", RUL, *MEASURES)


@dataclass
class TrainingData:
    """Materialized inputs of one training run (kept for the life of the session)."""

    rows: DataFrame
    scaler_stats: DataFrame
    scaler: Scaler
    scaled: DataFrame
    stddev: DataFrame
    flat: list[str]
    features: DataFrame
    feature_names: list[str]


_DATA: dict[tuple, TrainingData] = {}
_LABELLED: dict[tuple, DataFrame] = {}
_RUNS: dict[tuple, "TrainingResult"] = {}
_LOCK = threading.Lock()


def _session_key(spark: SparkSession, folder: str, *extra) -> tuple:
    """What a prepared result depends on, with the present files of the run histories."""
    place = os.path.abspath(folder) if "://" not in folder else folder
    return (spark.sparkContext.applicationId, place, table_version(spark, folder, "run_histories"), *extra)


def prepare_training_data(spark: SparkSession, folder: str, fleet_id: int | None = DEFAULT_FLEET) -> TrainingData:
    """Labelled rows, scaler, flat sensors and features of a fleet (computed once per input).

    Each is written as Parquet below the shared checkpoint folder: that cuts lineage, and later
    queries read only the columns they use.
    """
    key = _session_key(spark, folder, fleet_id)
    with _LOCK:
        if key in _DATA:
            return _DATA[key]
    data = prepare_rows(for_fleet(labelled_session_histories(spark, folder), fleet_id))
    with _LOCK:
        _DATA[key] = data
    return data


def prepare_rows(rows: DataFrame) -> TrainingData:
    """Scaler, flat sensors and features of labelled rows (``unit, time, rul, op1..s21``)."""
    prefer_fast_planning(rows.sparkSession)
    stats = stage_table(fit_scaler_op(rows), "scaler")
    scaler = Scaler.from_frame(stats)
    scaled = apply_scaler_op(rows, scaler)
    stddev = stage_table(sensor_stddev_op(scaled), "deviations")
    flat = flat_sensor_list(stddev)
    feats = stage_table(build_features(scaled, flat, carry=[RUL]), "features")
    return TrainingData(rows, stats, scaler, scaled, stddev, flat, feats, feature_names(flat))


def labelled_session_histories(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled histories of all fleets, written once per session and state of the input."""
    key = _session_key(spark, folder)
    with _LOCK:
        if key in _LABELLED:
            return _LABELLED[key]
    labelled = stage_table(labelled_histories(read_table(spark, folder, "run_histories")), "labelled-histories")
    with _LOCK:
        _LABELLED[key] = labelled
    return labelled


@dataclass
class TrainingResult:
    """Where a training run wrote its artefacts."""

    output: str
    spec: TrainingSpec

    def table(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.read.parquet(f"{self.output.rstrip('/')}/{name}")

    @property
    def model_path(self) -> str:
        return f"{self.output.rstrip('/')}/model"


def run_training(spark: SparkSession, input_folder: str, output_folder: str,
                 spec: TrainingSpec = TrainingSpec()) -> TrainingResult:
    """The whole training job; writes its tables below ``output_folder`` (overwriting).

    Written: ``model/`` (bundle), ``scaler/``, ``feature_importances/``,
    ``holdout_predictions/``, ``unit_errors/``, ``metrics/``.
    """
    return train_and_save(spark, prepare_training_data(spark, input_folder, spec.fleet_id), output_folder, spec)


def train_and_save(spark: SparkSession, data: TrainingData, output_folder: str, spec: TrainingSpec) -> TrainingResult:
    """Fit and evaluate a forest on prepared data and write what ``run_training`` names."""
    out = output_folder.rstrip("/")
    split = holdout_split_op(data.features, spec.test_fraction, spec.seed, spec.split_by)
    train = split.filter(F.col(SPLIT) == "train")
    test = split.filter(F.col(SPLIT) == "test")
    model = forest_ops.train_forest(train, data.feature_names, RUL, ["unit", "time"], spec.forest)

    predicted = forest_ops.predict(model, test, data.feature_names)
    holdout = prediction_errors(predicted.select("unit", "time", RUL, "predicted_rul"), RUL, "predicted_rul")
    holdout.write.mode("overwrite").parquet(f"{out}/holdout_predictions")
    holdout = spark.read.parquet(f"{out}/holdout_predictions")

    sides = split.agg(
        F.count(F.when(F.col(SPLIT) == "train", 1)).alias("n_train"),
        F.count(F.when(F.col(SPLIT) == "test", 1)).alias("n_test"),
        *[f(F.when(F.col(SPLIT) == "train", F.col(RUL))).alias(n) for n, f in (("mean", F.avg), ("low", F.min), ("high", F.max))],
    ).first()
    metrics = regression_metrics(holdout, [], RUL, "predicted_rul", "_rows").select(
        F.lit(sides["n_train"]).cast("bigint").alias("n_train"),
        F.lit(sides["n_test"]).cast("bigint").alias("n_test"),
        "mae",
        "rmse",
        "r2",
    )
    metrics.write.mode("overwrite").parquet(f"{out}/metrics")

    unit_errors = holdout.groupBy("unit").agg(F.avg("abs_error").alias("abs_error"), F.count(F.lit(1)).alias("rows"))
    unit_errors.write.mode("overwrite").parquet(f"{out}/unit_errors")
    weights = forest_ops.importances(spark, model, data.feature_names)
    weights.write.mode("overwrite").parquet(f"{out}/feature_importances")
    data.scaler_stats.write.mode("overwrite").parquet(f"{out}/scaler")
    bundle = ModelBundle(data.scaler, data.flat, data.feature_names, model, sides["low"], sides["high"])
    save_bundle(spark, bundle, f"{out}/model", {
        "fleet_id": spec.fleet_id, "seed": spec.seed, "split_by": spec.split_by,
        "test_fraction": spec.test_fraction, "train_mean_rul": sides["mean"],
        "created_at": dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S"),
    })
    return TrainingResult(out, spec)


def trained(spark: SparkSession, folder: str, spec: TrainingSpec = TrainingSpec()) -> TrainingResult:
    """The training run for ``folder`` and ``spec`` in this session, run on first use."""
    key = _session_key(spark, folder, spec.key())
    with _LOCK:
        if key in _RUNS:
            return _RUNS[key]
    result = run_training(spark, folder, new_run_dir(spark, "training"), spec)
    with _LOCK:
        _RUNS[key] = result
    return result


# ---------------------------------------------------------------- table-level queries


def fit_scaler(spark: SparkSession, folder: str, fleet_id: int | None = DEFAULT_FLEET) -> DataFrame:
    """Standardization statistics of the training rows: ``column_name, mean, scale, min, max``."""
    return prepare_training_data(spark, folder, fleet_id).scaler_stats


def apply_scaler(spark: SparkSession, folder: str, fleet_id: int | None = DEFAULT_FLEET) -> DataFrame:
    """Scaled training rows: ``unit, time, rul, op1..op3, s1..s21``."""
    return prepare_training_data(spark, folder, fleet_id).scaled


def sensor_stddev(spark: SparkSession, folder: str, fleet_id: int | None = DEFAULT_FLEET) -> DataFrame:
    """Sample deviation of every scaled sensor: ``sensor, stddev``."""
    return prepare_training_data(spark, folder, fleet_id).stddev


def flat_sensors(spark: SparkSession, folder: str, fleet_id: int | None = DEFAULT_FLEET) -> DataFrame:
    """Sensors that carry no information over the training rows: ``sensor``."""
    return flat_sensors_op(prepare_training_data(spark, folder, fleet_id).stddev)


def rolling_profile(spark: SparkSession, folder: str, fleet_id: int | None = DEFAULT_FLEET) -> DataFrame:
    """Trailing 5-row mean and deviation of every scaled sensor, in long form."""
    return rolling_profile_op(prepare_training_data(spark, folder, fleet_id).scaled)


def trend_features(spark: SparkSession, folder: str, fleet_id: int | None = DEFAULT_FLEET) -> DataFrame:
    """Delta and 3-row trend of every surviving scaled sensor, in long form."""
    data = prepare_training_data(spark, folder, fleet_id)
    return trend_features_op(data.scaled, data.flat)


def training_features(spark: SparkSession, folder: str, fleet_id: int | None = DEFAULT_FLEET) -> DataFrame:
    """The wide feature table: ``unit, time, rul`` and the model features in order."""
    return prepare_training_data(spark, folder, fleet_id).features


def holdout_split(spark: SparkSession, folder: str, by: str = "row", fleet_id: int | None = DEFAULT_FLEET,
                  seed: int = 42, test_fraction: float = 0.2) -> DataFrame:
    """Train/test side of every feature row: ``unit, time, split``."""
    feats = prepare_training_data(spark, folder, fleet_id).features.select("unit", "time")
    return holdout_split_op(feats, test_fraction, seed, by)


def holdout_split_by_unit(spark: SparkSession, folder: str) -> DataFrame:
    """Split that holds out whole engines: ``unit, time, split``."""
    return holdout_split(spark, folder, by="unit")


def split_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows on each side of the by-row split: ``split, rows``."""
    return split_counts_op(holdout_split(spark, folder))


def train_rul_model(spark: SparkSession, folder: str, spec: TrainingSpec = TrainingSpec()) -> DataFrame:
    """Train (once per session) and report ``n_train, n_test, mae, rmse, r2`` on the test rows."""
    return trained(spark, folder, spec).table(spark, "metrics")


def train_rul_model_by_unit_split(spark: SparkSession, folder: str) -> DataFrame:
    """As ``train_rul_model`` with whole engines held out."""
    return train_rul_model(spark, folder, TrainingSpec(split_by="unit"))


def feature_importances(spark: SparkSession, folder: str) -> DataFrame:
    """Impurity-based importance of each model feature: ``feature, importance``."""
    return trained(spark, folder).table(spark, "feature_importances")


def holdout_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Test rows with ``rul, predicted_rul, residual, abs_error``."""
    return trained(spark, folder).table(spark, "holdout_predictions").select(
        "unit", "time", "rul", "predicted_rul", "residual", "abs_error"
    )


def fleets_with_training_rows(spark: SparkSession, folder: str) -> list[int]:
    """Fleets present in the labelled histories that have feature rows (a handful of ids)."""
    known = read_table(spark, folder, "fleets").select("fleet_id")
    present = labelled_session_histories(spark, folder).join(known, "fleet_id", "left_semi").select("fleet_id").distinct()
    candidates = sorted(r["fleet_id"] for r in present.collect() if r["fleet_id"] is not None)
    return [f for f in candidates if prepare_training_data(spark, folder, f).features.limit(1).count() > 0]


def train_fleet_models(spark: SparkSession, folder: str, spec: TrainingSpec = TrainingSpec()) -> DataFrame:
    """One model per fleet, each with its own scaler, flat sensors and feature layout.

    Output: ``fleet_id, n_features, n_train, n_test, mae, rmse, r2``. Fleets are few and do not
    grow with the data; each fit is itself distributed.
    """
    parts = []
    for fleet in fleets_with_training_rows(spark, folder):
        fleet_spec = replace(spec, fleet_id=fleet)
        result = trained(spark, folder, fleet_spec)
        n_features = len(prepare_training_data(spark, folder, fleet).feature_names)
        parts.append(
            result.table(spark, "metrics").select(
                F.lit(fleet).cast("bigint").alias("fleet_id"),
                F.lit(n_features).cast("bigint").alias("n_features"),
                "n_train", "n_test", "mae", "rmse", "r2",
            )
        )
    if not parts:
        schema = "fleet_id bigint, n_features bigint, n_train bigint, n_test bigint, mae double, rmse double, r2 double"
        return spark.createDataFrame([], schema)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def training_run_summary(spark: SparkSession, folder: str, top_k: int = 10) -> DataFrame:
    """One-row training report: accuracy, best and worst test engines, top features, time.

    Columns: ``n_train, n_test, mae, rmse, r2, best_unit, best_abs_error, worst_unit,
    worst_abs_error, top_features, created_at``.
    """
    result = trained(spark, folder)
    # Each part below is a single-row aggregate; the parts are combined on one constant key.
    metrics = result.table(spark, "metrics").withColumn("_one", F.lit(1))
    errs = result.table(spark, "unit_errors")
    extremes = errs.agg(
        F.min(F.struct("abs_error", "unit")).alias("best"),
        F.max(F.struct("abs_error", "unit")).alias("worst"),
    ).withColumn("_one", F.lit(1))
    top = (
        result.table(spark, "feature_importances")
        .agg(F.sort_array(F.collect_list(F.struct(F.negative("importance").alias("k"), "feature"))).alias("ranked"))
        .select(F.lit(1).alias("_one"), F.slice(F.transform("ranked", lambda s: s["feature"]), 1, top_k).alias("top_features"))
    )
    return metrics.join(extremes, "_one").join(top, "_one").select(
        "n_train", "n_test", "mae", "rmse", "r2",
        F.col("best.unit").alias("best_unit"), F.col("best.abs_error").alias("best_abs_error"),
        F.col("worst.unit").alias("worst_unit"), F.col("worst.abs_error").alias("worst_abs_error"),
        "top_features",
        F.date_format(F.current_timestamp(), "yyyy-MM-dd HH:mm:ss").alias("created_at"),
    )


_LATERAL = ", ".join(f"('{c}', {c})" for c in MEASURES)
_SENSOR_LATERAL = ", ".join(f"('{c}', {c})" for c in SENSORS)

# DuckDB statements of the training-data queries (fleet 11), used by the tests as checks.
TRAINING_ROWS_SQL = f"""
SELECT unit, time, rul, {", ".join(MEASURES)} FROM (
  SELECT *, max(time) OVER (PARTITION BY unit) - time AS rul FROM ({CLEAN_RUN_HISTORIES_SQL})
) WHERE fleet_id = 11
"""

FIT_SCALER_SQL = f"""
WITH long AS (SELECT column_name, v FROM ({TRAINING_ROWS_SQL}) CROSS JOIN LATERAL (VALUES {_LATERAL}) x(column_name, v)),
s AS (SELECT column_name, avg(v) AS a, stddev_pop(v) AS sd, min(v) AS lo, max(v) AS hi FROM long GROUP BY column_name)
SELECT column_name, CASE WHEN lo = hi THEN lo ELSE a END AS mean,
       CASE WHEN lo IS NULL OR lo = hi THEN 1.0 ELSE sd END AS scale, lo AS min, hi AS max
FROM s
"""

APPLY_SCALER_SQL = f"""
WITH p AS ({FIT_SCALER_SQL})
SELECT unit, time, rul,
  {", ".join(f"({c} - (SELECT mean FROM p WHERE column_name = '{c}')) / (SELECT scale FROM p WHERE column_name = '{c}') AS {c}" for c in MEASURES)}
FROM ({TRAINING_ROWS_SQL})
"""

SENSOR_STDDEV_SQL = f"""
SELECT sensor, stddev_samp(v) AS stddev
FROM ({APPLY_SCALER_SQL}) CROSS JOIN LATERAL (VALUES {_SENSOR_LATERAL}) x(sensor, v)
GROUP BY sensor
"""

FLAT_SENSORS_SQL = f"SELECT sensor FROM ({SENSOR_STDDEV_SQL}) WHERE stddev IS NULL OR stddev < 0.001"

_SCALED_LONG = f"""SELECT unit, time, sensor, v FROM ({APPLY_SCALER_SQL}) CROSS JOIN LATERAL (VALUES {_SENSOR_LATERAL}) x(sensor, v)"""

ROLLING_PROFILE_SQL = f"""
SELECT unit, time, sensor, v AS value,
  CASE WHEN count(v) OVER w = 5 THEN avg(v) OVER w END AS roll_mean,
  CASE WHEN count(v) OVER w = 5 THEN stddev_samp(v) OVER w END AS roll_std
FROM ({_SCALED_LONG})
WINDOW w AS (PARTITION BY unit, sensor ORDER BY time ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
"""

TREND_FEATURES_SQL = f"""
SELECT unit, time, sensor,
  v - lag(v) OVER (PARTITION BY unit, sensor ORDER BY time) AS delta,
  CASE WHEN count(v) OVER (PARTITION BY unit, sensor ORDER BY time ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) = 4
       THEN (v - lag(v, 3) OVER (PARTITION BY unit, sensor ORDER BY time)) / 3 END AS slope
FROM ({_SCALED_LONG})
WHERE sensor NOT IN (SELECT sensor FROM ({FLAT_SENSORS_SQL}))
"""

FEATURE_ROWS_SQL = f"""
SELECT unit, time FROM ({ROLLING_PROFILE_SQL}) GROUP BY unit, time HAVING count(roll_mean) = 21 AND count(roll_std) = 21
INTERSECT
SELECT unit, time FROM ({TREND_FEATURES_SQL}) GROUP BY unit, time
  HAVING count(delta) = count(*) AND count(slope) = count(*)
INTERSECT
SELECT unit, time FROM ({APPLY_SCALER_SQL}) WHERE op1 IS NOT NULL AND op2 IS NOT NULL AND op3 IS NOT NULL
"""

HOLDOUT_SPLIT_SQL = f"""
SELECT unit, time, CASE WHEN CAST(('0x' || substr(md5('42:' || unit || ':' || time), 1, 8)) AS BIGINT) < 0.2 * 4294967296
                        THEN 'test' ELSE 'train' END AS split
FROM ({FEATURE_ROWS_SQL})
"""

HOLDOUT_SPLIT_BY_UNIT_SQL = f"""
SELECT unit, time, CASE WHEN CAST(('0x' || substr(md5('42:' || unit), 1, 8)) AS BIGINT) < 0.2 * 4294967296
                        THEN 'test' ELSE 'train' END AS split
FROM ({FEATURE_ROWS_SQL})
"""

SPLIT_COUNTS_SQL = f"SELECT split, count(*) AS rows FROM ({HOLDOUT_SPLIT_SQL}) GROUP BY split"
