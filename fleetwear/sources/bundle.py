"""A saved model bundle: everything scoring needs, written by training.

Layout below one folder, for each save in a subfolder ``<version>/`` of its own:

- ``scaler/``: Parquet ``column_name, mean, scale`` (fitted standardization);
- ``layout/``: Parquet ``position, feature, flat_sensors`` (model feature order and the
  sensors dropped as flat, so scoring never hard-codes either);
- ``forest/``: Parquet, one row for each tree of the random forest.

``manifest/`` beside them gets one row for each finished save, written last, with the version and
the training parameters. The latest row names the bundle in use, so a save that stops midway
leaves the former bundle as it was.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetwear.operators.forest import Forest
from fleetwear.operators.scaling import Scaler


@dataclass
class ModelBundle:
    scaler: Scaler
    flat: list[str]
    features: list[str]
    forest: Forest
    label_min: float | None = None
    label_max: float | None = None


def _join(path: str, part: str) -> str:
    return f"{path.rstrip('/')}/{part}"


def save_bundle(spark: SparkSession, bundle: ModelBundle, path: str, params: dict | None = None) -> None:
    """Write the bundle as a new version below ``path``; the manifest goes last."""
    version = uuid.uuid4().hex
    parts = _join(path, version)
    bundle.scaler.as_frame(spark).coalesce(1).write.parquet(_join(parts, "scaler"))
    layout_schema = T.StructType(
        [
            T.StructField("position", T.IntegerType()),
            T.StructField("feature", T.StringType()),
            T.StructField("flat_sensors", T.ArrayType(T.StringType())),
        ]
    )
    layout = [(i, f, list(bundle.flat)) for i, f in enumerate(bundle.features)]
    spark.createDataFrame(layout, layout_schema).coalesce(1).write.parquet(_join(parts, "layout"))
    bundle.forest.as_frame(spark).coalesce(1).write.parquet(_join(parts, "forest"))
    manifest = {k: str(v) for k, v in (params or {}).items()}
    manifest["label_min"] = "" if bundle.label_min is None else repr(float(bundle.label_min))
    manifest["label_max"] = "" if bundle.label_max is None else repr(float(bundle.label_max))
    row = spark.createDataFrame([(version, manifest)], "version string, params map<string, string>")
    row = row.withColumn("saved_at", F.current_timestamp()).coalesce(1)
    row.write.mode("append").parquet(_join(path, "manifest"))


def load_bundle(spark: SparkSession, path: str) -> ModelBundle:
    """Read the latest bundle that ``save_bundle`` finished below ``path``."""
    latest = spark.read.parquet(_join(path, "manifest")).orderBy(F.desc("saved_at")).first()
    manifest, path = latest["params"], _join(path, latest["version"])
    scaler_rows = spark.read.parquet(_join(path, "scaler")).collect()
    order = {c: i for i, c in enumerate(r["column_name"] for r in scaler_rows)}
    scaler = Scaler(tuple((r["column_name"], r["mean"], r["scale"]) for r in sorted(scaler_rows, key=lambda r: order[r["column_name"]])))
    layout = spark.read.parquet(_join(path, "layout")).orderBy("position").collect()
    features = [r["feature"] for r in layout]
    flat = list(layout[0]["flat_sensors"]) if layout else []
    forest = Forest.from_frame(spark.read.parquet(_join(path, "forest")))
    lo = manifest.get("label_min") or None
    hi = manifest.get("label_max") or None
    return ModelBundle(scaler, flat, features, forest, float(lo) if lo else None, float(hi) if hi else None)


def scaler_from_params(params, model_id: int) -> Scaler:
    """A scaler from a saved-statistics table (``model_id, column_name, mean, scale``).

    The table holds one row per column and model (24 rows per model reach the driver).
    """
    rows = (
        params.filter(F.col("model_id") == model_id)
        .select("column_name", "mean", "scale")
        .dropDuplicates(["column_name"])
        .collect()
    )
    return Scaler(tuple((r["column_name"], r["mean"], r["scale"]) for r in rows))
