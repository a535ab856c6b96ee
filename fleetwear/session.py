"""Session helpers: recommended settings and the shared work folder.

Jobs that cut lineage or keep state (checkpoints, model bundles, incremental tables) write
below the folder the cluster names in ``spark.checkpoint.dir``. That folder must be on
shared storage on a cluster; only a local session may fall back to a fresh temporary one.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution (runtime coalescing, skew-join splitting,
# broadcast conversion) and UTC timestamps.
RECOMMENDED_CONF = {
    # Feature plans project about a hundred aliased window columns; inferring constraints
    # through that many aliases costs minutes of planning for no benefit.
    "spark.sql.constraintPropagation.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str | None = None, app_name: str = "fleetwear", conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings (for command-line jobs)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, "spark.ui.enabled": "false", **(conf or {})}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def prefer_fast_planning(spark: SparkSession) -> None:
    """Turn off constraint inference, which stalls planning of the wide feature tables."""
    spark.conf.set("spark.sql.constraintPropagation.enabled", "false")


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder, taking it from the session's ``spark.checkpoint.dir``.

    A local session without the setting gets a fresh temporary folder; a cluster session
    without it is an error, because machine-local folders are not shared by executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return os.path.dirname(current.rstrip("/")) if _looks_like_run_subdir(current) else current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running fleetwear jobs")
    folder = tempfile.mkdtemp(prefix="fleetwear-ckpt-")
    sc.setCheckpointDir(folder)
    return folder


def _looks_like_run_subdir(path: str) -> bool:
    # SparkContext.setCheckpointDir appends a random UUID folder to the configured root.
    tail = path.rstrip("/").rsplit("/", 1)[-1]
    try:
        uuid.UUID(tail)
        return True
    except ValueError:
        return False


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder below the shared checkpoint root for this library's tables and models."""
    root = ensure_checkpoint_dir(spark)
    return "/".join([root.rstrip("/"), "fleetwear", *parts])


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder for one run of a job (never reused, never cleared)."""
    return work_dir(spark, "runs", f"{name}-{uuid.uuid4().hex[:12]}")


def stage_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet into a fresh run folder and read it back.

    Later steps start from the written files: they survive lost executors, keep lineage short
    and read only the columns they use.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
