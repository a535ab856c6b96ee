"""Streams process arriving files incrementally and survive a restart without loss or repeats."""

from __future__ import annotations

import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from fleetwear.operators.cleaning import clean_histories
from fleetwear.plans import curation
from fleetwear.streaming import ingest


def same_rows(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def split_into_files(df, folder, parts, column):
    """Write ``df`` as ``parts`` Parquet files in arrival order of ``column``; returns their paths."""
    ordered = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(column)))
    paths = []
    for i in range(1, parts + 1):
        path = f"{folder}/part{i}"
        ordered.filter(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def test_ingest_stream_restarts_without_loss(spark, odd):
    raw = spark.read.parquet(f"{odd}/run_histories.parquet")
    staging = tempfile.mkdtemp(prefix="run-")
    parts = split_into_files(raw, staging, 3, "logged_at")
    source = tempfile.mkdtemp(prefix="run-")
    run = tempfile.mkdtemp(prefix="run-")
    for p in parts[:2]:
        spark.read.parquet(p).write.mode("append").parquet(source)
    q = ingest.start_ingest(spark, source, f"{run}/store", f"{run}/ckpt", files_per_trigger=1)
    q.awaitTermination()
    spark.read.parquet(parts[2]).write.mode("append").parquet(source)
    q = ingest.start_ingest(spark, source, f"{run}/store", f"{run}/ckpt", files_per_trigger=1)
    q.awaitTermination()
    assert same_rows(curation.curated(spark, f"{run}/store"), clean_histories(raw))
