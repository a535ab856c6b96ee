"""Joins against tables that are expected to be small, broadcast only behind a check of their size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwear.session import new_run_dir

# Stored size up to which a table is broadcast. In memory it may take some ten times as much.
BROADCAST_MAX_BYTES = 16 << 20


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner", max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Join ``big`` with a table expected to be small.

    The small side is written first, so its true size is known. Up to ``max_bytes`` it is broadcast
    and ``big`` is not shuffled. Beyond that both sides are shuffled, and adaptive execution splits
    skewed keys. Nothing stays cached, so a later call sees the input files of its own time.
    """
    spark = small.sparkSession
    path = new_run_dir(spark, "small-side")
    small.write.parquet(path)
    stored = spark.read.format("binaryFile").load(path).agg(F.sum("length")).first()[0] or 0
    small = spark.read.schema(small.schema).parquet(path)
    return big.join(F.broadcast(small) if stored <= max_bytes else small, on, how)
