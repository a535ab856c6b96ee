"""Seeded, partitioning-independent holdout split.

A row goes to the test side when the first 8 hex digits of md5('seed:unit:time') (or
md5('seed:unit') to hold out whole engines), read as an unsigned integer, fall below
``test_fraction * 2^32``. Unlike a random split, the result never depends on how the data is
partitioned, and it needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwear.functions import split_bucket

SPLIT = "split"


def holdout_split(df: DataFrame, test_fraction: float = 0.2, seed: int = 42, by: str = "row",
                  unit: str = "unit", time: str = "time") -> DataFrame:
    """Add ``split`` = 'test' or 'train'; ``by`` is 'row' (unit and cycle) or 'unit'."""
    if by not in ("row", "unit"):
        raise ValueError("by must be 'row' or 'unit'")
    parts = [F.lit(seed), F.col(unit)] + ([F.col(time)] if by == "row" else [])
    threshold = F.lit(float(test_fraction) * 2.0**32)
    return df.withColumn(SPLIT, F.when(split_bucket(*parts) < threshold, "test").otherwise("train"))


def split_counts(split: DataFrame) -> DataFrame:
    """Row count of each side present: ``split, rows``."""
    return split.groupBy(SPLIT).agg(F.count(F.lit(1)).alias("rows"))
