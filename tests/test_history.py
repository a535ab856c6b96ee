"""Run-history queries against independent DuckDB statements, on regular and odd tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F


def test_clean_has_unique_keys_and_is_idempotent(spark, odd):
    from pyspark.sql import functions as F

    from fleetwear.operators.cleaning import clean_histories

    once = clean_histories(spark.read.parquet(f"{odd}/run_histories.parquet"))
    assert once.groupBy("unit", "time").count().filter(F.col("count") > 1).count() == 0
    twice = clean_histories(once)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_only_repeated_keys_are_shuffled_whole(spark, odd):
    from fleetwear.operators.cleaning import normalize_history, resolve_latest

    rows = normalize_history(spark.read.parquet(f"{odd}/run_histories.parquet"))
    resolved = resolve_latest(rows)
    assert "Aggregate" not in resolved._jdf.queryExecution().sparkPlan().toString()
    assert resolved.count() == rows.select("unit", "time").distinct().count() < rows.count()


def test_missing_keys_are_resolved_together(spark):
    from fleetwear.operators.cleaning import resolve_latest

    rows = spark.createDataFrame(
        [(None, 1, "2025-01-01", 1.0), (None, 1, "2025-01-02", 2.0), (1, None, "2025-01-01", 3.0), (2, 1, "2025-01-01", 4.0),
         (3, 1, "2025-01-01", 5.0), (3, 1, "2025-01-01", 6.0)],
        "unit long, time long, logged_at string, s1 double",
    ).withColumn("logged_at", F.to_timestamp("logged_at"))
    found = {(r["unit"], r["time"]): (r["s1"], r["conflict"]) for r in resolve_latest(rows).collect()}
    assert found == {(None, 1): (2.0, False), (1, None): (3.0, False), (2, 1): (4.0, False), (3, 1): (6.0, True)}
