"""Evaluation and report queries against independent DuckDB statements."""

from __future__ import annotations

import pytest

from fleetwear.plans import evaluation


def test_approx_density_within_tolerance(spark, sf001):
    from pyspark.sql import functions as F

    exact = evaluation.residual_density(spark, sf001)
    approx = evaluation.residual_density_approx(spark, sf001)
    peak = exact.groupBy("model_id").agg(F.max("density").alias("peak"))
    joined = exact.alias("e").join(approx.alias("a"), ["model_id", "point"]).join(peak, "model_id")
    assert joined.count() == exact.count() == approx.count()
    worst = joined.agg(F.max(F.abs(F.col("e.density") - F.col("a.density")) / F.col("peak"))).first()[0]
    assert worst <= 0.01
    assert joined.filter(F.abs(F.col("e.x") - F.col("a.x")) > 1e-9).count() == 0
