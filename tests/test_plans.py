"""Physical-plan checks: JVM-only feature plans, chunked window keys, pruned scans."""

from __future__ import annotations

import re

from fleetwear.plans import training


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_plan_has_no_python_and_windows_by_chunk(spark, sf001):
    data = training.prepare_training_data(spark, sf001)
    from fleetwear.operators.features import build_features

    plan = plan_text(build_features(data.scaled, data.flat, carry=["rul"]))
    assert "Python" not in plan and "ArrowEval" not in plan
    # The window computing the rolling statistics runs per (unit, chunk); windows keyed by
    # unit alone only touch chunk tails (a few rows per chunk).
    rolling = [line for line in plan.splitlines() if "Window [" in line and "avg(" in line]
    assert rolling, plan[:2000]
    assert all("_chunk" in line.split("], [", 1)[1] for line in rolling)
