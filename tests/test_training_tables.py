"""Training-data queries (scaler, flat sensors, window features, split) against DuckDB."""

from __future__ import annotations

import pytest

from fleetwear.plans import training
from tests.oracle import assert_same, duck

CASES = [
    (training.fit_scaler, training.FIT_SCALER_SQL),
    (training.apply_scaler, training.APPLY_SCALER_SQL),
    (training.sensor_stddev, training.SENSOR_STDDEV_SQL),
    (training.flat_sensors, training.FLAT_SENSORS_SQL),
    (training.rolling_profile, training.ROLLING_PROFILE_SQL),
    (training.trend_features, training.TREND_FEATURES_SQL),
    (training.holdout_split, training.HOLDOUT_SPLIT_SQL),
    (training.holdout_split_by_unit, training.HOLDOUT_SPLIT_BY_UNIT_SQL),
    (training.split_counts, training.SPLIT_COUNTS_SQL),
]


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, request, which, query, sql):
    folder = request.getfixturevalue(which)
    assert_same(query(spark, folder), duck(folder), sql, rel=1e-7, abs_=1e-7)


def test_flat_sensors_are_the_constant_six(spark, sf001):
    names = sorted(r["sensor"] for r in training.flat_sensors(spark, sf001).collect())
    assert names == sorted(["s1", "s5", "s10", "s16", "s18", "s19"])


def test_split_is_disjoint_and_complete(spark, sf001):
    feats = training.training_features(spark, sf001)
    split = training.holdout_split(spark, sf001)
    assert split.count() == feats.count() == split.select("unit", "time").distinct().count()
    by_unit = training.holdout_split_by_unit(spark, sf001)
    assert by_unit.groupBy("unit").agg({"split": "count"}).count() == by_unit.select("unit").distinct().count()
    assert by_unit.select("unit", "split").distinct().count() == by_unit.select("unit").distinct().count()
