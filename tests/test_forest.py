"""The random forest: splits against a brute-force search, repeatable training, and what tasks send."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetwear.operators import forest

NAMES = ["a", "b", "c"]


def training_rows(spark, n):
    rng = np.random.default_rng(3)
    a, b = rng.integers(0, 20, n), rng.normal(size=n)
    label = np.where(a > 12, 300, 100) + np.where(b > 0.5, 40, 0) + rng.integers(0, 5, n)
    rows = [(i, float(a[i]), float(b[i]), 1.0, int(label[i])) for i in range(n)]
    return spark.createDataFrame(rows, "id bigint, a double, b double, c double, y bigint")


def test_first_split_equals_brute_force(spark):
    df = training_rows(spark, 500)
    params = forest.ForestParams(num_trees=3, max_depth=1)
    model = forest.train_forest(df, NAMES, "y", ["id"], params)
    rows = df.withColumn("row", F.xxhash64(F.lit(params.seed), "id")).toPandas()
    for tree in range(3):
        drawn = forest._draws(rows["row"].to_numpy().view(np.uint64), tree)
        best = (np.inf,)
        for name in ("a", "b"):
            for border in forest._thresholds(rows[name].to_numpy(), params.max_bins):
                sides = [(drawn * m, rows["y"]) for m in (rows[name] <= border, rows[name] > border)]
                means = [np.average(y, weights=w) for w, y in sides]
                error = sum((w * (y - m) ** 2).sum() for (w, y), m in zip(sides, means))
                best = min(best, (error, NAMES.index(name), border, *means))
        assert model.features[tree, 0] == best[1] and model.thresholds[tree, 0] == best[2]
        assert model.values[tree] == pytest.approx(best[3:])


def test_same_forest_however_rows_are_dealt_out(spark, monkeypatch):
    df = training_rows(spark, 3000)
    params = forest.ForestParams(num_trees=5, max_depth=6)
    one = forest.train_forest(df.coalesce(1), NAMES, "y", ["id"], params)
    monkeypatch.setattr(forest, "MOST_ROWS", 700)
    many = forest.train_forest(df.repartition(7), NAMES, "y", ["id"], params)
    for part in ("features", "thresholds", "values", "gains"):
        assert np.array_equal(getattr(one, part), getattr(many, part))
    scored = forest.predict(one, df, NAMES).select("y", "predicted_rul").toPandas()
    assert (scored["y"] - scored["predicted_rul"]).abs().mean() < 3
    weights = {r["feature"]: r["importance"] for r in forest.importances(spark, one, NAMES).collect()}
    assert sum(weights.values()) == pytest.approx(1) and weights["c"] == 0 and weights["a"] > weights["b"]


def test_each_node_is_sent_once_by_many_tasks(spark, monkeypatch):
    sent = []

    def counted(blocks, shares, level, sums=forest.node_sums):
        found = sums(blocks, shares, level)
        sent.append((shares, found.count(), found.select("tree", "place").distinct().count()))
        return found

    monkeypatch.setattr(forest, "node_sums", counted)
    monkeypatch.setattr(forest, "ROWS_PER_PARTITION", 500)
    forest.train_forest(training_rows(spark, 3000), NAMES, "y", ["id"], forest.ForestParams(num_trees=12, max_depth=3))
    assert [s[0] for s in sent] == [6, 6, 6]
    assert all(rows == nodes for _, rows, nodes in sent)
