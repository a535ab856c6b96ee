"""Random-forest regression of remaining useful life.

The forest averages regression trees grown on bootstrap samples. Training goes level by level. Feature
values are first replaced by their bins, one byte each. For each level, tasks sum rows and labels by
node, feature and bin; the sums of a node meet in a shuffle, where its best split is chosen. What a
task sends does not depend on its number of rows, so rows are cut into few large parts, and where
there are fewer parts than tasks, the tasks share out the trees instead.

How often a tree draws a row follows from a hash of the row's keys, and sums of whole labels are exact.
The same rows therefore give the same forest however they are stored and dealt out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetwear.session import stage_table

VECTOR = "features"

# Small inputs are shared out among a task for every ROWS_PER_PARTITION rows, up to FEW_PARTITIONS; more
# tasks follow only where each would otherwise hold more than MOST_ROWS rows.
ROWS_PER_PARTITION = 5000
FEW_PARTITIONS = 12
MOST_ROWS = 1_000_000
# Thresholds are quantiles of about so many rows, chosen by a hash of their keys. Trees learn from all rows.
THRESHOLD_ROWS = 20_000
# Rows whose histograms are summed at once, and nodes whose splits are chosen at once.
SLICE_ROWS = 1 << 16
NODES_PER_GROUP = 16
# Chance of a row to be drawn at most 0, 1, 2, ... times by a tree (Poisson with mean 1).
DRAWN_AT_MOST = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])


@dataclass(frozen=True)
class ForestParams:
    """Forest settings. The tree count and seed match the classic setup (100 trees, seed 42);
    depth, bins and the per-split feature share bound the cost of each tree."""

    num_trees: int = 100
    max_depth: int = 8
    max_bins: int = 32
    # Features that each split chooses from: 'all', 'onethird' or 'sqrt'.
    feature_subset: str = "all"
    seed: int = 42
    min_instances_per_node: int = 1


@dataclass(frozen=True)
class Forest:
    """Complete binary trees, one row of each array for a tree.

    The children of node ``i`` are ``2i + 1`` (values up to the threshold) and ``2i + 2``. A node that
    was not split sends all rows to the left. ``values`` holds the predictions of the last level.
    """

    features: np.ndarray
    thresholds: np.ndarray
    values: np.ndarray
    # How much each feature's splits lowered the squared error, by tree.
    gains: np.ndarray

    def as_frame(self, spark: SparkSession) -> DataFrame:
        """A row for each tree."""
        parts = zip(self.features, self.thresholds, self.values, self.gains)
        rows = [(tree, *(part.tolist() for part in arrays)) for tree, arrays in enumerate(parts)]
        return spark.createDataFrame(
            rows, "tree int, features array<int>, thresholds array<double>, values array<double>, gains array<double>"
        )

    @staticmethod
    def from_frame(trees: DataFrame) -> Forest:
        rows = trees.orderBy("tree").collect()
        return Forest(*(np.array([r[c] for r in rows]) for c in ("features", "thresholds", "values", "gains")))

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """The average of all trees for a matrix of feature values."""
        total, each = np.zeros(len(rows)), np.arange(len(rows))
        first_leaf = self.features.shape[1]
        for features, thresholds, values in zip(self.features, self.thresholds, self.values):
            node = np.zeros(len(rows), dtype=np.int64)
            while len(node) and node[0] < first_leaf:
                node = 2 * node + 1 + (rows[each, features[node]] > thresholds[node])
            total += values[node - first_leaf]
        return total / len(self.features)


def assemble(df: DataFrame, features: list[str], output: str = VECTOR) -> DataFrame:
    """Add a vector column of ``features`` in the given (model) order."""
    return VectorAssembler(inputCols=list(features), outputCol=output, handleInvalid="error").transform(df)


def layout_partitions(rows: int) -> int:
    """Tasks that share the work on a forest for a number of training rows."""
    return max(1, min(-(-rows // ROWS_PER_PARTITION), FEW_PARTITIONS), -(-rows // MOST_ROWS))


def _thresholds(values: np.ndarray, bins: int) -> np.ndarray:
    """Borders between at most ``bins`` bins with about as many of the values each."""
    distinct, counts = np.unique(values, return_counts=True)
    last = np.arange(len(distinct) - 1)
    if len(distinct) > bins:
        last = np.unique(np.searchsorted(np.cumsum(counts), len(values) * np.arange(1, bins) / bins))
        last = last[last < len(distinct) - 1]
    return (distinct[last] + distinct[last + 1]) / 2


def _draws(rows: np.ndarray, tree: int) -> np.ndarray:
    """How often a tree draws each row, from the hashes of the rows."""
    x = rows + np.uint64((tree + 1) * 0x9E3779B97F4A7C15 % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return np.searchsorted(DRAWN_AT_MOST, (x >> np.uint64(11)) * 2.0**-53, side="right").astype(np.float64)


def _compact(values: np.ndarray) -> tuple[str, bytes]:
    """Numbers in the smallest type that holds them exactly, with its name."""
    if (values == np.floor(values)).all() and values.max() < 2**53:
        values = values.astype(np.min_scalar_type(int(values.max())))
    return values.dtype.str, values.tobytes()


def _binned(rows: DataFrame, thresholds: list[np.ndarray], parts: int) -> DataFrame:
    """Blocks of rows: ``ids`` and ``labels``, and ``bins`` with a byte for each value, feature by feature."""

    def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = batch.iloc[:, 2:].to_numpy(dtype=np.float64)
            if np.isnan(values).any():
                raise ValueError("training rows lack feature values")
            bins = [np.searchsorted(borders, column).astype(np.uint8) for borders, column in zip(thresholds, values.T)]
            ids, labels = batch["_row"].to_numpy(), batch["_label"].to_numpy()
            yield pd.DataFrame({"ids": [ids.tobytes()], "labels": [labels.tobytes()], "bins": [np.array(bins).tobytes()]})

    return rows.mapInPandas(work, "ids binary, labels binary, bins binary").repartition(parts)


class _Level:
    """Histograms and splits of all nodes of one level, for trees that are grown down to it."""

    def __init__(self, features: np.ndarray, borders: np.ndarray, level: int, width: int, low: float, high: float, params: ForestParams):
        # For each tree and node above: the feature of its split and the last bin that goes left.
        self.features, self.borders = features, borders
        self.level, self.width, self.low, self.high, self.params = level, width, low, high, params
        self.group = min(NODES_PER_GROUP, 1 << level)

    def nodes(self, tree: int, bins: np.ndarray) -> np.ndarray:
        """The node of each row, counted from the first of the level."""
        node, each = np.zeros(bins.shape[1], dtype=np.int64), np.arange(bins.shape[1])
        for _ in range(self.level):
            node = 2 * node + 1 + (bins[self.features[tree, node], each] > self.borders[tree, node])
        return node - ((1 << self.level) - 1)

    def histogram(self, tree: int, ids: np.ndarray, labels: np.ndarray, bins: np.ndarray) -> np.ndarray:
        """Rows drawn and their labels above the lowest one, by feature, node and bin."""
        size = self.params.max_bins << self.level
        total = np.zeros((2, self.width, size))
        for at in range(0, len(ids), SLICE_ROWS):
            here = slice(at, at + SLICE_ROWS)
            drawn, some = _draws(ids[here], tree), bins[:, here]
            start = self.nodes(tree, some) * self.params.max_bins
            # One sum holds both figures: rows as multiples of a unit that no sum of labels reaches.
            unit = 2.0 ** math.ceil(math.log2(drawn.sum() * (self.high - self.low) + 2))
            weights, place = drawn * (labels[here] - self.low + unit), np.empty_like(start)
            for feature, column in enumerate(some):
                both = np.bincount(np.add(start, column, out=place), weights, size)
                rows = np.floor(both / unit)
                total[0, feature] += rows
                total[1, feature] += both - rows * unit
        return total

    def sums(self, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Histograms of a part of the rows for a share of the trees, by groups of nodes."""
        blocks = pd.concat([pd.DataFrame(columns=["share", "shares", "ids", "labels", "bins"]), *batches])
        for (share, shares), mine in blocks.groupby(["share", "shares"]):
            ids, labels = (np.frombuffer(b"".join(mine[c]), dtype=kind) for c, kind in (("ids", np.uint64), ("labels", np.float64)))
            bins = np.concatenate([np.frombuffer(b, dtype=np.uint8).reshape(self.width, -1) for b in mine["bins"]], axis=1)
            for tree in range(share, self.params.num_trees, shares):
                found = self.histogram(tree, ids, labels, bins).reshape(2, self.width, -1, self.group * self.params.max_bins)
                rows = []
                for place in range(found.shape[2]):
                    if found[0, 0, place].any():
                        counts, sums = (_compact(x) for x in found[:, :, place])
                        rows.append((tree, place, *counts, *sums))
                yield pd.DataFrame(rows, columns=["tree", "place", "count_type", "counts", "sum_type", "sums"])

    def splits(self, parts: pd.DataFrame) -> pd.DataFrame:
        """The best split of each node of a group, and the labels on both of its sides."""
        tree, place = int(parts["tree"].iloc[0]), int(parts["place"].iloc[0])
        counts, sums = (
            sum(np.frombuffer(raw, dtype=kind).astype(np.float64) for kind, raw in zip(parts[a], parts[b]))
            .reshape(self.width, self.group, -1).transpose(1, 0, 2)
            for a, b in (("count_type", "counts"), ("sum_type", "sums"))
        )
        left, left_sum = counts.cumsum(axis=2), sums.cumsum(axis=2)
        rows, total = left[:, :1, -1:], left_sum[:, :1, -1:]
        right, right_sum = rows - left, total - left_sum
        least = max(1, self.params.min_instances_per_node)
        with np.errstate(divide="ignore", invalid="ignore"):
            gain = left_sum**2 / left + right_sum**2 / right - total**2 / rows
        gain[~((left >= least) & (right >= least))] = 0
        found = []
        for k in np.flatnonzero(rows[:, 0, 0]):
            node = place * self.group + int(k)
            open_features = self._open_features(tree, node)
            feature, border = np.unravel_index(np.argmax(gain[k][open_features]), (len(open_features), gain.shape[2]))
            feature = int(open_features[feature])
            best = gain[k, feature, border]
            # Below this the gain is rounding error.
            if best <= 1e-12 * total[k, 0, 0] ** 2 / rows[k, 0, 0]:
                mean = self.low + total[k, 0, 0] / rows[k, 0, 0]
                found.append((tree, node, 0, self.params.max_bins, 0.0, mean, mean))
                continue
            means = left_sum[k, feature, border] / left[k, feature, border], right_sum[k, feature, border] / right[k, feature, border]
            found.append((tree, node, feature, int(border), best, *(self.low + m for m in means)))
        return pd.DataFrame(found, columns=["tree", "node", "feature", "border", "gain", "left_mean", "right_mean"])

    def _open_features(self, tree: int, node: int) -> np.ndarray:
        """The features that a node's split chooses from."""
        share = {"all": self.width, "onethird": -(-self.width // 3), "sqrt": math.ceil(math.sqrt(self.width))}[self.params.feature_subset]
        if share == self.width:
            return np.arange(self.width)
        return np.sort(np.random.default_rng([self.params.seed, self.level, tree, node]).permutation(self.width)[:share])


def node_sums(blocks: DataFrame, shares: int, level: _Level) -> DataFrame:
    """Histograms of groups of nodes, one row for each part of the rows; ``shares`` tasks share its trees."""
    shared = [blocks.select(F.lit(k).alias("share"), F.lit(shares).alias("shares"), "ids", "labels", "bins") for k in range(shares)]
    return reduce(DataFrame.union, shared).mapInPandas(
        level.sums, "tree int, place int, count_type string, counts binary, sum_type string, sums binary"
    )


def best_splits(sums: DataFrame, level: _Level) -> pd.DataFrame:
    """The best split of every node of a level (a few numbers for each node)."""
    return sums.groupBy("tree", "place").applyInPandas(
        lambda parts: level.splits(parts),
        "tree int, node int, feature int, border int, gain double, left_mean double, right_mean double",
    ).toPandas()


def train_forest(train: DataFrame, features: list[str], label: str, keys: list[str],
                 params: ForestParams = ForestParams()) -> Forest:
    """Fit the forest on ``train`` (keys, label and feature columns)."""
    if not 2 <= params.max_bins <= 255:
        raise ValueError("max_bins must be from 2 to 255")
    row = F.xxhash64(F.lit(params.seed), *keys)
    rows = train.select(row.alias("_row"), F.col(label).cast("double").alias("_label"), *features)
    n, low, high = rows.agg(F.count("_label"), F.min("_label"), F.max("_label")).first()
    if not n:
        raise ValueError("there are no training rows")
    sample = rows.filter(F.pmod("_row", F.lit(max(1, n // THRESHOLD_ROWS))) == 0).select(*features).toPandas()
    thresholds = [_thresholds(sample[f].to_numpy(), params.max_bins) for f in features]
    # A constant feature offers no split.
    used = [i for i, borders in enumerate(thresholds) if len(borders)] or [0]
    parts = -(-n // MOST_ROWS)
    narrow = rows.select("_row", "_label", *[features[i] for i in used])
    blocks = stage_table(_binned(narrow, [thresholds[i] for i in used], parts), "binned-rows")

    inner = (1 << params.max_depth) - 1
    feature = np.zeros((params.num_trees, inner), dtype=np.int64)
    border = np.full((params.num_trees, inner), params.max_bins, dtype=np.int64)
    gains = np.zeros((params.num_trees, len(features)))
    means = np.full((params.num_trees, 1), low)
    for depth in range(params.max_depth):
        level = _Level(feature, border, depth, len(used), low, high, params)
        found = best_splits(node_sums(blocks, -(-layout_partitions(n) // parts), level), level)
        tree, node = found["tree"].to_numpy(), found["node"].to_numpy()
        feature[tree, node + (1 << depth) - 1] = found["feature"]
        border[tree, node + (1 << depth) - 1] = found["border"]
        np.add.at(gains, (tree, np.array(used)[found["feature"]]), found["gain"])
        # Nodes without rows are never reached.
        means = np.repeat(means, 2, axis=1)
        means[tree, 2 * node], means[tree, 2 * node + 1] = found["left_mean"], found["right_mean"]
    values = np.full((len(used), params.max_bins + 1), np.inf)
    for k, i in enumerate(used):
        values[k, : len(thresholds[i])] = thresholds[i]
    return Forest(np.array(used)[feature], values[feature, border], means, gains)


def predict(model: Forest, df: DataFrame, features: list[str], output: str = "predicted_rul") -> DataFrame:
    """Add the forest's prediction (average over its trees) as ``output``."""

    @F.pandas_udf("double")
    def average(rows: pd.DataFrame) -> pd.Series:
        return pd.Series(model.predict(rows.to_numpy(dtype=np.float64)))

    return df.withColumn(output, average(F.struct(*features)))


def importances(spark: SparkSession, model: Forest, features: list[str]) -> DataFrame:
    """Impurity-based importance per feature (``feature, importance``), summing to 1."""
    total = model.gains.sum(axis=1, keepdims=True)
    weights = np.divide(model.gains, total, out=np.zeros_like(model.gains), where=total > 0).sum(axis=0)
    weights = weights / (weights.sum() or 1)
    schema = T.StructType([T.StructField("feature", T.StringType()), T.StructField("importance", T.DoubleType())])
    return spark.createDataFrame([(f, float(w)) for f, w in zip(features, weights)], schema)
