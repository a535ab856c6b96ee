"""Mixing of sources to target weights within a token budget.

Sources are the leaves of a tree (domain, language, source). The token budget is handed down
from the root: each node splits what it gets among its children in proportion to their
weights. A child can take no more than its tokens times the allowed epochs; what it cannot
take goes to its siblings, and only what all siblings together cannot take stays with the
ancestors, whose own siblings then share it. Each leaf fills its budget with whole epochs of
its documents and the first documents of one more epoch, in an order seeded for that epoch.

Texts are never moved: leaves get a cutoff in the seeded order, and each document compares
itself with the cutoff of its leaf.

Defined results for odd rows: a null domain, language or source is a value of its own; a null
or empty text has no tokens and follows the cutoff like any other; repeated rows share one
place in the order and are taken or left together; an empty table gives an empty result. Other
columns pass through, whatever their names.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetwear.llm.texts import filled, read_table, word_count
from fleetwear.operators.joins import join_small
from fleetwear.session import stage_table

LEVELS = ["domain", "lang", "source"]
# Documents whose order is settled within one task when a cutoff is searched.
DOCS_PER_SLICE = 1 << 15


@dataclass(frozen=True)
class Mix:
    """Target of a mix.

    ``weights`` maps the path of a node, such as ``("web", "en")``, to its weight among its
    siblings. Other nodes weigh their token count to the power ``smoothing``, which lifts
    small sources. ``total_tokens`` defaults to all tokens there are.
    """

    total_tokens: int | None = None
    weights: dict[tuple[str, ...], float] = field(default_factory=dict)
    smoothing: float = 0.7
    max_epochs: int = 2
    seed: int = 17


def default_domain(source: Column) -> Column:
    """Domain of a source where a table names none: one of four groups, by a hash."""
    return F.concat(F.lit("group"), F.pmod(F.crc32(F.coalesce(source, F.lit(""))), F.lit(4)).cast("string"))


def _weight(mix: Mix, path: list[str]) -> Column:
    weight = F.pow(F.greatest(F.col("_tokens"), F.lit(1)).cast("double"), F.lit(mix.smoothing))
    for names, value in mix.weights.items():
        if len(names) == len(path):
            same = F.lit(True)
            for column, name in zip(path, names):
                same = same & F.col(column).eqNullSafe(F.lit(name))
            weight = F.when(same, F.lit(float(value))).otherwise(weight)
    return weight


def _join_path(left: DataFrame, right: DataFrame, path: list[str]) -> DataFrame:
    """Add the other columns of ``right`` by a path in which null equals null."""
    keyed = lambda df: df.withColumn("_path", F.to_json(F.struct(*path)) if path else F.lit(""))
    return join_small(keyed(left), keyed(right).drop(*path), "_path").drop("_path")


def share_budget(leaves: DataFrame, mix: Mix, levels: list[str] = LEVELS) -> DataFrame:
    """``levels``, ``tokens``, ``docs`` and ``budget`` of each leaf, from its tokens and docs.

    Within a parent, children are filled in order of capacity by weight: a child that cannot
    take its share is filled up, and the rest is shared anew among the children after it.
    """
    spark = leaves.sparkSession
    held = leaves.agg(F.sum("tokens")).first()[0] or 0
    total = min(mix.total_tokens if mix.total_tokens is not None else held, held * mix.max_epochs)
    parents = spark.range(1).select(F.lit(float(total)).alias("_budget"))
    for depth in range(1, len(levels) + 1):
        path, above = levels[:depth], levels[: depth - 1]
        nodes = leaves.groupBy(*path).agg(F.sum("tokens").alias("_tokens"))
        nodes = nodes.withColumn("_capacity", F.col("_tokens").cast("double") * mix.max_epochs)
        nodes = nodes.withColumn("_weight", F.greatest(_weight(mix, path), F.lit(1e-9)))
        nodes = _join_path(nodes, parents.withColumnRenamed("_budget", "_given"), above)
        siblings = Window.partitionBy(*above) if above else Window.partitionBy(F.lit(0))
        order = siblings.orderBy(F.col("_capacity") / F.col("_weight"), levels[depth - 1])
        before = F.coalesce(F.sum("_capacity").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        left = F.sum("_weight").over(order.rowsBetween(0, Window.unboundedFollowing))
        nodes = nodes.withColumn("_share", (F.col("_given") - before) / left)
        full = F.col("_capacity") <= F.col("_share") * F.col("_weight")
        common = F.max(F.when(~full, F.col("_share"))).over(siblings)
        budget = F.when(full, F.col("_capacity")).otherwise(common * F.col("_weight"))
        parents = nodes.select(*path, F.greatest(budget, F.lit(0.0)).alias("_budget"))
    # Rounding up to a thousandth of a token undoes the error of the divisions.
    return _join_path(leaves, parents, levels).withColumn("budget", F.floor(F.col("_budget") + 1e-3)).drop("_budget")


def _order_key(doc_id: Column, epoch: Column, seed: int) -> Column:
    return F.xxhash64(doc_id, epoch, F.lit(seed))


def leaf_cutoffs(docs: DataFrame, mix: Mix, levels: list[str] = LEVELS) -> DataFrame:
    """``levels``, ``epochs`` and ``cutoff`` from rows of ``doc_id``, ``levels`` and ``tokens``.

    A document is taken ``epochs`` times, and once more if its key in the order of the last,
    partial epoch is at most ``cutoff``. To find it, each leaf's order is cut into slices;
    only the slice in which the budget runs out is sorted.
    """
    leaves = docs.groupBy(*levels).agg(F.sum("tokens").alias("tokens"), F.count(F.lit(1)).alias("docs"))
    leaves = stage_table(share_budget(stage_table(leaves, "leaves"), mix, levels), "budgets")
    epochs = F.when(F.col("tokens") > 0, F.floor(F.col("budget") / F.col("tokens"))).otherwise(1).cast("int")
    plan = leaves.select(
        *levels,
        epochs.alias("epochs"),
        (F.col("budget") - epochs * F.col("tokens")).alias("_rest"),
        F.ceil(F.col("docs") / DOCS_PER_SLICE).alias("_slices"),
    )
    placed = _join_path(docs.select("doc_id", "tokens", *levels), plan, levels)
    placed = placed.withColumn("key", _order_key(F.col("doc_id"), F.col("epochs"), mix.seed))
    # Slices follow the order of the keys: the top 20 bits, scaled to the number of slices.
    top = F.shiftright("key", 44) + (1 << 19)
    placed = placed.withColumn("_slice", F.floor(top * F.col("_slices") / (1 << 20)))
    slices = placed.groupBy(*levels, "_slice", "_rest").agg(F.sum("tokens").alias("_held"))
    along = Window.partitionBy(*levels).orderBy("_slice")
    slices = slices.withColumn("_end", F.sum("_held").over(along))
    slices = slices.withColumn("_start", F.col("_end") - F.col("_held"))
    last = slices.filter((F.col("_start") <= F.col("_rest")) & (F.col("_end") > F.col("_rest")))
    last = _join_path(placed.drop("_rest"), last.select(*levels, "_slice", "_start", "_rest"), [*levels, "_slice"])
    inside = Window.partitionBy(*levels).orderBy("key").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    last = last.withColumn("_end", F.col("_start") + F.sum("tokens").over(inside))
    # The cutoff lies before the first document that no longer fits.
    over = last.filter(F.col("_end") > F.col("_rest")).groupBy(*levels).agg((F.min("key") - 1).alias("cutoff"))
    return _join_path(plan.select(*levels, "epochs"), over, levels)


def mix_documents(docs: DataFrame, mix: Mix = Mix(), levels: list[str] = LEVELS) -> DataFrame:
    """``row`` (the input row), ``levels``, ``tokens`` and ``copies`` (1 or more) of taken documents.

    A column of ``levels`` that the input lacks is derived: the domain from the source.
    """
    value = lambda c: F.col(c) if c in docs.columns else default_domain(F.col("source"))
    parts = [value(c).alias(c) for c in levels]
    counted = docs.select("doc_id", *parts, word_count(filled("text")).alias("tokens"))
    cutoffs = stage_table(leaf_cutoffs(stage_table(counted, "token-counts"), mix, levels), "cutoffs")
    rows = docs.select(F.struct("*").alias("row"), *parts)
    taken = _join_path(rows, cutoffs, levels)
    more = _order_key(F.col("row.doc_id"), F.col("epochs"), mix.seed) <= F.col("cutoff")
    return taken.select("row", *levels, (F.col("epochs") + more.cast("int")).alias("copies")).filter("copies > 0")


def repeat_to_mix(docs: DataFrame, mix: Mix = Mix()) -> DataFrame:
    """The documents of the mix, each as often as its leaf's epochs ask, columns unchanged."""
    mixed = mix_documents(docs, mix)
    return mixed.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents of ``documents`` the smoothed mix takes, and how many times."""
    docs = read_table(spark, folder, "documents").select("doc_id", "lang", "source", "text")
    return mix_documents(docs).select(F.col("row.doc_id").alias("doc_id"), *LEVELS, "copies")
