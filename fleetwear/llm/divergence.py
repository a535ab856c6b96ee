"""Audit of how far the sources of a language differ in their words.

For every pair of sources of a language the smoothed shares of all kept terms are compared, and
for every source the terms are listed that it uses more than the language as a whole.

Method: terms are counted where the texts lie, so only counts are shuffled. The comparison is a
cube of (source block, source block, term block). Each count is copied to the cells that need it,
each cell compares its two blocks of sources over its block of terms, and the partial results are
added along the terms. A cell's size is bounded however many sources and terms there are. Most
terms are missing in most sources; cells only hold those that occur, and what the others contribute
follows from their number.

Shares are whole numbers, ``1 + floor(scale * (count + 5) / (total + 5 * terms))``, so all sums are exact.

Defined results for odd rows: a null text, language or source is the empty text; a source without
terms is compared like any other; repeated rows count each; an empty table gives an empty result.
Other columns are ignored.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetwear.llm.texts import filled, read_table
from fleetwear.operators.joins import join_small
from fleetwear.operators.ranking import ranked
from fleetwear.session import stage_table

MIN_DOCUMENTS = 30
TOP_TERMS = 50
SCALE = 1_000_000_000
GROUP = ["lang", "source"]
# Distinct terms that a task counts before it hands its counts on.
MAX_TASK_TERMS = 700_000
# Sources and terms in a block of the cube.
SOURCES_PER_BLOCK = 64
TERMS_PER_BLOCK = 8192

# Terms are runs of letters and of characters beyond ASCII; A-Z count as a-z.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def count_terms(docs: DataFrame) -> DataFrame:
    """``lang, source, term, n, docs``: occurrences of each term and documents that hold it."""
    columns = [*GROUP, "term", "n", "docs"]

    def rows(counts: dict[tuple[str, str], tuple[Counter, Counter]]) -> pa.Table:
        parts = []
        for (lang, source), (all_, held) in counts.items():
            numbers = [np.fromiter(n, np.int64, len(all_)) for n in (all_.values(), map(held.__getitem__, all_))]
            group = [pa.repeat(pa.scalar(name, pa.string()), len(all_)) for name in (lang, source)]
            parts.append(pa.table([*group, pa.array(list(all_), pa.binary()).cast(pa.string()), *numbers], names=columns))
        return pa.concat_tables(parts).combine_chunks()

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[tuple[str, str], tuple[Counter, Counter]] = {}
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            for lang, source, text in zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), texts.to_pylist()):
                terms = text.translate(_FOLD).split()
                all_, held = counts.setdefault((lang, source), (Counter(), Counter()))
                all_.update(terms)
                held.update(set(terms))
            if sum(len(a) for a, _ in counts.values()) > MAX_TASK_TERMS:
                yield from rows(counts).to_batches()
                counts = {}
        if counts:
            yield from rows(counts).to_batches()

    source = docs.select(*[filled(c).alias(c) for c in (*GROUP, "text")])
    found = source.mapInArrow(work, "lang string, source string, term string, n long, docs long")
    return found.groupBy(*GROUP, "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _share(count: Column, total: Column, terms: Column) -> Column:
    """The smoothed share of a term; products are decimals, since they may not fit a bigint."""
    product = (count + 5).cast("decimal(20,0)") * F.lit(SCALE).cast("decimal(10,0)")
    divisor = (total + 5 * terms).cast("decimal(20,0)")
    return F.when(terms > 0, 1 + F.call_function("div", product, F.greatest(divisor, F.lit(1).cast("decimal(20,0)")))).otherwise(0)


def _blocks(own: Column, blocks: Column) -> Column:
    """The pairs of source blocks that a block takes part in, the lower one first."""
    return F.transform(
        F.sequence(F.lit(0).cast("long"), blocks - 1),
        lambda other: F.struct(F.least(own, other).alias("left"), F.greatest(own, other).alias("right")),
    )


CELL = ["lang", "left", "right", "terms"]


def compare_cell(cell: pd.DataFrame) -> pd.DataFrame:
    """Partial differences between the sources of two blocks over one block of terms.

    A row without a term stands for a source as such; every cell of its block has one. In the first
    block of terms, all terms count as missing in both sources; each cell then corrects that for the
    terms that it holds.
    """
    names, source = np.unique(cell["source"].to_numpy(dtype=object).astype(str), return_inverse=True)
    absent = np.zeros(len(names), dtype=np.int64)
    absent[source] = cell["absent"].to_numpy()
    block = np.zeros(len(names), dtype=np.int64)
    block[source] = cell["block"].to_numpy()
    heads = cell["term"].isna().to_numpy()
    terms, term = np.unique(cell["term"].to_numpy()[~heads].astype(np.int64), return_inverse=True)
    shares = np.repeat(absent[:, None], len(terms), axis=1)
    shares[source[~heads], term] = cell["share"].to_numpy()[~heads]
    everywhere = int(cell["kept"].iloc[0]) if cell["terms"].iloc[0] == 0 else 0
    left, right = int(cell["left"].iloc[0]), int(cell["right"].iloc[0])
    rows = []
    for i in np.flatnonzero(block == left):
        others = np.flatnonzero(block == right)
        others = others[others > i] if left == right else others
        base = np.abs(absent[others] - absent[i])
        total = np.abs(shares[others] - shares[i]).sum(axis=1) + base * (everywhere - len(terms))
        rows += [(cell["lang"].iloc[0], str(names[i]), str(names[j]), int(v)) for j, v in zip(others, total)]
    return pd.DataFrame(rows, columns=[*GROUP, "item", "value"], dtype=object)


def source_pairs(groups: DataFrame, counts: DataFrame) -> DataFrame:
    """``lang, source, item, value`` for each source and each other source of its language.

    ``groups``: ``lang, source`` with the ``total`` of its counts, the ``kept`` terms and the number of
    ``sources`` of its language. ``counts``: these and ``term, n``.
    """
    absent = _share(F.lit(0), F.col("total"), F.col("kept")).alias("absent")
    blocks = F.ceil(F.col("sources") / SOURCES_PER_BLOCK)
    own = F.pmod(F.xxhash64("source"), blocks)
    share = _share(F.col("n"), F.col("total"), F.col("kept"))
    slices = F.ceil(F.col("kept") / TERMS_PER_BLOCK)
    rows = counts.select(*GROUP, "term", "kept", absent, share.alias("share"), own.alias("block"), blocks.alias("_blocks"),
                         F.pmod(F.xxhash64("term"), slices).alias("terms"))
    none = F.lit(None).cast("long")
    heads = groups.select(*GROUP, none.alias("term"), "kept", absent, none.alias("share"), own.alias("block"),
                          blocks.alias("_blocks"), F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(slices - 1, F.lit(0)))).alias("terms"))
    cells = rows.unionByName(heads).withColumn("_cell", F.explode(_blocks(F.col("block"), F.col("_blocks"))))
    cells = cells.select("lang", "_cell.*", "terms", "source", "block", "term", "kept", "absent", "share")
    partial = cells.groupBy(*CELL).applyInPandas(compare_cell, "lang string, source string, item string, value long")
    found = stage_table(partial.groupBy(*GROUP, "item").agg(F.sum("value").alias("value")), "source-pairs")
    return found.union(found.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value"))


def audit_sources(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """``lang, source, part, item, value, rank``: all pairs of sources, and each source's own terms."""
    counted = stage_table(count_terms(docs), "term-counts")
    by_lang = counted.groupBy("lang", "term").agg(F.sum("docs").alias("_docs"), F.sum("n").alias("lang_n"))
    kept = by_lang.filter(F.col("_docs") >= min_documents).withColumn("id", F.monotonically_increasing_id())
    kept = stage_table(kept.select("lang", "term", "id", "lang_n"), "kept-terms")
    counts = stage_table(join_small(counted.drop("docs"), kept, ["lang", "term"]), "kept-counts")

    sizes = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("kept"), F.sum("lang_n").alias("lang_total"))
    totals = counts.groupBy(*GROUP).agg(F.sum("n").alias("total"))
    groups = docs.select(*[filled(c).alias(c) for c in GROUP]).distinct()
    sources = groups.groupBy("lang").agg(F.count(F.lit(1)).alias("sources"))
    groups = join_small(join_small(groups, totals, GROUP, "left"), sources, "lang")
    groups = stage_table(join_small(groups, sizes, "lang", "left").na.fill(0, ["total", "kept", "lang_total"]), "sources")

    counts = join_small(counts, groups, GROUP)
    pairs = source_pairs(groups, counts.select(*GROUP, F.col("id").alias("term"), "n", "total", "kept", "sources"))
    pairs = ranked(pairs, GROUP, [F.desc("value"), "item"]).select(*GROUP, F.lit("pair").alias("part"), "item", "value", "rank")

    more = _share(F.col("n"), F.col("total"), F.col("kept")) - _share(F.col("lang_n"), F.col("lang_total"), F.col("kept"))
    own = counts.select(*GROUP, F.lit("term").alias("part"), F.col("term").alias("item"), more.alias("value")).filter("value > 0")
    place = F.row_number().over(Window.partitionBy(*GROUP).orderBy(F.desc("value"), "item"))
    own = own.withColumn("rank", place).filter(F.col("rank") <= top_terms)
    return pairs.union(own).withColumns({"value": F.col("value").cast("long"), "rank": F.col("rank").cast("int")})


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the sources of every language over all rows of ``documents``."""
    return audit_sources(read_table(spark, folder, "documents").select(*GROUP, "text"))
