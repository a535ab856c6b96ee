"""Near-duplicate documents by MinHash, confirmed on full shingle sets.

Two documents are linked when their sets of five-word shingles have a Jaccard similarity of
0.75 or more. Linked documents form components, of which the smallest ``doc_id`` is kept.

1. Every text is hashed to its shingle set and a signature of 128 universal-hash minima.
   Documents with equal sets form a class, of which one stands for all.
2. Signatures are cut into 32 bands of four; classes that agree in a band share a bucket. A
   pair at the threshold shares none with a chance of about 5 in a million.
3. In each bucket every member is compared with the member that meets most others. That is one
   comparison per member, however large the bucket, and links nearly all that belong together.
4. Only buckets that still hold several components are searched for further links: members of
   different components are compared by signature and, when that allows a link, by their sets.
   Tasks return confirmed links only, never candidate pairs.

Defined results for odd rows: a text without words, empty or null has no shingles and is linked
with nothing; repeated rows are linked with each other; a document without ``doc_id`` is not
compared. ``drop_near_duplicates`` also compares those and keeps one of several equal rows; other
columns pass through it unchanged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwear.llm.components import connected_components
from fleetwear.llm.shingles import minima, mix64, multipliers, shingle_set, word_hashes
from fleetwear.llm.texts import filled, read_table
from fleetwear.operators.joins import join_small
from fleetwear.session import stage_table

SIMILARITY_PERCENT = 75
BAND_ROWS = 4
BANDS = 32
# Signatures of linked documents agree less than this with a chance below 1 in a billion.
MIN_AGREEMENT = 0.5
# Members of a bucket that one task compares with each other.
BLOCK_MEMBERS = 2048


def sketch_documents(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, set_id, signature`` of every document with an id."""

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        factors = multipliers()
        for batch in batches:
            rows = []
            for words in word_hashes(batch["text"].tolist()):
                shingles = shingle_set(words)
                if not len(shingles):
                    rows.append((0, None, None))
                    continue
                # Equal sets have equal sums of two independent hashes of their members.
                name = np.array([shingles.sum(), mix64(shingles + np.uint64(1)).sum()], dtype=np.uint64)
                rows.append((len(shingles), name.tobytes(), minima(shingles, factors).tobytes()))
            out = pd.DataFrame(rows, columns=["n_shingles", "set_id", "signature"])
            out.insert(0, "doc_id", batch["doc_id"].to_numpy())
            yield out

    source = docs.filter("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), filled("text").alias("text"))
    return source.mapInPandas(sketch, "doc_id long, n_shingles long, set_id binary, signature binary")


def _shingle_sets(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """``node, shingles`` (sorted 64-bit hashes as bytes) of the documents that stand for a class."""

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingle_set(w).tobytes() for w in word_hashes(batch["text"].tolist())]
            yield pd.DataFrame({"node": batch["node"], "shingles": sets})

    source = docs.select(F.col("doc_id").cast("long").alias("node"), filled("text").alias("text"))
    return join_small(source, nodes, "node", "left_semi").mapInPandas(build, "node long, shingles binary")


def similar(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two shingle sets reach the similarity that makes a link."""
    if 100 * min(len(a), len(b)) < SIMILARITY_PERCENT * max(len(a), len(b)):
        return False
    both = np.concatenate([a, b])
    both.sort()
    shared = int(np.count_nonzero(both[1:] == both[:-1]))
    return 100 * shared >= SIMILARITY_PERCENT * (len(both) - shared)


def _confirm_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The pairs ``a, b`` whose sets are similar enough."""
    for batch in batches:
        kept = [
            similar(np.frombuffer(x, dtype=np.uint64), np.frombuffer(y, dtype=np.uint64))
            for x, y in zip(batch["left_set"], batch["right_set"])
        ]
        yield batch.loc[kept, ["a", "b"]]


def links_between_components(members: pd.DataFrame) -> list[tuple[int, int]]:
    """Links between members of one bucket that lie in different components."""
    component = members["component"].to_numpy().copy()
    nodes = members["node"].to_numpy()
    signatures = np.stack([np.frombuffer(s, dtype=np.uint32) for s in members["signature"]])
    sets = [np.frombuffer(s, dtype=np.uint64) for s in members["shingles"]]
    found = []
    for i in range(len(nodes) - 1):
        others = i + 1 + np.flatnonzero(component[i + 1 :] != component[i])
        if len(others):
            others = others[(signatures[others] == signatures[i]).mean(axis=1) >= MIN_AGREEMENT]
        for j in others:
            if component[i] != component[j] and similar(sets[i], sets[j]):
                found.append((int(nodes[i]), int(nodes[j])))
                component[component == component[j]] = component[i]
    return found


def _search_pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links from rows sorted by ``piece``; a piece may go on in the next batch."""
    rest = None
    for batch in batches:
        if rest is not None:
            batch = pd.concat([rest, batch], ignore_index=True)
        pieces = batch["piece"].to_numpy()
        starts = np.flatnonzero(np.r_[True, pieces[1:] != pieces[:-1]]) if len(pieces) else np.array([0])
        links = []
        for start, end in zip(starts[:-1], starts[1:]):
            links += links_between_components(batch.iloc[start:end])
        rest = batch.iloc[starts[-1] :]
        yield pd.DataFrame(links, columns=["a", "b"], dtype="int64")
    if rest is not None and len(rest):
        yield pd.DataFrame(links_between_components(rest), columns=["a", "b"], dtype="int64")


def bucket_members(classes: DataFrame) -> DataFrame:
    """``bucket, node, size``: the classes that share a band of their signature with others."""
    width = 4 * BAND_ROWS
    bands = F.transform(
        F.sequence(F.lit(0), F.lit(BANDS - 1)),
        lambda i: F.xxhash64(i, F.substring(F.col("signature"), i * width + 1, F.lit(width))),
    )
    placed = classes.select("node", F.explode(bands).alias("bucket"))
    shared = placed.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
    return join_small(placed, shared, "bucket")


def _star_pairs(members: DataFrame) -> DataFrame:
    """Distinct pairs of each bucket's members with the member that meets most others."""
    met = members.groupBy("node").agg(F.sum("size").alias("met"))
    ranked = join_small(members, met, "node")
    centres = ranked.groupBy("bucket").agg(F.max(F.struct("met", -F.col("node"))).alias("_top"))
    centres = centres.select("bucket", (-F.col("_top")[F.lit("col2")]).alias("centre"))
    pairs = join_small(members, centres, "bucket").filter("node <> centre")
    return pairs.select(F.least("node", "centre").alias("a"), F.greatest("node", "centre").alias("b")).distinct()


def _remaining_pieces(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Members of buckets with several components, dealt out in pieces of bounded size.

    A large bucket is cut into blocks, and each pair of blocks is one piece.
    """
    placed = join_small(members, roots.withColumnRenamed("root", "component"), "node", "left")
    placed = placed.withColumn("component", F.coalesce("component", "node"))
    mixed = placed.groupBy("bucket").agg(F.min("component").alias("_low"), F.max("component").alias("_high"))
    placed = join_small(placed, mixed.filter("_low < _high").select("bucket"), "bucket", "left_semi")
    blocks = F.ceil(F.col("size") / BLOCK_MEMBERS)
    own = F.pmod(F.xxhash64("node"), blocks)
    pieces = F.transform(
        F.sequence(F.lit(0).cast("long"), blocks - 1),
        lambda other: F.concat_ws(":", F.col("bucket"), F.least(own, other), F.greatest(own, other)),
    )
    return placed.select("node", "component", F.explode(pieces).alias("piece"))


def similarity_links(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """``node, root``: components of the classes (``node, signature``) that have any link."""
    members = stage_table(bucket_members(classes), "buckets")
    sets = stage_table(_shingle_sets(docs, members.select("node").distinct()).dropDuplicates(["node"]), "shingle-sets")
    pairs = _star_pairs(members)
    pairs = pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("left_set")), "a")
    pairs = pairs.join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("right_set")), "b")
    links = stage_table(pairs.select("a", "b", "left_set", "right_set").mapInPandas(_confirm_pairs, "a long, b long"), "links")
    pieces = _remaining_pieces(members, connected_components(links))
    pieces = pieces.join(sets, "node").join(classes, "node")
    pieces = pieces.select("piece", "node", "component", "signature", "shingles")
    pieces = pieces.repartition("piece").sortWithinPartitions("piece")
    more = pieces.mapInPandas(_search_pieces, "a long, b long")
    return connected_components(links.union(more))


def near_duplicate_components(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` of every document."""
    sketches = stage_table(sketch_documents(docs), "sketches")
    groups = sketches.filter("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("node"))
    groups = stage_table(groups, "shingle-classes")
    own = sketches.select("set_id", F.col("doc_id").alias("node"), "signature")
    classes = join_small(own, groups, ["set_id", "node"], "left_semi").dropDuplicates(["node"])
    classes = stage_table(classes.select("node", "signature"), "signatures")
    roots = stage_table(similarity_links(docs, classes), "components")
    named = join_small(groups, roots, "node", "left").select("set_id", F.coalesce("root", "node").alias("_root"))
    found = join_small(sketches.select("doc_id", "n_shingles", "set_id"), named, "set_id", "left")
    component = F.coalesce("_root", "doc_id")
    linked = found.select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))
    without_id = docs.filter("doc_id IS NULL").select(
        F.lit(None).cast("long"), F.lit(None).cast("long"), F.lit(None).cast("long"), F.lit(True)
    )
    return linked.union(without_id)


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each component, that with the smallest ``doc_id``; all columns unchanged.

    Rows without an id go by a hash of their text, above the usual ids.
    """
    stand_in = F.lit(1 << 62) + F.pmod(F.xxhash64("text"), F.lit(1 << 61))
    named = docs.select(F.coalesce(F.col("doc_id").cast("long"), stand_in).alias("doc_id"), "text")
    dropped = near_duplicate_components(named).filter(~F.col("kept")).select(F.col("doc_id").alias("_id")).distinct()
    rows = docs.select(F.struct("*").alias("row"), F.coalesce(F.col("doc_id").cast("long"), stand_in).alias("_id"))
    rows = join_small(rows, dropped, "_id", "left_anti").withColumn("_text", F.xxhash64("row.text"))

    worded = named.filter(F.col("text").rlike(r"[^\x20\x09-\x0D]")).groupBy(F.col("doc_id").alias("_id"), F.xxhash64("text").alias("_text"))
    repeated = stage_table(worded.agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1").drop("_n"), "repeated-rows")
    if repeated.isEmpty():
        return rows.select("row.*")
    once = join_small(rows, repeated, ["_id", "_text"], "left_semi").groupBy("_id", "_text").agg(F.first("row").alias("row"))
    return join_small(rows, repeated, ["_id", "_text"], "left_anti").select("row.*").union(once.select("row.*"))


def near_deduplication(spark: SparkSession, folder: str) -> DataFrame:
    """Components of near-duplicates among all rows of ``documents``."""
    return near_duplicate_components(read_table(spark, folder, "documents").select("doc_id", "text"))
