"""Removal of repeated runs of lines across documents.

The documents, in order of ``doc_id``, are one long sequence of line identifiers. A run of
lines that occurs more than once keeps its first occurrence; later copies go. Only runs of at
least ``min_words`` words count, so short lines that documents share by chance stay.

Method: only lines that occur more than once can be part of a copy; the others split the
sequence into short stretches. The suffixes of the stretches are classed by prefix doubling (the class of the first
2^(k+1) lines comes from two classes of 2^k lines), separately for the runs that start and
the runs that end at a line. Each suffix is cut after the fewest lines that hold
``min_words`` words. Suffixes with an equal cut prefix form an interval of the suffix array
whose common prefix is at least that long; all but its first member begin a later copy. A
maximal repeated run is covered by such prefixes from both ends, so the union of the later
copies is exactly the set of lines in later copies of maximal runs. The doubling stops at
``min_words`` lines, however long the copied runs are.

Defined results for odd rows: lines without words belong to no run and stay; a null or empty
text has no runs; rows with equal ``doc_id`` and text share one verdict (they are one
document); a run may overlap its own copy, so a line repeated many times keeps its start.
Other columns pass through unchanged, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetwear.llm.texts import filled, read_table, rows_where, word_count
from fleetwear.operators.joins import join_small
from fleetwear.session import stage_table

MIN_RUN_WORDS = 50
DOC = ["doc_id", "text_hash"]
STRETCH = [*DOC, "stretch"]


def line_sequence(docs: DataFrame) -> DataFrame:
    """``doc_id, text_hash, at, line, words``: the lines that hold words, once per document."""
    lines = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(F.split(filled("text"), "\n", -1)))
    return (
        lines.select(*DOC, F.col("pos").alias("at"), F.xxhash64("col").alias("line"), word_count(F.col("col")).alias("words"))
        .filter("words > 0")
        .repartition(*DOC)
        .distinct()
    )


def _run_classes(order: Column, offset: str, min_words: int) -> tuple[Column, Column, list[tuple[str, Column]]]:
    """Line count and word count of the shortest long-enough run from each line, and its class.

    ``order`` gives the direction of reading, ``offset`` the number of words read before a
    line. The last part lists the columns that build the classes by doubling.
    """
    along = Window.partitionBy(*STRETCH).orderBy(order)
    reach = Window.partitionBy(*STRETCH).orderBy(offset).rangeBetween(0, min_words - 1)
    steps, size, level = [("_class1", F.col("line"))], 1, "_class1"
    while size * 2 <= min_words:
        size *= 2
        steps.append((f"_class{size}", F.xxhash64(F.col(level), F.lead(level, size // 2).over(along))))
        level = f"_class{size}"
    return F.count(F.lit(1)).over(reach), F.sum("words").over(reach), steps


def _copied_lines(lines: DataFrame, backwards: bool, min_words: int) -> DataFrame:
    """``doc_id, text_hash, rank`` of lines in later copies, read in one direction."""
    order = F.col("rank").desc() if backwards else F.col("rank").asc()
    offset = F.col("after") if backwards else F.col("before")
    length, total, steps = _run_classes(order, "_offset", min_words)
    runs = lines.withColumn("_offset", offset).withColumns({"_length": length, "_total": total})
    for name, column in steps:
        runs = runs.withColumn(name, column)
    # A run of n lines is named by the two overlapping classes that cover it.
    classes = F.array(*[F.col(name) for name, _ in steps])
    reach = Window.partitionBy(*STRETCH).orderBy("_offset").rangeBetween(0, min_words - 1)
    runs = runs.withColumn("_ahead", F.collect_list(classes).over(reach))
    level = F.length(F.bin("_length")) - 1
    second = F.col("_length") - F.call_function("shiftleft", F.lit(1), level)
    name = F.xxhash64("_length", F.get(F.get("_ahead", F.lit(0)), level), F.get(F.get("_ahead", second), level))
    place = F.struct("doc_id", "text_hash", "rank")
    runs = runs.withColumn("_run", name).filter(F.col("_total") >= min_words)
    runs = runs.select(*DOC, "rank", F.col("_length").alias("length"), F.col("_run").alias("run"), place.alias("place"))
    shared = runs.groupBy("run").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    later = join_small(runs, shared.select("run", "first"), "run").filter(F.col("place") > F.col("first"))
    last = F.col("rank") + (F.col("length") - 1) * (-1 if backwards else 1)
    return later.select(*DOC, F.explode(F.sequence(F.col("rank"), last)).alias("rank"))


def repeated_stretches(docs: DataFrame) -> DataFrame:
    """The lines that occur more than once, numbered by ``rank`` within their document.

    ``stretch`` is the same for neighbouring lines; ``before`` and ``after`` count the words
    before a line and, negated, those up to its end.
    """
    inside = Window.partitionBy(*DOC).orderBy("at")
    lines = stage_table(line_sequence(docs).withColumn("rank", F.row_number().over(inside)), "lines")
    repeated = lines.groupBy("line").agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1").select("line")
    kept = join_small(lines, repeated, "line", "left_semi").withColumns(
        {"stretch": F.col("rank") - F.row_number().over(inside), "_read": F.sum("words").over(inside)}
    )
    kept = kept.withColumns({"before": F.col("_read") - F.col("words"), "after": -F.col("_read")})
    return stage_table(kept.drop("_read"), "repeated-lines")


def later_copies(docs: DataFrame, min_words: int = MIN_RUN_WORDS) -> DataFrame:
    """``doc_id, text_hash, removed``: sorted numbers (from 0) of the lines to remove."""
    lines = repeated_stretches(docs)
    copied = _copied_lines(lines, False, min_words).union(_copied_lines(lines, True, min_words)).distinct()
    same = [copied[c].eqNullSafe(lines[c]) for c in [*DOC, "rank"]]
    return (
        lines.join(copied, same, "left_semi").groupBy(*DOC).agg(F.array_sort(F.collect_list("at")).alias("removed"))
    )


def remove_later_copies(docs: DataFrame, min_words: int = MIN_RUN_WORDS) -> DataFrame:
    """``row`` (the input row), ``text`` without later copies, ``n_lines`` and ``removed``."""
    removed = later_copies(docs, min_words).select(
        F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), "removed"
    )
    rows = docs.select(F.struct("*").alias("row"))
    found = rows.join(
        removed, F.col("row.doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("row.text") == F.col("_hash")), "left"
    )
    split = found.withColumn("_lines", F.split("row.text", "\n", -1))
    stays = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), F.col("removed"))
    text = F.when(F.col("removed").isNull(), F.col("row.text")).otherwise(
        F.array_join(F.transform(stays, lambda i: F.get("_lines", i)), "\n")
    )
    return split.select(
        "row",
        text.alias("text"),
        F.coalesce(F.size("_lines"), F.lit(0)).alias("n_lines"),
        F.coalesce("removed", F.array().cast("array<int>")).alias("removed"),
    )


def drop_repeated_runs(docs: DataFrame, min_words: int = MIN_RUN_WORDS) -> DataFrame:
    """The documents with later copies cut out, all columns kept.

    ``n_chars`` follows the new text where the column exists. A document of which only
    lines without words remain was a copy as a whole and is left out.
    """
    cut = remove_later_copies(docs, min_words)
    emptied = (F.size("removed") > 0) & (word_count(F.col("text")) == 0)
    new = {"text": F.col("text"), "n_chars": F.length("text").cast(dict(docs.dtypes).get("n_chars", "bigint"))}
    columns = [new.get(c, F.col("row")[c]).alias(c) for c in docs.columns]
    return rows_where(cut.select(emptied.alias("_emptied"), F.struct(*columns).alias("row")), ~F.col("_emptied"), "row").select(
        "row.*"
    )


def line_deduplication(spark: SparkSession, folder: str) -> DataFrame:
    """Each document of ``documents`` with its text after removal and the removed lines."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return remove_later_copies(docs).select(F.col("row.doc_id").alias("doc_id"), "n_lines", "removed", "text")
