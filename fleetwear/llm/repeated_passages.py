"""Removal of passages that appeared before, by hashing runs of sentences.

Each text is cut into sentences; a line feed ends one too. A sentence is normalised (case
folded, punctuation and white space reduced to single blanks). A window is a run of neighbouring
sentences that has just ``min_words`` words or more: the shortest one from each sentence on, and
the shortest one up to each sentence. So every repeated run of sentences with enough words is
covered by repeated windows, wherever in a line it begins and however short its lines are.

Windows are digested and grouped over all documents; the occurrence that ranks first, by
``doc_id`` and then position, stays, and every other one that does not overlap it is removed.
Removed parts are reported with their offsets in the original text. Of a copy that begins or
ends inside a sentence, that sentence stays.

Defined results for odd rows: a null or empty text has no sentences; repeated runs with fewer
words always stay; rows that are equal as a whole share one verdict and keep what their first
row keeps; a null ``doc_id`` ranks first. Other columns are ignored.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import chain

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetwear.llm.texts import filled, read_table

MIN_PASSAGE_WORDS = 20
_NOT_WORD = re.compile(r"[\W_]+")
# A line feed, or the end of a sentence inside a line with the blanks after it.
_BREAK = re.compile(r"""\n|[.!?…]["'”’»)\]]*+[^\S\n]++(?!\n|\Z)|[。！？]++(?!\n|\Z)""")


def normalised(sentence: str) -> str:
    """Case folded, with everything between words as one blank."""
    return _NOT_WORD.sub(" ", sentence.casefold()).strip()


def sentences(text: str) -> list[tuple[int, int, str]]:
    """``start, end`` and normalised words of each sentence that has words."""
    found, start = [], 0
    for match in chain(_BREAK.finditer(text), [None]):
        end = match.start() + len(match.group().rstrip()) if match else len(text)
        plain = normalised(text[start:end])
        if plain:
            found.append((start, end, plain))
        start = match.end() if match else end
    return found


def windows(lengths: list[int], min_words: int) -> list[tuple[int, int]]:
    """First and last index of the shortest runs with enough words, from and up to each index."""
    found, first, before, words = [], 0, -1, 0
    for last, length in enumerate(lengths):
        words += length
        if words < min_words:
            continue
        while words - lengths[first] >= min_words:
            words -= lengths[first]
            first += 1
        # The starts that have enough words only now; without any, the latest that has.
        found += [(i, last) for i in range(before + 1, first + 1)] or [(first, last)]
        before = first
    return found


def window_digests(docs: DataFrame, min_words: int = MIN_PASSAGE_WORDS) -> DataFrame:
    """``doc_id, text_hash, start, end, digest`` of each window."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text_hash, text in batch.itertuples(index=False):
                units = sentences(text) if len(text) >= 2 * min_words - 1 else []
                for first, last in windows([u[2].count(" ") + 1 for u in units], min_words):
                    plain = " ".join([u[2] for u in units[first : last + 1]])
                    digest = hashlib.blake2b(plain.encode("utf-8", "replace"), digest_size=16).digest()
                    rows.append((doc_id, text_hash, units[first][0], units[last][1], digest))
            yield pd.DataFrame(rows, columns=["doc_id", "text_hash", "start", "end", "digest"]).astype({"doc_id": "Int64"})

    source = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), filled("text").alias("text"))
    return source.mapInPandas(cut, "doc_id long, text_hash long, start long, end long, digest binary")


def repeated_spans(docs: DataFrame, min_words: int = MIN_PASSAGE_WORDS) -> DataFrame:
    """``doc_id, text_hash, removed``: sorted ``start, end`` of every later occurrence.

    Overlapping windows are joined to one span.
    """
    found = window_digests(docs, min_words)
    # The windows are moved once, and each then sees where its digest occurs first.
    first = F.min(F.struct("doc_id", "text_hash", "start", "end")).over(Window.partitionBy("digest"))
    # In the text of the first occurrence, a copy begins after its end.
    same_text = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_hash") == F.col("first.text_hash"))
    later = found.withColumn("first", first).filter(~same_text | (F.col("start") >= F.col("first.end")))
    copies = later.groupBy("doc_id", "text_hash").agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("_all"))
    # Sorted windows also have ascending ends, so a span begins where the window before has ended.
    begins = F.filter("_all", lambda x, i: (i == 0) | (x["start"] > F.get("_all", i - 1)["end"]))
    ends = F.filter("_all", lambda x, i: (i == F.size("_all") - 1) | (F.get("_all", i + 1)["start"] > x["end"]))
    spans = F.zip_with(begins, ends, lambda a, b: F.struct(a["start"].alias("start"), b["end"].alias("end")))
    return copies.select("doc_id", "text_hash", spans.alias("removed"))


def without_spans(text: str, spans: list[dict]) -> str:
    """The text without the given sorted spans and the blank or line feed that parts them from the rest."""
    kept, at = [], 0
    for span in spans:
        if span["start"] > at:
            kept.append(text[at : span["start"]])
        at = span["end"]
        whole_lines = not kept or kept[-1].endswith("\n")
        after = text[at : at + 1]
        if after.isspace() and (after != "\n" or whole_lines):
            at += 1
        elif kept and kept[-1][-1].isspace() and after in ("", "\n"):
            # The end of a line or text takes the blank or line feed before it along.
            kept[-1] = kept[-1][:-1]
    return "".join(kept) + text[at:]


def remove_repeated_passages(docs: DataFrame, min_words: int = MIN_PASSAGE_WORDS) -> DataFrame:
    """``doc_id``, the ``removed`` spans with original offsets, their count, and the ``text`` left."""
    spans = repeated_spans(docs, min_words).select(
        F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), "removed"
    )
    cut = F.pandas_udf(lambda text, spans: pd.Series(map(without_spans, text, spans), dtype=object), "string")
    same = docs["doc_id"].cast("long").eqNullSafe(F.col("_id")) & (F.xxhash64(docs["text"]) == F.col("_hash"))
    found = docs.select("doc_id", "text").join(spans, same, "left")
    no_spans = F.coalesce("removed", F.array().cast("array<struct<start:bigint,end:bigint>>"))
    return found.select(
        "doc_id",
        F.coalesce(F.size("removed"), F.lit(0)).alias("n_removed"),
        "removed",
        F.when(F.col("removed").isNull(), F.col("text")).otherwise(cut(filled("text"), no_spans)).alias("text"),
    )


def passage_deduplication(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated passages from every row of ``documents``."""
    return remove_repeated_passages(read_table(spark, folder, "documents").select("doc_id", "text"))
