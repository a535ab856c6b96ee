"""Packing of documents into training sequences of equal cost and without padding.

Attention makes a long document dearer than several short ones of the same length together, so
sequences with equally many tokens can differ widely in cost. A document piece of ``n`` tokens is
taken to cost ``linear * n + quadratic * n * n``. Documents are taken from the longest to the shortest,
and each goes to the sequence of lowest cost that has room for it. One that fits nowhere is cut:
the sequence of lowest cost takes what it can, and the rest looks for another.

Consecutive documents are packed together in groups of about ``GROUP_TOKENS`` tokens, inside the task
that reads them. Nothing is shuffled, memory stays bounded, and a lost task repeats only its own
work. A group's tokens exactly fill sequences of full length and, for the rest, sequences whose
lengths are powers of two, so no sequence is padded.

Defined results for odd rows: a null or empty text is a document that only holds the closing token;
repeated rows, and rows without ``doc_id``, are packed each; an empty table gives an empty result. Other
columns are ignored.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from fleetwear.llm.cached_tokenizer import shared_tokenizer, vocabulary_file
from fleetwear.llm.texts import filled, read_table

GROUP_TOKENS = 1 << 21


@dataclass(frozen=True)
class PackingRules:
    """Length of a sequence, the id that closes each document, and the weights of the cost.

    The weights are those of a layer 1,024 wide: its projections cost some 12 * 1,024 steps for each
    token, its attention 2 for each pair of tokens.
    """

    capacity: int = 4096
    end_id: int = 2
    linear: float = 6144.0
    quadratic: float = 1.0


def sequence_lengths(tokens: int, capacity: int) -> list[int]:
    """Lengths that add up to ``tokens``: full ones, then powers of two."""
    full, rest = divmod(tokens, capacity)
    return [capacity] * full + [1 << i for i in reversed(range(rest.bit_length())) if rest >> i & 1]


def pack(lengths: list[int], rules: PackingRules = PackingRules()) -> list[tuple[int, int, int, int, int]]:
    """``document, start, length, sequence, offset`` of every piece."""
    sizes = np.array(sequence_lengths(sum(lengths), rules.capacity), dtype=np.int64)
    room, cost, pieces = sizes.copy(), np.zeros(len(sizes)), []
    for document in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        start = 0
        while start < lengths[document]:
            length = min(lengths[document] - start, rules.capacity)
            fits = room >= length
            sequence = int(np.where(fits if fits.any() else room > 0, cost, np.inf).argmin())
            length = min(length, int(room[sequence]))
            pieces.append((document, start, length, sequence, int(sizes[sequence] - room[sequence])))
            room[sequence] -= length
            cost[sequence] += rules.linear * length + rules.quadratic * length * length
            start += length
    return pieces


def pack_documents(docs: DataFrame, vocabulary: str, rules: PackingRules = PackingRules()) -> DataFrame:
    """The pieces of all documents (``doc_id, text``), with their place and their token ids.

    Returns ``doc_id, start, length, ids, doc_tokens, sequence_id, offset``; ``ids`` holds
    little-endian unsigned 32-bit numbers. ``sequence_id`` is unique over all tasks.
    """
    end = np.array([rules.end_id], dtype="<u4").tobytes()

    def packed(documents: list[tuple[object, bytes]], first: int) -> tuple[pd.DataFrame, int]:
        pieces = pack([len(ids) // 4 for _, ids in documents], rules)
        rows = [
            (documents[d][0], start, length, documents[d][1][4 * start : 4 * (start + length)], len(documents[d][1]) // 4,
             first + sequence, offset)
            for d, start, length, sequence, offset in pieces
        ]
        columns = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
        return pd.DataFrame(rows, columns=columns), first + 1 + max(p[3] for p in pieces)

    def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = shared_tokenizer(vocabulary, keeps_blanks=False)
        waiting, tokens, sequence = [], 0, TaskContext.get().partitionId() << 36
        for batch in batches:
            names = batch["doc_id"].astype(object).where(batch["doc_id"].notna(), None)
            for name, ids in zip(names, tokenizer.encode(batch["text"].tolist())):
                waiting.append((name, ids + end))
                tokens += len(ids) // 4 + 1
                if tokens >= GROUP_TOKENS:
                    rows, sequence = packed(waiting, sequence)
                    yield rows
                    waiting, tokens = [], 0
        if waiting:
            yield packed(waiting, sequence)[0]

    schema = (
        f"doc_id {dict(docs.dtypes)['doc_id']}, start long, length long, ids binary, doc_tokens long, sequence_id long,"
        " offset long"
    )
    return docs.select("doc_id", filled("text").alias("text")).mapInPandas(work, schema)


def with_checksums(pieces: DataFrame) -> DataFrame:
    """The pieces with ``ids_crc32``, a checksum of their ids, in place of the ids."""

    def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(ids=batch["ids"].map(zlib.crc32)).rename(columns={"ids": "ids_crc32"})

    schema = ", ".join("ids_crc32 long" if name == "ids" else f"{name} {kind}" for name, kind in pieces.dtypes)
    return pieces.mapInPandas(work, schema)


def sequence_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Pack every row of ``documents`` into sequences of up to 4,096 tokens."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return with_checksums(pack_documents(docs, vocabulary_file("word_bpe_49k.json")))
