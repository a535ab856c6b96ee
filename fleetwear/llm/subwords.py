"""SentencePiece encoding and decoding of documents with a BPE model.

A text is cut into units (a word with the blanks before it) that no merge can cross. The units
that occur most often, a vocabulary of bounded size, are encoded together:

1. Each unit's substrings of piece length are exploded and joined with the piece table. What
   matches are the edges of the unit's lattice.
2. The edges are grouped by unit and folded with ``aggregate``, in the order in which their
   pieces merge. The state is a bit mask of the borders between symbols: an edge that spans
   exactly two symbols removes the border between them. This is SentencePiece's own order, so
   the result equals the library's; a Viterbi fold over the sums of scores, which suits unigram
   models, would cut many words differently.
3. The encoded vocabulary goes to every task, and each document is put together where it lies.
   Rare and very long units are merged there, by the same order. No text is moved.

The result is decoded again and compared with the text. Defined results for odd rows: a null
or empty text has no pieces; a character without a piece becomes its bytes; a literal U+2581
decodes as a blank, as in the library; repeated rows each get their own result; a null
``doc_id`` is allowed. Other columns are ignored.
"""

from __future__ import annotations

import heapq
import os
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from math import inf

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwear.llm.texts import filled, read_table
from fleetwear.session import stage_table

BLANK = "▁"
# Units up to this length fit the bit mask of the fold; longer ones are merged where they occur.
MAX_FOLD_CHARS = 60
# Most units that are encoded together and sent to every task (about 90 MB there).
MAX_VOCABULARY = 3 << 17
VOCABULARY_PARTS = 32
# Units that a task counts or remembers before it starts afresh.
MAX_TASK_UNITS = 5 << 17
# Documents whose ids a task holds before it passes them on.
OUTPUT_DOCS = 256


@dataclass(frozen=True)
class Pieces:
    """The pieces of a BPE model: their ids and the order in which they merge."""

    ids: dict[str, int]
    order: dict[str, float]
    first_byte: int

    @property
    def longest(self) -> int:
        return max(map(len, self.ids))

    def unit_pattern(self) -> re.Pattern:
        """Cuts texts where no piece reaches across: before blanks, around line feeds, and
        between a letter and a mark that follows a letter in no piece."""
        after_letter = {b for p in self.ids for a, b in zip(p, p[1:]) if a.isalpha()}
        marks = "".join(re.escape(c) for c in ".,;:!?|)\"'" if c not in after_letter)
        line = "" if any("\n" in p for p in self.ids) else r"\n"
        word = rf"{BLANK}*[^\W\d_]++(?:(?=[{marks}])|[^{BLANK}{line}]*)|" if marks else ""
        return re.compile(rf"{word}{BLANK}+[^{BLANK}{line}]*|[^{BLANK}{line}]+|\n+")


def load_pieces(model_file: str | None = None) -> Pieces:
    """Read a model; by default ``piece_bpe_32k.model`` in the folder ``TOKENIZER_DIR``."""
    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    normal = [
        i for i in range(model.get_piece_size())
        if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))
    ]
    names = {model.id_to_piece(i): i for i in normal}
    return Pieces(names, {p: -model.get_score(i) for p, i in names.items()}, model.piece_to_id("<0x00>"))


def _bytes_of(text: str, pieces: Pieces) -> list[int]:
    return [pieces.first_byte + b for b in text.encode("utf-8", "replace")]


def merge_steps(unit: str, pieces: Pieces) -> tuple[list[str], list[float]]:
    """The symbols of a short unit after all merges, and the order values of the merges."""
    order, symbols, steps = pieces.order.get, list(unit), []
    pairs = [order(a + b, inf) for a, b in zip(symbols, symbols[1:])]
    while pairs and (best := min(pairs)) < inf:
        i = pairs.index(best)
        steps.append(pairs.pop(i))
        merged = symbols[i] = symbols[i] + symbols.pop(i + 1)
        if i:
            pairs[i - 1] = order(symbols[i - 1] + merged, inf)
        if i < len(pairs):
            pairs[i] = order(merged + symbols[i + 1], inf)
    return symbols, steps


def merge_long(unit: str, pieces: Pieces) -> list[str]:
    """The symbols of a unit of any length after all merges, found with a heap."""
    ends = list(range(1, len(unit) + 1))
    before = list(range(-1, len(unit) - 1))
    heap: list[tuple[float, int, int]] = []

    def offer(i: int) -> None:
        j = ends[i]
        if j < len(unit) and unit[i : ends[j]] in pieces.order:
            heapq.heappush(heap, (pieces.order[unit[i : ends[j]]], i, ends[j]))

    for i in range(len(unit)):
        offer(i)
    while heap:
        _, i, end = heapq.heappop(heap)
        middle = ends[i]
        if not 0 < middle < len(unit) or ends[middle] != end or middle >= end:
            continue
        ends[i], ends[middle] = end, 0
        if end < len(unit):
            before[end] = i
        offer(i)
        if before[i] >= 0:
            offer(before[i])
    out, i = [], 0
    while i < len(unit):
        out.append(unit[i : ends[i]])
        i = ends[i]
    return out


def merge_unit(unit: str, pieces: Pieces) -> list[int]:
    """Ids of one unit."""
    symbols = merge_steps(unit, pieces)[0] if len(unit) <= MAX_FOLD_CHARS else merge_long(unit, pieces)
    ids: list[int] = []
    for symbol in symbols:
        ids += [pieces.ids[symbol]] if symbol in pieces.ids else _bytes_of(symbol, pieces)
    return ids


def cut_units(text: str, pattern: re.Pattern) -> list[str]:
    """The units of a text, with blanks as U+2581 and one put before the text."""
    return pattern.findall(BLANK + text.replace(" ", BLANK)) if text else []


def frequent_units(texts: DataFrame, pieces: Pieces, most: int = MAX_VOCABULARY) -> DataFrame:
    """``unit``: those that occur most often in ``text``, at most ``most`` of them."""
    pattern = pieces.unit_pattern()

    def shared(counts: Counter) -> pd.DataFrame:
        # A unit seen once by a task is merged faster than it is sent.
        rows = [(u, n) for u, n in counts.items() if n > 1 and len(u) <= MAX_FOLD_CHARS]
        counts.clear()
        return pd.DataFrame(rows, columns=["unit", "n"])

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                counts.update(cut_units(text, pattern))
                if len(counts) > MAX_TASK_UNITS:
                    yield shared(counts)
        yield shared(counts)

    counted = texts.select("text").mapInPandas(count, "unit string, n long")
    units = stage_table(counted.groupBy("unit").agg(F.sum("n").alias("n")), "unit-counts")
    # One row for each count, and one for all counts above the bound.
    sizes = units.groupBy(F.least("n", F.lit(1 << 16)).alias("n")).agg(F.count(F.lit(1)).alias("units")).collect()
    least, held = (1 << 16) + 1, 0
    for n, size in sorted(((r["n"], r["units"]) for r in sizes), reverse=True):
        held += size
        if held > most:
            break
        least = n
    return units.filter(F.col("n") >= least).select("unit")


def _bit(at: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), at.cast("int"))


def merges_late(piece: str, pieces: Pieces) -> bool:
    """Whether a piece needs a merge that comes after its own place in the order."""
    symbols, steps = merge_steps(piece, pieces)
    return len(symbols) > 1 or any(step > pieces.order[piece] for step in steps)


def encode_units(units: DataFrame, pieces: Pieces) -> DataFrame:
    """``unit`` and its ``ids``; no ids where a character has no piece or a piece merges late.

    An edge is one number: merge order, start, end and id, so edges sort in merge order.
    """
    spark = units.sparkSession
    order = {value: place for place, value in enumerate(sorted(set(pieces.order.values())))}
    rows = [(p, order[pieces.order[p]] << 36 | i, merges_late(p, pieces)) for p, i in pieces.ids.items()]
    table = spark.createDataFrame(pd.DataFrame(rows, columns=["piece", "code", "late"]))
    spans = units.repartition(VOCABULARY_PARTS, "unit")
    spans = spans.withColumn("start", F.explode(F.sequence(F.lit(0), F.length("unit") - 1)))
    reach = F.least(F.lit(pieces.longest), F.length("unit") - F.col("start"))
    spans = spans.withColumn("length", F.explode(F.sequence(F.lit(1), reach)))
    spans = spans.withColumn("piece", F.substring(F.col("unit"), F.col("start") + 1, F.col("length")))
    # The piece table has a fixed size, set by the model.
    edges = spans.join(F.broadcast(table), "piece")
    place = F.shiftleft(F.col("start").cast("long"), 30) + F.shiftleft((F.col("start") + F.col("length")).cast("long"), 24)
    lattice = edges.groupBy("unit").agg(
        F.sort_array(F.collect_list(F.col("code") + place)).alias("edges"), F.bool_or("late").alias("late")
    )
    start = lambda e: F.shiftright(e, 30).bitwiseAND(63)
    end = lambda e: F.shiftright(e, 24).bitwiseAND(63)

    def masks(e: Column) -> Column:
        """The borders at both ends of an edge, and those inside it."""
        inner = (_bit(end(e)) - 2 * _bit(start(e))).alias("inner")
        return F.struct((_bit(start(e)) + _bit(end(e))).alias("ends"), inner, e.bitwiseAND((1 << 36) - 1).alias("piece"))

    def merge(borders: Column, e: Column) -> Column:
        fits = (borders.bitwiseAND(e["ends"]) == e["ends"]) & (F.bit_count(borders.bitwiseAND(e["inner"])) == 1)
        return F.when(fits, borders.bitwiseAND(F.bitwise_not(e["inner"]))).otherwise(borders)

    lattice = lattice.withColumn("edges", F.transform("edges", masks))
    lattice = lattice.withColumn("borders", F.aggregate("edges", _bit(F.length("unit") + 1) - 1, merge))

    def is_piece(e: Column) -> Column:
        borders = F.col("borders")
        return (borders.bitwiseAND(e["ends"]) == e["ends"]) & (borders.bitwiseAND(e["inner"]) == 0)

    chosen = F.sort_array(F.transform(F.filter("edges", is_piece), lambda e: e["piece"]))
    lattice = lattice.withColumn("chosen", chosen)
    ids = F.transform("chosen", lambda e: e.bitwiseAND((1 << 24) - 1).cast("int"))
    complete = ~F.col("late") & (F.size("chosen") == F.bit_count("borders") - 1)
    # A filter here would be pushed below the fold and repeat it for every edge.
    return lattice.select("unit", F.when(complete, ids).alias("ids"))


class EncodedUnits(dict):
    """Ids of units, as bytes; a unit that is not there yet is merged when asked for."""

    def __init__(self, known: dict[str, bytes], pieces: Pieces):
        super().__init__(known)
        self.pieces = pieces

    def __missing__(self, unit: str) -> bytes:
        ids = self[unit] = np.array(merge_unit(unit, self.pieces), dtype=np.int32).tobytes()
        return ids


def decode_ids(ids: np.ndarray, names: list[bytes]) -> str:
    """The text of a sequence of ids; ``names`` has the bytes of every id, with blanks."""
    return b"".join(map(names.__getitem__, ids.tolist())).decode("utf-8", "replace").removeprefix(" ")


def _names(pieces: Pieces) -> list[bytes]:
    names = [b""] * (max(max(pieces.ids.values()), pieces.first_byte + 255) + 1)
    for b in range(256):
        names[pieces.first_byte + b] = bytes([b])
    for piece, i in pieces.ids.items():
        names[i] = piece.replace(BLANK, " ").encode()
    return names


def encode_documents(docs: DataFrame, pieces: Pieces, vocabulary: int = MAX_VOCABULARY) -> DataFrame:
    """``doc_id, ids, n_pieces, restored`` of every row; ``restored``: decoding gives the text back.

    ``vocabulary`` bounds the units that are encoded together; it changes the speed only.
    """
    texts = docs.select("doc_id", filled("text").alias("text"))
    encoded = encode_units(frequent_units(texts, pieces, vocabulary), pieces).toArrow()
    pairs = zip(encoded["unit"].to_pylist(), encoded["ids"].to_pylist())
    known = {unit: np.array(ids, dtype=np.int32).tobytes() for unit, ids in pairs if ids is not None}
    shared = docs.sparkSession.sparkContext.broadcast(known)
    pattern = pieces.unit_pattern()

    def assemble(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names, units = _names(pieces), EncodedUnits(shared.value, pieces)
        for batch in batches:
            for at in range(0, len(batch), OUTPUT_DOCS):
                part, rows = batch.iloc[at : at + OUTPUT_DOCS], []
                for text in part["text"]:
                    ids = np.frombuffer(b"".join(map(units.__getitem__, cut_units(text, pattern))), dtype=np.int32)
                    rows.append((ids, len(ids), decode_ids(ids, names) == text.replace(BLANK, " ")))
                out = pd.DataFrame(rows, columns=["ids", "n_pieces", "restored"])
                out.insert(0, "doc_id", part["doc_id"].to_numpy())
                yield out
                if len(units) > MAX_TASK_UNITS:
                    units = EncodedUnits(shared.value, pieces)

    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, ids array<int>, n_pieces long, restored boolean"
    return texts.mapInPandas(assemble, schema)


def subword_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every row of ``documents``."""
    return encode_documents(read_table(spark, folder, "documents").select("doc_id", "text"), load_pieces())
