"""Alignment of the tokens of two tokenizers over the same texts.

Both tokenizers cut a text's bytes into intervals. Where tokens of both end at the same byte, a
group of tokens ends; inside a group every token of the one is linked with every token of the
other. For each pair of ids it is counted how many documents link them, which tells the usual
counterpart of a token.

Method: all tokens of a block of documents are sorted by start, the running maximum of their ends
is taken, and a group breaks where a start reaches it. The links of a block are summed by document
and pair in the task that reads the texts. Then only each block's distinct pairs are exchanged with
the corpus-wide counts, so the work of the shuffle grows with the vocabulary in use and not with the
links.

Defined results for odd rows: a null or empty text, and one that a tokenizer does not give back byte
for byte, has no tokens and zeros in all figures; repeated rows, and rows without ``doc_id``, count
each; an empty table gives an empty result. Other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetwear.llm.cached_tokenizer import shared_tokenizer, vocabulary_file
from fleetwear.llm.texts import filled, read_table
from fleetwear.operators.joins import join_small
from fleetwear.session import stage_table

# Bytes of text whose tokens are aligned at once.
BLOCK_BYTES = 1 << 19
# Words whose tokens a worker remembers: fewer than usual, since it also holds a second tokenizer.
KNOWN_WORDS = 1 << 18
# A pair of ids as one number: the first tokenizer's id, then this many bits of the second's.
PAIR_BITS = 15
DOCUMENT_BITS = 31
# Groups with more links than this are summed by distinct ids instead of link by link.
MAX_LISTED_LINKS = 4096


def byte_level_alphabet() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable bytes stand for themselves; the others follow from character 256 on.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Spellings:
    """The bytes of each token of a vocabulary in a row, from which those of many tokens are taken at once."""

    def __init__(self, tokens: list[bytes]):
        self.lengths = np.array(list(map(len, tokens)), dtype=np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.all = np.frombuffer(b"".join(tokens), dtype=np.uint8)

    def text(self, ids: np.ndarray) -> bytes:
        return self.all[_ranges(self.starts[ids], self.lengths[ids])].tobytes()


class Tokenizers:
    """Both tokenizers, with the bytes of each of their tokens."""

    def __init__(self, byte_vocabulary: str, piece_model: str):
        self.first = shared_tokenizer(byte_vocabulary, keeps_blanks=True, plain_specials=True, max_words=KNOWN_WORDS)
        self.second = sentencepiece.SentencePieceProcessor(model_file=piece_model)
        alphabet = byte_level_alphabet()
        entries = self.first.tokenizer.get_vocab(with_added_tokens=False)
        self.first_bytes = [b""] * (max(self.first.tokenizer.get_vocab().values()) + 1)
        for entry, i in entries.items():
            if all(c in alphabet for c in entry):
                self.first_bytes[i] = bytes(alphabet[c] for c in entry)
        pieces = [(i, self.second.id_to_piece(i)) for i in range(self.second.get_piece_size())]
        self.second_bytes = [
            bytes([int(p[3:-1], 16)]) if self.second.is_byte(i) else p.replace("\u2581", " ").encode() for i, p in pieces
        ]
        if len(self.first_bytes) > 1 << (DOCUMENT_BITS - PAIR_BITS) or len(self.second_bytes) > 1 << PAIR_BITS:
            raise ValueError("a vocabulary is too large for the numbers of pairs")
        self.spellings = Spellings(self.first_bytes), Spellings(self.second_bytes)

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """The ids of both tokenizers; none where either does not give the text back."""
        found, none = [], np.empty(0, dtype=np.int64)
        seconds = self.second.encode(texts, num_threads=1)
        for text, first, second in zip(texts, self.first.encode([" " + t for t in texts]), seconds):
            ids = np.frombuffer(first, dtype="<u4").astype(np.int64), np.array(second, dtype=np.int64)
            raw = b" " + text.encode("utf-8")
            same = text and all(raw == spelling.text(i) for spelling, i in zip(self.spellings, ids))
            found.append(ids if same else (none, none))
        return found


def coalesce(a_lengths: np.ndarray, b_lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group of each token of two sequences that cut the same bytes into intervals."""
    lengths = np.concatenate([a_lengths, b_lengths])
    ends = np.concatenate([np.cumsum(a_lengths), np.cumsum(b_lengths)])
    starts = ends - lengths
    order = np.lexsort((ends, starts))
    reach = np.maximum.accumulate(ends[order])
    breaks = np.ones(len(order), dtype=np.int64)
    breaks[1:] = starts[order][1:] >= reach[:-1]
    group = np.empty(len(order), dtype=np.int64)
    group[order] = np.cumsum(breaks) - 1
    return group[: len(a_lengths)], group[len(a_lengths) :]


def _ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers ``starts[i]``, ``starts[i] + 1``, ... of each range in a row."""
    before = np.cumsum(counts) - counts
    return np.arange(counts.sum()) + np.repeat(starts - before, counts)


def linked_pairs(a: np.ndarray, b: np.ndarray, a_group: np.ndarray, b_group: np.ndarray,
                 document: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of document and pair, sorted, with the number of links of each.

    ``document`` is that of each token of ``a``.
    """
    groups = int(a_group[-1]) + 1 if len(a_group) else 0
    a_count, b_count = np.bincount(a_group, minlength=groups), np.bincount(b_group, minlength=groups)
    a_first, b_first = np.cumsum(a_count) - a_count, np.cumsum(b_count) - b_count
    large = a_count * b_count > MAX_LISTED_LINKS
    listed = ~large[a_group]
    width = b_count[a_group[listed]]
    others = b[_ranges(b_first[a_group[listed]], width)]
    keys = np.repeat(document[listed] << DOCUMENT_BITS | a[listed] << PAIR_BITS, width) | others
    keys, times = np.unique(keys, return_counts=True)
    if not large.any():
        return keys, times
    found = [(keys, times)]
    for g in np.flatnonzero(large):
        x, nx = np.unique(a[a_first[g] : a_first[g] + a_count[g]], return_counts=True)
        y, ny = np.unique(b[b_first[g] : b_first[g] + b_count[g]], return_counts=True)
        place = document[a_first[g]] << DOCUMENT_BITS
        found.append(((place | x[:, None] << PAIR_BITS | y).ravel(), (nx[:, None] * ny).ravel()))
    keys, times = (np.concatenate(part) for part in zip(*found))
    keys, at = np.unique(keys, return_inverse=True)
    total = np.zeros(len(keys), dtype=np.int64)
    np.add.at(total, at, times)
    return keys, total


class GroupTexts:
    """Writes groups as ``a1,a2|b1;a3|b2,b3`` with ids in order."""

    def __init__(self, ids: int):
        self.ids = ids
        self.parts = [f"{i}{mark}" for mark in ",|;" for i in range(ids)]

    def digests(self, a: np.ndarray, b: np.ndarray, a_group: np.ndarray, b_group: np.ndarray, tokens: list[int]) -> list[str]:
        """SHA-256 of the groups of each document, which have ``tokens`` tokens; '' without any."""
        side = np.concatenate([a_group * 2, b_group * 2 + 1])
        order = np.argsort(side, kind="stable")
        side, ids = side[order], np.concatenate([a, b])[order]
        last = np.ones(len(side), dtype=bool)
        last[:-1] = side[1:] != side[:-1]
        marks = np.where(last, 1 + side % 2, 0)
        texts = list(map(self.parts.__getitem__, (marks * self.ids + ids).tolist()))
        found, at = [], 0
        for n in tokens:
            found.append(hashlib.sha256("".join(texts[at : at + n])[:-1].encode()).hexdigest() if n else "")
            at += n
        return found


BLOCK_SCHEMA = (
    "block long, doc_ids array<{id}>, n_a array<long>, n_b array<long>, n_groups array<long>, n_links array<long>,"
    " groups_sha256 array<string>, entries array<long>, at binary, times binary, pairs array<int>, holders array<int>"
)


def align_block(names: list, encoded: list[tuple[np.ndarray, np.ndarray]], lengths: tuple[np.ndarray, np.ndarray],
                groups: GroupTexts) -> dict:
    """The figures of a block's documents, its links by document and pair, and its distinct pairs."""
    n_a, n_b = (np.array([len(e[k]) for e in encoded], dtype=np.int64) for k in (0, 1))
    a, b = (np.concatenate([e[k] for e in encoded]) for k in (0, 1))
    a_group, b_group = coalesce(lengths[0][a], lengths[1][b])
    numbers = np.arange(len(encoded))
    document = np.repeat(numbers, n_a)
    first_of_group = np.ones(len(a), dtype=bool)
    first_of_group[1:] = a_group[1:] != a_group[:-1]
    keys, times = linked_pairs(a, b, a_group, b_group, document)
    holder = keys >> DOCUMENT_BITS
    pairs, at, holders = np.unique(keys & ((1 << DOCUMENT_BITS) - 1), return_inverse=True, return_counts=True)
    count = lambda x, weights=None: np.bincount(x, weights, len(encoded)).astype(np.int64)
    return {
        "doc_ids": names, "n_a": n_a, "n_b": n_b, "n_groups": count(document[first_of_group]),
        "n_links": count(holder, times), "groups_sha256": groups.digests(a, b, a_group, b_group, (n_a + n_b).tolist()),
        "entries": count(holder), "at": at.astype("<i4").tobytes(), "times": times.astype("<i8").tobytes(),
        "pairs": pairs.astype(np.int32), "holders": holders.astype(np.int32),
    }


def aligned_blocks(docs: DataFrame, byte_vocabulary: str, piece_model: str) -> DataFrame:
    """One row for each block of documents, as ``align_block`` gives it."""

    def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizers = Tokenizers(byte_vocabulary, piece_model)
        lengths = tuple(spelling.lengths for spelling in tokenizers.spellings)
        groups = GroupTexts(max(len(tokenizers.first_bytes), len(tokenizers.second_bytes)))
        number = TaskContext.get().partitionId() << 36
        for batch in batches:
            names = batch["doc_id"].astype(object).where(batch["doc_id"].notna(), None).tolist()
            texts = batch["text"].tolist()
            start = size = 0
            for i, text in enumerate(texts):
                size += len(text)
                if size >= BLOCK_BYTES or i == len(texts) - 1:
                    row = align_block(names[start : i + 1], tokenizers.encode(texts[start : i + 1]), lengths, groups)
                    yield pd.DataFrame([{"block": number, **row}])
                    number, start, size = number + 1, i + 1, 0

    source = docs.select("doc_id", filled("text").alias("text"))
    return source.mapInPandas(work, BLOCK_SCHEMA.format(id=dict(docs.dtypes)["doc_id"]))


def pair_counts(blocks: DataFrame) -> DataFrame:
    """``pair, count, best``: documents that link a pair, and whether its first id has no better one."""
    listed = blocks.select(F.explode(F.arrays_zip("pairs", "holders")).alias("_p")).select("_p.*")
    counts = listed.groupBy(F.col("pairs").alias("pair")).agg(F.sum("holders").alias("count"))
    # An id has no more partners than the other vocabulary has entries.
    highest = F.max("count").over(Window.partitionBy(F.shiftright("pair", PAIR_BITS)))
    return counts.withColumn("best", F.col("count") == highest)


def align_tokens(docs: DataFrame, byte_vocabulary: str, piece_model: str) -> DataFrame:
    """Tokens, groups and links of every document (``doc_id, text``) and how usual its links are.

    Returns ``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256``.
    """
    blocks = stage_table(aligned_blocks(docs, byte_vocabulary, piece_model), "aligned-blocks")
    counts = stage_table(pair_counts(blocks), "pair-counts")
    listed = blocks.select("block", F.posexplode("pairs").alias("place", "pair"))
    usual = F.struct("place", "count", "best")
    known = join_small(listed, counts, "pair").groupBy("block").agg(F.sort_array(F.collect_list(usual)).alias("_usual"))
    known = known.select("block", F.col("_usual.count").alias("counts"), F.col("_usual.best").alias("bests"))

    figures = ["n_a", "n_b", "n_groups", "n_links"]

    def finish(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                out = pd.DataFrame({"doc_id": pd.Series(list(row.doc_ids), dtype=object), **{c: getattr(row, c) for c in figures}})
                at, times = np.frombuffer(row.at, dtype="<i4"), np.frombuffer(row.times, dtype="<i8")
                borders = np.concatenate([[0], np.cumsum(row.entries)])
                for name, values in (("n_best", row.bests), ("count_sum", row.counts)):
                    sums = np.concatenate([[0], np.cumsum(times * np.asarray(values, dtype=np.int64)[at])]) if len(at) else np.zeros(1, np.int64)
                    out[name] = sums[borders[1:]] - sums[borders[:-1]]
                yield out.assign(groups_sha256=row.groups_sha256)

    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, " + ", ".join(f"{c} long" for c in (*figures, "n_best", "count_sum"))
    columns = ["doc_ids", *figures, "groups_sha256", "entries", "at", "times", "counts", "bests"]
    return blocks.join(known, "block", "left").select(*columns).mapInPandas(finish, schema + ", groups_sha256 string")


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Align a byte-level and a piece vocabulary over every row of ``documents``."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return align_tokens(docs, vocabulary_file("byte_bpe_50k.json"), vocabulary_file("piece_bpe_32k.model"))
