"""Search for credentials with a trigram index.

Each rule is a regular expression. From its syntax tree follows a Boolean query: every match
must hold one text out of each of several sets, and a text can only occur where all of its
trigrams do. For each block of documents an inverted index lists, per trigram that some rule
asks for, the documents that hold it; postings are intersected and united as the query says,
and only the documents that remain are searched with the expression. A rule without any
mandatory trigram searches all documents.

Defined results for odd rows: a null text is the empty text and has no secrets; repeated rows
each get their own result. Other columns are ignored.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from re import _constants as codes
from re import _parser as syntax

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwear.llm.texts import filled, read_table

# Sets of alternative texts in a query are closed before they grow beyond this.
MAX_ALTERNATIVES = 64


def required_texts(pattern: str) -> list[frozenset[str]]:
    """Sets of lower-case texts; every match of the pattern holds one text of each set."""
    found: list[frozenset[str]] = []
    _walk(syntax.parse(pattern), {""}, found, True)
    return [s for s in found if min(map(len, s)) >= 3]


def _walk(tree, texts: set[str], found: list[frozenset[str]], last: bool = False) -> set[str]:
    """Extend ``texts``, the possible endings so far, by a sequence of syntax nodes."""
    for code, value in tree:
        parts = _alternatives(code, value)
        if parts is not None and len(texts) * len(parts) <= MAX_ALTERNATIVES:
            texts = {a + b for a in texts for b in parts}
            continue
        found.append(frozenset(texts))
        texts = {""}
        if code is codes.SUBPATTERN:
            texts = _walk(value[3], texts, found)
        elif code in (codes.MAX_REPEAT, codes.MIN_REPEAT) and value[0] > 0:
            found.append(frozenset(_walk(value[2], {""}, found)))
    if last:
        found.append(frozenset(texts))
    return texts


def _alternatives(code, value) -> set[str] | None:
    """All texts that a syntax node can match, if they are few; else None."""
    if code is codes.LITERAL:
        return {chr(value).lower()}
    if code is codes.IN and all(c is codes.LITERAL for c, _ in value):
        return {chr(v).lower() for _, v in value}
    if code is codes.SUBPATTERN:
        return _sequence(value[3])
    if code is codes.BRANCH:
        branches = [_sequence(b) for b in value[1]]
        return None if None in branches else set().union(*branches)
    if code is codes.MAX_REPEAT and value[1] == 1:
        inner = _sequence(value[2])
        return None if inner is None else inner | ({""} if value[0] == 0 else set())
    return None


def _sequence(tree) -> set[str] | None:
    texts = {""}
    for code, value in tree:
        parts = _alternatives(code, value)
        if parts is None or len(texts) * len(parts) > MAX_ALTERNATIVES:
            return None
        texts = {a + b for a in texts for b in parts}
    return texts


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret: what it looks like and how long its ``group`` must be."""

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0
    any_case: bool = False

    @cached_property
    def compiled(self) -> re.Pattern:
        return re.compile(self.pattern, re.ASCII | (re.IGNORECASE if self.any_case else 0))

    @cached_property
    def query(self) -> list[list[list[int]]]:
        """All of: any of: all of these trigrams."""
        return [[trigrams(t) for t in sorted(texts)] for texts in required_texts(self.pattern)]

    def spans(self, text: str) -> list[tuple[int, int]]:
        found = self.compiled.finditer(text)
        return [m.span() for m in found if m.end(self.group) - m.start(self.group) >= self.min_length]


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=6, group=2, any_case=True,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_length=20),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
MORE_RULES = (
    SecretRule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    SecretRule("repository_token", r"gh[pousr]_[A-Za-z0-9]+", min_length=40),
    SecretRule("chat_token", r"xox[abprs]-[A-Za-z0-9-]+", min_length=15),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
    SecretRule("map_key", r"AIza[A-Za-z0-9_-]+", min_length=39),
    SecretRule("payment_key", r"[rs]k_live_[A-Za-z0-9]+", min_length=24),
    SecretRule("url_login", r"[A-Za-z][A-Za-z0-9+.-]{0,31}://[^/\s:@]+:[^/\s:@]+@"),
)


def trigrams(text: str) -> list[int]:
    """The trigrams of a text's bytes as numbers."""
    raw = text.encode()
    return sorted({raw[i] | raw[i + 1] << 8 | raw[i + 2] << 16 for i in range(len(raw) - 2)})


_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class BlockIndex:
    """Inverted index of a block of texts over the trigrams that the rules ask for."""

    def __init__(self, texts: list[str], wanted: np.ndarray):
        raw = [t.encode("utf-8", "replace") for t in texts]
        data = _LOWER[np.frombuffer(b"\0\0".join(raw) + b"\0\0", dtype=np.uint8)]
        ends = np.cumsum([len(r) + 2 for r in raw])
        grams = data[:-2].astype(np.uint32)
        grams |= data[1:-1].astype(np.uint32) << 8
        grams |= data[2:].astype(np.uint32) << 16
        at = np.flatnonzero(wanted[grams])
        documents = np.searchsorted(ends, at, side="right")
        pairs = np.unique(grams[at].astype(np.int64) << 32 | documents)
        found, first = np.unique(pairs >> 32, return_index=True)
        self.postings = dict(zip(found.tolist(), np.split(pairs & 0xFFFFFFFF, first[1:])))
        self.all = np.arange(len(texts))

    def candidates(self, query: list[list[list[int]]]) -> np.ndarray:
        """Numbers of the documents that satisfy a query."""
        none, result = self.all[:0], self.all
        for choices in query:
            matching = none
            for grams in choices:
                holding = self.all
                for gram in grams:
                    holding = np.intersect1d(holding, self.postings.get(gram, none), assume_unique=True)
                matching = np.union1d(matching, holding)
            result = np.intersect1d(result, matching, assume_unique=True)
        return result


# Characters of text that one index covers.
BLOCK_CHARS = 1 << 21


def _blocks(texts: list[str]) -> Iterator[tuple[int, int]]:
    start, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= BLOCK_CHARS or i == len(texts) - 1:
            yield start, i + 1
            start, size = i + 1, 0


def search_texts(texts: list[str], rules: tuple[SecretRule, ...]) -> list[list[tuple[int, int, int]]]:
    """``start, rule number, end`` of every match in each text, sorted."""
    wanted = np.zeros(1 << 24, dtype=bool)
    for rule in rules:
        for choices in rule.query:
            for grams in choices:
                wanted[grams] = True
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for lo, hi in _blocks(texts):
        index = BlockIndex(texts[lo:hi], wanted)
        for number, rule in enumerate(rules):
            for i in index.candidates(rule.query):
                found[lo + i] += [(start, number, end) for start, end in rule.spans(texts[lo + i])]
    return [sorted(f) for f in found]


def find_secrets(
    docs: DataFrame, base: tuple[SecretRule, ...] = BASE_RULES, more: tuple[SecretRule, ...] = MORE_RULES
) -> DataFrame:
    """Per document the number of secrets of each base kind, a digest of those, and all spans.

    ``spans`` lists ``kind:start:end`` (code points, end exclusive) by start and then rule;
    ``base_sha256`` is the digest of the same list with base kinds only.
    """
    rules = (*base, *more)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for found in search_texts(batch["text"].tolist(), rules):
                shown = [(n, f"{rules[n].kind}:{start}:{end}") for start, n, end in found]
                counts = [sum(n == i for n, _ in shown) for i in range(len(base))]
                own = ",".join(s for n, s in shown if n < len(base))
                rows.append((*counts, hashlib.sha256(own.encode()).hexdigest(), ",".join(s for _, s in shown)))
            out = pd.DataFrame(rows, columns=[*(f"n_{r.kind}" for r in base), "base_sha256", "spans"])
            out.insert(0, "doc_id", batch["doc_id"].to_numpy())
            yield out

    counts = ", ".join(f"n_{r.kind} long" for r in base)
    source = docs.select("doc_id", filled("text").alias("text"))
    return source.mapInPandas(search, f"doc_id {dict(docs.dtypes)['doc_id']}, {counts}, base_sha256 string, spans string")


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Search every row of ``documents``."""
    return find_secrets(read_table(spark, folder, "documents"))
