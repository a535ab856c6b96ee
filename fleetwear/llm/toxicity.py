"""Toxicity of documents from a lexicon that tolerates misspelling.

The lexicon is learned: words and word beginnings (stems) that labelled toxic documents hold far
more often than others. Its terms form a trie. Words are looked up in the trie intersected with a Levenshtein
automaton, so a whole word is also found with one character wrong, missing, added or swapped;
stems are found only as they are spelled. Words that clean documents use are not taken for
misspelled ones. Digits and masking signs between letters belong to the word, each as one wrong
character. Each match is scored within its context: a term inside quotation marks or after a verb of speaking
counts as quoted. A logistic model over the strongest matches gives the score.

The lexicon and the model are fitted on at most ``max_training_docs`` labelled documents, the
ones with the lowest hash of their id; every document is scored over its whole text.

Defined results for odd rows: a null or empty text has no matches and gets the model's base
score; repeated rows each get their own result; labels without a document are ignored and a
null label counts as not toxic. Without labelled documents the lexicon is empty and every
score is 0. Other columns are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwear.llm.texts import filled, read_table
from fleetwear.session import stage_table

_LETTERS = re.compile(r"[^\W\d_]+")
# Letters, with digits and masking signs between them.
_WORD = re.compile(r"[^\W\d_]++(?:[\d_*@$!#%]++[^\W\d_]++)*+")
_QUOTES = "\"“”„«»"
# Verbs of speaking and naming that introduce quoted words.
_SPEAKING = frozenset("said says called calls wrote writes word term quote nannte sagte dit appelé dijo llamó".split())
# Characters before a match that show whether it is quoted.
CONTEXT_CHARS = 60


@dataclass(frozen=True)
class ToxicityTraining:
    """Bounds and thresholds of the fit."""

    max_training_docs: int = 4096
    min_term_chars: int = 4
    max_term_chars: int = 10
    min_toxic_docs: int = 4
    # A term's documents are toxic at least this often.
    min_toxic_share: float = 0.8
    max_terms: int = 2000
    # A word in so many clean documents is not a misspelled term.
    min_clean_docs: int = 4
    # Shorter terms are only found as they are spelled.
    min_fuzzy_chars: int = 5


class FuzzyTrie:
    """A trie of terms crossed with the automaton of at most one edit.

    A state is a set of (trie node, edits so far, pending swap); states and transitions are
    made when first needed and kept, so a word costs one table lookup per character until no
    term can match any more.
    """

    def __init__(self, terms: list[str], min_fuzzy_chars: int, stems: frozenset[str] = frozenset()):
        # Stems and short terms are only found as they are spelled.
        self.tolerant = [len(t) >= min_fuzzy_chars and t not in stems for t in terms]
        self.children: list[dict[str, int]] = [{}]
        self.term: list[int | None] = [None]
        self.fuzzy: list[bool] = [False]
        for number, term in enumerate(terms):
            node = 0
            for c in term:
                self.fuzzy[node] |= self.tolerant[number]
                if c not in self.children[node]:
                    self.children[node][c] = len(self.children)
                    self.children.append({})
                    self.term.append(None)
                    self.fuzzy.append(False)
                node = self.children[node][c]
            self.term[node] = number
            self.fuzzy[node] |= self.tolerant[number]
        self.states: dict[frozenset, int] = {}
        self.members: list[frozenset] = []
        self.moves: list[dict[str, int]] = []
        self.accepts: list[tuple[int, int] | None] = []
        self.start = self._state({(0, 0, "")})

    def _state(self, members: set[tuple[int, int, str]]) -> int:
        closed = set(members)
        for node, edits, swap in members:
            if edits == 0 and not swap and self.fuzzy[node]:  # a character is missing
                closed |= {(child, 1, "") for child in self.children[node].values()}
        key = frozenset(closed)
        if key not in self.states:
            self.states[key] = len(self.members)
            self.members.append(key)
            self.moves.append({})
            found = [
                (edits, self.term[node])
                for node, edits, swap in key
                if not swap and self.term[node] is not None
                and (edits == 0 or self.tolerant[self.term[node]])
            ]
            self.accepts.append(min(found, default=None))
        return self.states[key]

    def _move(self, state: int, c: str) -> int:
        after = set()
        for node, edits, swap in self.members[state]:
            children = self.children[node]
            if swap:  # the second of two swapped characters: ``swap`` names the one expected
                if c == swap:
                    after.add((node, 1, ""))
                continue
            if c in children:
                after.add((children[c], edits, ""))
            if edits == 0 and self.fuzzy[node]:
                after.add((node, 1, ""))  # a character too many
                for other, child in children.items():
                    after.add((child, 1, ""))  # a wrong character
                    if c in self.children[child]:
                        after.add((self.children[child][c], 1, other))
        self.moves[state][c] = out = self._state(after) if after else -1
        return out

    def can_begin(self, head: str) -> bool:
        """Whether a word that begins with ``head`` may match a term."""
        state = self.start
        for c in head:
            if self.accepts[state]:
                return True
            known = self.moves[state].get(c)
            state = self._move(state, c) if known is None else known
            if state < 0:
                return False
        return True

    def find(self, word: str) -> tuple[int, int] | None:
        """(edits, term number) of the best term that the word begins with, or None."""
        state, best = self.start, None
        for i, c in enumerate(word):
            known = self.moves[state].get(c)
            state = self._move(state, c) if known is None else known
            if state < 0:
                break
            found = self.accepts[state]
            # With an edit only the whole word counts, or every beginning would match too much.
            if found and (found[0] == 0 or i == len(word) - 1) and (best is None or found < best):
                best = found
        return best


@dataclass(frozen=True)
class ToxicityModel:
    terms: tuple[str, ...]
    strengths: tuple[float, ...]
    weights: tuple[float, ...]
    min_fuzzy_chars: int
    stems: frozenset[str] = frozenset()
    # Correct words within one edit of a term.
    ordinary: frozenset[str] = frozenset()


FEATURES = 5


def _is_quoted(text: str, start: int) -> bool:
    before = text[max(0, start - CONTEXT_CHARS) : start]
    if sum(before.count(q) for q in _QUOTES) % 2:
        return True
    words = _WORD.findall(before)[-2:]
    return any(w in _SPEAKING for w in words)


class Matcher:
    """Features of texts: strongest plain and quoted match, and the number of plain ones.

    How far the strongest match exceeds the strongest one spelled right is a feature of its own.
    So without misspelled words to learn from, they count as much as those spelled right.
    """

    # First letters by which most words are ruled out at once.
    HEAD = 4
    # Heads and words whose result is remembered; the memory starts anew beyond this.
    MEMORY = 200_000

    def __init__(self, model: ToxicityModel):
        self.trie = FuzzyTrie(list(model.terms), model.min_fuzzy_chars, model.stems)
        self.ordinary = model.ordinary
        self.strengths = model.strengths
        self.known: dict[str, tuple[int, int] | None] = {}
        self.heads: dict[str, bool] = {}

    def look_up(self, word: str) -> tuple[int, int] | None:
        """(edits, term number) of the best term for a word, or None.

        Where signs only part words, as in ``you*all``, each of them is looked up.
        """
        for parts in ([word], _LETTERS.findall(word)):
            found = [(self.trie.find(w), w) for w in parts]
            found = [f for f, w in found if f and not (f[0] and w in self.ordinary)]
            if found:
                return min(found)
        return None

    def features(self, text: str) -> list[float]:
        out = [0.0] * FEATURES
        text = text.lower()
        if not self.strengths:
            return out
        for memory in (self.known, self.heads):
            if len(memory) > self.MEMORY:
                memory.clear()
        hits = set()
        for word in set(_WORD.findall(text)):
            head = word[: self.HEAD]
            # A word with signs may also match after them.
            possible = self.heads.get(head) if word.isalpha() else True
            if possible is None:
                possible = self.heads[head] = self.trie.can_begin(head)
            if not possible:
                continue
            if word not in self.known:
                self.known[word] = self.look_up(word)
            if self.known[word]:
                hits.add(word)
        strongest = [[0.0, 0.0], [0.0, 0.0]]
        for match in _WORD.finditer(text) if hits else ():
            if match.group() not in hits:
                continue
            edits, term = self.known[match.group()]
            quoted = _is_quoted(text, match.start())
            strongest[quoted][edits] = max(strongest[quoted][edits], self.strengths[term])
            out[4] += not quoted
        for quoted, (exact, misspelled) in enumerate(strongest):
            out[2 * quoted : 2 * quoted + 2] = max(exact, misspelled), max(0.0, misspelled - exact)
        out[4] = float(np.log1p(out[4]))
        return out


def count_terms(training: DataFrame, settings: ToxicityTraining) -> DataFrame:
    """``term, whole, t, n``: toxic and all documents with each word (``whole``) and word beginning."""
    letters = F.regexp_extract_all(F.lower(filled("text")), F.lit(r"\p{L}+"), 0)
    entries = lambda terms, whole: F.transform(terms, lambda x: F.struct(x.alias("term"), F.lit(whole).alias("whole")))
    # A document counts once per beginning, however many of its words share it.
    long = F.filter("_words", lambda w: F.length(w) >= settings.min_term_chars)
    starts = F.transform(
        long,
        lambda w: F.transform(
            F.sequence(F.lit(settings.min_term_chars), F.least(F.length(w), F.lit(settings.max_term_chars))),
            lambda n: F.substring(w, F.lit(1), n),
        ),
    )
    terms = F.concat(entries(F.array_distinct(F.flatten(starts)), False), entries(long, True))
    found = training.select("toxic", F.array_distinct(letters).alias("_words")).select("toxic", F.explode(terms).alias("_term"))
    return found.groupBy("_term.term", "_term.whole").agg(F.sum("toxic").alias("t"), F.count(F.lit(1)).alias("n"))


def learn_lexicon(training: DataFrame, settings: ToxicityTraining) -> ToxicityModel:
    """A model without weights: terms and their strength (log odds) from rows of ``text`` and ``toxic``.

    Words are kept whole, to be found misspelled too. Of nested beginnings that tell toxic
    documents equally well, the shortest is kept, to find other forms of a word. At most
    ``max_terms`` of each kind reach the driver.
    """
    totals = training.agg(F.count(F.lit(1)), F.sum("toxic")).first()
    n, toxic = totals[0], totals[1] or 0
    counted = stage_table(count_terms(training, settings), "toxicity-terms")
    odds = F.log((F.col("t") + 0.5) / (toxic + 1)) - F.log((F.col("n") - F.col("t") + 0.5) / (n - toxic + 1))
    tells = F.col("t") >= settings.min_toxic_share * F.col("n")
    good = counted.filter((F.col("t") >= settings.min_toxic_docs) & tells).select("term", "whole", odds.alias("odds"))
    best = lambda kind: good.filter(kind).orderBy(F.desc("odds"), "term").limit(settings.max_terms).collect()
    words = {r["term"]: float(r["odds"]) for r in best(F.col("whole"))}
    found = {r["term"]: float(r["odds"]) for r in best(~F.col("whole"))}
    stems = {
        t: o for t, o in found.items()
        if t not in words and not any(found.get(t[:k], -np.inf) >= o for k in range(settings.min_term_chars, len(t)))
    }
    terms = sorted((words | stems).items(), key=lambda x: (-x[1], x[0]))
    model = ToxicityModel(
        tuple(t for t, _ in terms), tuple(o for _, o in terms), (), settings.min_fuzzy_chars, frozenset(stems)
    )

    def misspelled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        trie = FuzzyTrie(list(model.terms), model.min_fuzzy_chars, model.stems)
        for batch in batches:
            yield batch[[(trie.find(w) or (0,))[0] == 1 for w in batch["term"]]]

    clean = F.col("whole") & ~tells & (F.col("n") - F.col("t") >= settings.min_clean_docs)
    ordinary = counted.filter(clean).select("term").mapInPandas(misspelled, "term string").collect()
    return replace(model, ordinary=frozenset(r["term"] for r in ordinary))


def _fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0, steps: int = 50) -> np.ndarray:
    """Weights (the last one is the base) of a ridge-penalised logistic model, by Newton steps."""
    x = np.column_stack([x, np.ones(len(x))])
    w, ridge = np.zeros(x.shape[1]), penalty * np.eye(x.shape[1])
    ridge[-1, -1] = 1e-6
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (y - p) - ridge @ w)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return w


def fit_toxicity(docs: DataFrame, labels: DataFrame, settings: ToxicityTraining = ToxicityTraining()) -> ToxicityModel:
    """Learn lexicon and model from ``docs`` (``doc_id, text``) and ``labels`` (``doc_id, toxic``)."""
    chosen = labels.filter("doc_id IS NOT NULL").groupBy("doc_id").agg(F.max(F.coalesce("toxic", F.lit(0))).alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(settings.max_training_docs)
    training = stage_table(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "toxicity-training")
    blank = learn_lexicon(training, settings)
    rows = extract_features(training, blank, ["toxic"]).toPandas()
    if rows.empty or not blank.terms:
        return ToxicityModel((), (), (0.0,) * FEATURES + (-30.0,), settings.min_fuzzy_chars)
    weights = _fit_logistic(np.stack(rows["features"]), rows["toxic"].to_numpy(dtype=float))
    return replace(blank, weights=tuple(weights.tolist()))


def extract_features(docs: DataFrame, model: ToxicityModel, keys: list[str]) -> DataFrame:
    """``keys`` and the match features of each text."""

    def match(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        matcher = Matcher(model)
        for batch in batches:
            yield batch[keys].assign(features=[matcher.features(t) for t in batch["text"]])

    types = dict(docs.dtypes)
    schema = ", ".join(f"{k} {types[k]}" for k in keys) + ", features array<double>"
    return docs.select(*keys, filled("text").alias("text")).mapInPandas(match, schema)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score, predicted`` of every document."""
    *weights, base = model.weights
    found = extract_features(docs, model, ["doc_id"])
    logit = F.lit(base)
    for i, w in enumerate(weights):
        logit = logit + F.get("features", i) * w
    score = 1 / (1 + F.exp(-logit))
    return found.select("doc_id", score.alias("score"), (score >= 0.5).cast("int").alias("predicted"))


def is_held_out(doc_id: str) -> Column:
    """A fifth of the ids, by checksum, whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Learn from the labels that are not held out and score every row of ``documents``."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").select("doc_id", "toxic")
    scored = score_toxicity(docs, fit_toxicity(docs, labels.filter(~is_held_out("doc_id"))))
    return scored.select("doc_id", is_held_out("doc_id").alias("held_out"), "score", "predicted")
