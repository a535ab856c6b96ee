"""Quality measurements, secret search, fingerprints and encoding on small texts."""

from __future__ import annotations

import hashlib
import random
import re
import time

import pytest
import sentencepiece

from fleetwear.llm import fingerprints
from fleetwear.llm.fingerprints import compare_with_edits
from fleetwear.llm.quality import judge_documents, keep_good_documents
from fleetwear.llm.secrets import BASE_RULES, MORE_RULES, find_secrets, required_texts, search_texts
from fleetwear.llm.subwords import encode_documents, load_pieces, merge_unit

TEXTS = ["a b c d e f a b c d e x", "one\ntwo\none\n\n", "", None, "$ a|b # é 漢字 " * 9, "plain words only here " * 2, "w " * 30]


def repeated_words(words: list[str]) -> int:
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    return len({i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)})


def test_quality_matches_plain_counts(spark):
    docs = spark.createDataFrame([(i, t, "h") for i, t in enumerate(TEXTS)], "doc_id long, text string, source string")
    rows = {r["doc_id"]: r for r in judge_documents(docs).collect()}
    for i, text in enumerate(TEXTS):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        lines = [x for x in (text or "").split("\n") if x.strip(" \t\n\x0b\x0c\r")]
        got = [rows[i][c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
        symbols = sum(c in "#*$%&|<>" for c in text or "")
        assert got == [len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), repeated_words(words)]
    kept = {i for i, r in rows.items() if r["kept"]}
    assert {r["doc_id"] for r in keep_good_documents(docs).collect()} == kept


def test_symbols_and_repeated_lines_reject_documents_and_hosts(spark):
    # Made-up junk: signs after words, and one line again and again between others.
    words = lambda k: [f"w{k}x{i}" for i in range(12)]
    signs = " ".join(w + "%%%" for w in words(0))
    lines = "\n".join(x for i in range(8) for x in (" ".join(words(i)), "Menu"))
    texts = [(1, signs, "a"), (2, lines, "a"), (3, " ".join(words(1)) + " 5%", "a")]
    texts += [(10 + i, signs, "junk") for i in range(60)] + [(70, " ".join(words(2)), "junk")]
    texts += [(100 + i, " ".join(words(i)), f"good{i % 9}") for i in range(90)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, source string")
    rows = {r["doc_id"]: r for r in judge_documents(docs).collect()}
    assert not any(r["base_failed"] for r in rows.values())
    kept = {i for i, r in rows.items() if r["kept"]}
    assert kept == {3, *range(100, 190)}
    assert {r["doc_id"] for r in keep_good_documents(docs).collect()} == kept


def test_secrets(spark):
    # Made-up credentials.
    text = "é Api_Key = 'abc123XYZ' and AKIA" + "A1" * 9 + " then " + "0af" * 9 + " token: short"
    docs = spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")
    found, empty = find_secrets(docs).orderBy("doc_id").collect()
    assert (found["n_assign"], found["n_access"], found["n_hex"]) == (1, 1, 1)
    assert found["base_sha256"] == hashlib.sha256(found["spans"].encode()).hexdigest()
    assert found["spans"].startswith("assign:2:22,access:28:") and empty["spans"] == ""
    assert required_texts(r"x[0-9]+") == [] and frozenset({"token", "secret"}) in required_texts(r"(token|secret)[0-9]+")


def test_long_runs_of_letters_are_searched_quickly(spark):
    # Made-up login in an address after a million letters.
    text = "x" * 1_000_000 + " ftp://me:secretword@host/ " + "y" * 1_000_000
    started = time.monotonic()
    assert search_texts([text], (*BASE_RULES, *MORE_RULES))[0][0][0] == 1_000_001
    assert time.monotonic() - started < 20


def plain_fingerprint(text: str) -> tuple:
    """Sums that equal multisets of lines share: here simply the sorted lines."""
    return tuple(sorted(line for line in text.split("\n") if line))


def test_fingerprints_match_plain_edits(spark):
    """Every row's edit, digest and equality of fingerprints, over borders of ranges and repeated rows."""
    rng = random.Random(2)
    line = lambda: " ".join(rng.choices("abcdefgh", k=rng.randint(0, 6)))
    docs = [(rng.choice([i, i * 1000]), "\n".join(line() for _ in range(rng.randint(0, 5)))) for i in range(40)]
    docs = list(dict(docs).items())
    frame = spark.createDataFrame([*docs, docs[3], docs[3]], "doc_id long, text string")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(fingerprints, "RANGE_DOCS", 7)
        rows = compare_with_edits(frame).collect()
    assert len(rows) == len(docs) + 2
    order = sorted(docs)
    texts, prints = dict(docs), {}
    for r in rows:
        text, at = texts[r["doc_id"]], [d for d, _ in order].index(r["doc_id"])
        following, quarter = order[(at + 1) % len(order)][1], len(text) // 4
        edited = text[: len(text) - quarter] + following[:quarter]
        assert r["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest() and r["n_chars"] == len(text)
        for t, name in ((text, "fingerprint"), (edited, "edited_fingerprint")):
            assert prints.setdefault(plain_fingerprint(t), r[name]) == r[name]
    assert len(set(prints.values())) == len(prints)


def test_fingerprints(spark):
    a, b = "one two three\nfour five six seven", "four five six seven\none two three"
    docs = spark.createDataFrame([(1, a), (2, b), (3, a), (4, None)], "doc_id long, text string")
    rows = {r["doc_id"]: r for r in compare_with_edits(docs).collect()}
    assert rows[1]["fingerprint"] == rows[2]["fingerprint"] == rows[3]["fingerprint"] != rows[4]["fingerprint"]
    assert rows[1]["near_next"] == 1.0 and rows[3]["near_next"] == 0.0 and rows[1]["near_edited"] > 0.3
    quarter = len(a) // 4
    edited = a[: len(a) - quarter] + b[:quarter]
    assert rows[1]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()


def test_long_repetitive_text_stays_alike_after_an_edit(spark):
    docs = spark.createDataFrame([(1, "same pair " * 40_000), (2, "other words here " * 30_000)], "doc_id long, text string")
    rows = {r["doc_id"]: r for r in compare_with_edits(docs).collect()}
    assert rows[1]["near_edited"] > 0.7 and rows[2]["near_edited"] > 0.7


def test_encoding_equals_the_library(spark):
    import os

    model = sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    )
    texts = [*TEXTS, "Hello  world\n\tx  ", "x" * 70 + "abcabc" * 20, "don't stop, (now). v1.2"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in encode_documents(docs, load_pieces()).collect():
        assert list(row["ids"]) == model.encode(texts[row["doc_id"]] or "") and row["restored"]
    assert merge_unit("▁international", load_pieces()) == model.encode("international")


def test_encoding_does_not_depend_on_the_vocabulary(spark):
    # Made-up texts: repeated words, a word without blanks beyond the fold, bytes without a piece.
    texts = ["the cat and the cat", "internationalisation " * 3, "x" * 500 + " the", "中\U0001f9ff \n\n the cat", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    pieces = load_pieces()
    found = [sorted((r["doc_id"], list(r["ids"])) for r in encode_documents(docs, pieces, n).collect()) for n in (0, 2, 1000)]
    assert found[0] == found[1] == found[2]
