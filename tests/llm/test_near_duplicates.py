"""Near-duplicate components against all pairs of full shingle sets."""

from __future__ import annotations

import random
import re

from fleetwear.llm.near_duplicates import drop_near_duplicates, near_duplicate_components


def exact_components(docs: list[tuple[int, str | None]]) -> dict[int, int]:
    sets = {}
    for d, text in docs:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[d] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    root = {d: d for d in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {d: low if r == high else r for d, r in root.items()}
    return root


def test_matches_all_pairs(spark):
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefgh", k=4))
    docs: list[tuple[int, str | None]] = [(0, None), (1, ""), (2, "Two words"), (3, "two  WORDS"), (4, "two words more")]
    for group in range(6):
        base = [word() for _ in range(120)]
        for copy in range(8):
            text = list(base)
            for _ in range(copy):
                text[rng.randrange(len(text))] = word()
            docs.append((len(docs), " ".join(text)))
    rng.shuffle(docs)
    found = near_duplicate_components(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == exact_components(docs)
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found)


def test_large_ids(spark):
    # Ids near the highest number, as hashes give them.
    text = " ".join(f"w{i}" for i in range(60))
    docs = spark.createDataFrame([(2**63 - 1 - i, f"{text} x{i}") for i in range(6)], "doc_id long, text string")
    assert {r["component_id"] for r in near_duplicate_components(docs).collect()} == {2**63 - 6}


def test_odd_rows(spark):
    rows = [(5, "same text here", 1), (5, "same text here", 1), (None, "same text here", 2), (7, "same text here", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept long")
    assert [r["kept"] for r in drop_near_duplicates(docs).collect()] == [1]
    wordless = spark.createDataFrame([(None, None, 1), (None, None, 1), (3, " ", 2), (3, " ", 2)], docs.schema)
    assert drop_near_duplicates(wordless).count() == 4
    assert near_duplicate_components(docs.limit(0)).count() == 0
