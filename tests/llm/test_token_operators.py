"""Packing, alignment of tokenizers and divergence of sources against plain computations."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from fleetwear.llm import alignment, divergence
from fleetwear.llm.cached_tokenizer import CachedTokenizer, vocabulary_file
from fleetwear.llm.packing import PackingRules, pack, pack_documents

# Made-up texts with unusual blanks, special strings, signs of many bytes and runs without blanks.
TEXTS = [
    "The cat sat on the mat. Don't  stop!\n\n  x\ty", "caf\u00e9\u00a0au lait \u4e2d\u6587 \U0001f600", "<|endoftext|> <s> </s> a<|startoftext|>b", None, "",
    " ", "\n", "a\x1c b\x85c\u2028d", "x" * 300 + " " * 50 + "1234567", "The cat", "The cat", "I\u0307 \u03a3\u03a3 e\u0301 \u0301", "=" * 5000,
]


def documents(spark, texts=TEXTS):
    return spark.createDataFrame([(i if i != 9 else None, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, start string")


def test_pieces_are_the_documents_tokens(spark):
    tokenizer = Tokenizer.from_file(vocabulary_file("word_bpe_49k.json"))
    expected = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for i, t in enumerate(TEXTS)}
    expected[None] = expected.pop(9)
    docs, rules = documents(spark).coalesce(1), PackingRules(capacity=16)
    rows = pack_documents(docs, vocabulary_file("word_bpe_49k.json"), rules).collect()
    found, sequences = defaultdict(dict), defaultdict(dict)
    for r in rows:
        assert len(r["ids"]) == 4 * r["length"] and r["doc_tokens"] == len(expected[r["doc_id"]])
        found[r["doc_id"]][r["start"]] = np.frombuffer(r["ids"], "<u4").tolist()
        sequences[r["sequence_id"]][r["offset"]] = r["length"]
    assert {d: [i for _, ids in sorted(p.items()) for i in ids] for d, p in found.items()} == expected
    for pieces in sequences.values():
        ends = [0]
        for offset, length in sorted(pieces.items()):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] in (1, 2, 4, 8, 16)
    assert pack_documents(docs.limit(0), vocabulary_file("word_bpe_49k.json")).count() == 0


def test_sequences_have_similar_costs():
    rng, rules = random.Random(4), PackingRules(quadratic=6.0)
    lengths = [int(rng.lognormvariate(5.5, 1.2)) + 1 for _ in range(4000)]
    cost = Counter()
    for _, _, length, sequence, _ in pack(lengths, rules):
        cost[sequence] += rules.linear * length + rules.quadratic * length**2
    in_order, at = Counter(), 0
    for length in lengths:
        in_order[at // rules.capacity] += rules.linear * length + rules.quadratic * length**2
        at += length
    spread = lambda c: np.std(list(c.values())[:-12]) / np.mean(list(c.values())[:-12])
    assert spread(cost) < spread(in_order)
    assert len(pack(lengths, rules)) < 1.25 * len(lengths)


def plain_alignment(text: str | None, first: Tokenizer, second) -> list[tuple[list[int], list[int]]]:
    alphabet = alignment.byte_level_alphabet()
    if not text:
        return []
    ids = first.encode(" " + text, add_special_tokens=False).ids
    a = [(i, bytes(alphabet[c] for c in first.id_to_token(i))) for i in ids]
    piece = lambda i: bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("\u2581", " ").encode()
    b = [(i, piece(i)) for i in second.encode(text)]
    if not b"".join(x for _, x in a) == b"".join(x for _, x in b) == b" " + text.encode():
        return []
    groups, x, y = [([], [])], 0, 0
    while a or b:
        if x <= y:
            i, raw = a.pop(0)
            groups[-1][0].append(i)
            x += len(raw)
        else:
            i, raw = b.pop(0)
            groups[-1][1].append(i)
            y += len(raw)
        if x == y:
            groups.append(([], []))
    return groups[:-1]


@pytest.mark.parametrize("listed", [4096, 2])
def test_alignment_matches_a_plain_walk(spark, listed, monkeypatch):
    monkeypatch.setattr(alignment, "MAX_LISTED_LINKS", listed)
    files = vocabulary_file("byte_bpe_50k.json"), vocabulary_file("piece_bpe_32k.model")
    first, second = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    first.encode_special_tokens = True
    groups = [plain_alignment(t, first, second) for t in TEXTS]
    links = [[(x, y) for a, b in g for x in a for y in b] for g in groups]
    count = Counter(pair for found in links for pair in set(found))
    best = {x: max(n for (a, _), n in count.items() if a == x) for x, _ in count}
    rows = {r["doc_id"]: r for r in alignment.align_tokens(documents(spark), *files).collect()}
    assert len(rows) == len(TEXTS)
    for i, (g, found) in enumerate(zip(groups, links)):
        r = rows[i if i != 9 else None]
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in g)
        assert r["groups_sha256"] == (hashlib.sha256(text.encode()).hexdigest() if g else "")
        assert (r["n_a"], r["n_b"]) == (sum(len(a) for a, _ in g), sum(len(b) for _, b in g))
        assert (r["n_groups"], r["n_links"]) == (len(g), len(found))
        assert r["n_best"] == sum(count[p] == best[p[0]] for p in found) and r["count_sum"] == sum(count[p] for p in found)
    assert alignment.align_tokens(documents(spark).limit(0), *files).count() == 0


def plain_audit(rows: list[tuple], least: int, top: int) -> set[tuple]:
    rows = [tuple(x or "" for x in r) for r in rows]
    terms = lambda t: re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t))
    out = set()
    for lang in {r[0] for r in rows}:
        mine = [r for r in rows if r[0] == lang]
        held = Counter(t for r in mine for t in set(terms(r[2])))
        kept = {t for t, n in held.items() if n >= least}
        counts = {s: Counter(t for r in mine if r[1] == s for t in terms(r[2]) if t in kept) for s in {r[1] for r in mine}}
        share = lambda c: {t: 1 + 10**9 * (c[t] + 5) // (sum(c.values()) + 5 * len(kept)) for t in kept}
        p, q = {s: share(c) for s, c in counts.items()}, share(sum(counts.values(), Counter()))
        for s in counts:
            pairs = sorted((-sum(abs(p[s][t] - p[o][t]) for t in kept), o.encode()) for o in counts if o != s)
            own = sorted((q[t] - p[s][t], t.encode()) for t in kept if counts[s][t] and p[s][t] > q[t])[:top]
            for part, found in (("pair", pairs), ("term", own)):
                out |= {(lang, s, part, item.decode(), -v, i + 1) for i, (v, item) in enumerate(found)}
    return out


@pytest.mark.parametrize("blocks", [(64, 8192), (2, 3)])
def test_audit_matches_plain_counts(spark, blocks, monkeypatch):
    monkeypatch.setattr(divergence, "SOURCES_PER_BLOCK", blocks[0])
    monkeypatch.setattr(divergence, "TERMS_PER_BLOCK", blocks[1])
    rng = random.Random(6)
    words = ["Alpha", "beta", "GAMMA", "d\u00e9lta", "\u00c9psilon", "z\u4e2d", "eta-theta", "iota9kappa", "mu"]
    rows = [(rng.choice(["en", "fr", None]), rng.choice(["a", "b", "c", "d", "\u00e9", None]), " ".join(rng.choices(words, range(1, 10), k=rng.randint(0, 9)))) for _ in range(150)]
    rows += [("xx", "empty", None), ("xx", "bare", "one"), ("en", "none", "")]
    docs = spark.createDataFrame([(*r, "own") for r in rows], "lang string, source string, text string, term string")
    found = divergence.audit_sources(docs, 6, 4).select("lang", "source", "part", "item", "value", "rank").collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == plain_audit(rows, 6, 4)
    assert divergence.audit_sources(docs.limit(0)).count() == 0


def test_letters_are_encoded_once_before_any_sign():
    tokenizer = CachedTokenizer(vocabulary_file("word_bpe_49k.json"), keeps_blanks=False)
    tokenizer.encode(["wear, wear. wear### wear(s) wear"])
    assert set(tokenizer.known) == {"wear", ",", ".", "###", "(s)"}


def test_cut_texts_have_the_ids_of_whole_texts():
    # Made-up texts that mix letters, signs, blanks, accents and the strings of special tokens.
    parts = ["don't", "IT'S", "'s", "é", "e\u0301", "É", "ß", "ÿ", "Σ", "ς", "İ", "µ", "ª", "×", "x", "Ab", "12", "½", "_", "<", "\u0338",
             "|", "<|endoftext|>", "<|ENDOFTEXT|>", "</w>", "中文", "👍🏽", ".", "...", "’", "-", " ", " ", "\n", "\t", "\r", "\x0b", "\x0c",
             "\x1c", "\x85", "\xa0", "\u2003", "\u200d", "\x00", "ǆ", "ﬁ"]
    rng = random.Random(3)
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(20_000)]
    for name, keeps_blanks in (("word_bpe_49k.json", False), ("byte_bpe_50k.json", True)):
        tokenizer = CachedTokenizer(vocabulary_file(name), keeps_blanks)
        whole = Tokenizer.from_file(vocabulary_file(name)).encode_batch(texts, add_special_tokens=False)
        for text, ids, expected in zip(texts, tokenizer.encode(texts), whole):
            assert np.frombuffer(ids, dtype="<u4").tolist() == expected.ids, text


def test_few_remembered_words_give_the_same_tokens():
    texts = [f"engine {i} runs, part{i % 7} wears\tout: {i * i}!" for i in range(600)]
    path = vocabulary_file("byte_bpe_50k.json")
    few = CachedTokenizer(path, keeps_blanks=True, max_words=50)
    assert few.encode(texts) == CachedTokenizer(path, keeps_blanks=True).encode(texts)
    # Words of one call may pass the bound; later ones are not kept.
    kept = len(few.known)
    few.encode([f"other{i} words{i}" for i in range(300)])
    assert len(few.known) == kept
