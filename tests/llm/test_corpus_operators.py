"""Mixing, repeated passages, tool calls, misspelled terms and the corpus pipeline on small rows."""

from __future__ import annotations

import json
import random

import corpus_pipeline
from fleetwear.llm.mixing import Mix, mix_documents, repeat_to_mix, share_budget
from fleetwear.llm.repeated_passages import remove_repeated_passages, repeated_spans
from fleetwear.llm.tool_calls import link_tool_calls
from fleetwear.llm.toxicity import FuzzyTrie, fit_toxicity, score_toxicity

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


def test_budget_goes_to_siblings_before_ancestors(spark):
    leaves = [("d", "en", "a", 100, 5), ("d", "en", "b", 10, 5), ("d", "fr", "c", 5, 1), (None, "en", "a", 500, 5)]
    leaves = spark.createDataFrame(leaves, "domain string, lang string, source string, tokens long, docs long")
    weights = {("d",): 1, (None,): 1, ("d", "en"): 1, ("d", "fr"): 1, ("d", "en", "a"): 1, ("d", "en", "b"): 1}
    shared = share_budget(leaves, Mix(total_tokens=100, weights=weights, max_epochs=1)).collect()
    # Half for each domain; French can take 5 of 25, source b 10 of 22, and their siblings the rest.
    assert {(r["domain"], r["source"]): r["budget"] for r in shared} == {("d", "a"): 35, ("d", "b"): 10, ("d", "c"): 5, (None, "a"): 50}


def test_mix_takes_a_prefix_of_each_source(spark):
    rows = [(i, "one two three four", "en", "s" if i % 3 else None, 18, "x") for i in range(60)] + [(None, None, None, None, None, None)]
    docs = spark.createDataFrame(rows, DOCUMENT + ", copies string")
    # Each of the two sources may fall short by less than one document.
    for total in (120, 240, 400):
        taken = repeat_to_mix(docs, Mix(total_tokens=total))
        assert taken.columns == docs.columns and total - 8 < 4 * taken.filter("text IS NOT NULL").count() <= total
    assert mix_documents(docs.limit(0)).count() == 0


def test_later_passages_go_with_their_offsets(spark):
    passage = " ".join(f"word{i}" for i in range(25))
    texts = [(1, f"first\n{passage}"), (2, f"{passage.upper()}!\nrest"), (3, None), (4, ""), (4, ""), (None, "short\nshort")]
    docs = spark.createDataFrame([(*t, 0) for t in texts], "doc_id long, text string, removed int")
    rows = remove_repeated_passages(docs).collect()
    found = {r["doc_id"]: (r["text"], [tuple(s) for s in r["removed"] or []]) for r in rows}
    assert len(rows) == 6 and found[1] == (texts[0][1], []) and found[2] == ("rest", [(0, len(passage) + 1)])
    assert found[3] == (None, []) and found[None] == ("short\nshort", [])


def test_passages_are_cut_and_moved_once(spark):
    passage = " ".join(f"word{i}" for i in range(25))
    docs = spark.createDataFrame([(i, passage) for i in range(4)], "doc_id bigint, text string")
    spark.sparkContext.setJobGroup("passages", "")
    spans = repeated_spans(docs)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    # No job cuts the texts beforehand, and the plan cuts them once.
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("passages")
    assert spans._jdf.queryExecution().sparkPlan().toString().count("MapInPandas") == 1
    assert sorted((r["doc_id"], tuple(map(tuple, r["removed"]))) for r in spans.collect()) == [
        (i, ((0, len(passage)),)) for i in (1, 2, 3)
    ]


def test_passages_inside_and_across_lines_are_removed_once(spark):
    """Copies inside a line, wrapped in short lines, and repeats of short sentences in one text."""
    part = lambda name, n: " ".join(f"{name}{i}" for i in range(n)) + "."
    a, b, c = part("a", 9), part("b", 8), part("c", 7)
    texts = [
        f"{a} {b} {c}", f"Own start. {a} {b} {c} Own end.", f"Head\n{a}\n\n{b}\n{c}\nTail", f"{a} Other words. {b} {c}",
        f"Last. {a} {b} {c}\nNext", "Ha ha. " * 30,
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r["doc_id"]: r for r in remove_repeated_passages(docs).collect()}
    left = [rows[i]["text"] for i in range(6)]
    assert left[:5] == [texts[0], "Own start. Own end.", "Head\nTail", texts[3], "Last.\nNext"]
    assert left[5].split() == ["Ha", "ha."] * 10
    (span,) = rows[1]["removed"]
    assert texts[1][span["start"] : span["end"]] == texts[0]


def test_tool_calls_are_ordered_and_checked(spark):
    # Made-up calls: a follows b, c and d follow each other, e has broken arguments.
    calls = [
        ("v", "a", 1, "find", '{"n": 1, "q": "x"}', "b"), ("v", "b", 2, "find", '{"q": 5}', None), ("v", "b", 2, "find", '{"q": 5}', None),
        ("v", "c", 3, "none", "{}", "d"), ("v", "d", 4, "find", '{"q": "\\u00e9"}', "c"), ("v", "e", 5, "find", "{", None),
        ("v", None, 6, "find", None, None),
    ]
    calls = spark.createDataFrame(calls, "conv_id string, call_id string, turn int, name string, arguments string, after string")
    results = [("v", "a", 9, "late"), ("v", "a", 2, 'say "hi"'), ("v", "b", 3, None), ("v", "zz", 3, "lost")]
    results = spark.createDataFrame(results, "conv_id string, call_id string, turn int, content string")
    parameters = [("q", "string", True), ("n", "integer", False)]
    tools = spark.createDataFrame([("find", parameters)], "name string, parameters array<struct<name:string,type:string,required:boolean>>")
    rows = {r["call_id"]: r for r in link_tool_calls(calls, results, tools).collect()}
    assert [k for k, _ in sorted(rows.items(), key=lambda x: x[1]["position"])] == ["b", "e", "a", "c", "d"]
    assert rows["a"]["problems"] == [] and rows["b"]["problems"] == ["argument:q"]
    assert rows["c"]["problems"] == ["unknown_tool", "no_result", "circular"]
    assert rows["e"]["problems"][0] == "arguments_not_json"
    message = {"arguments": {"n": 1, "q": "x"}, "id": "a", "name": "find", "result": 'say "hi"'}
    assert rows["a"]["message"] == json.dumps(message, separators=(",", ":"), sort_keys=True)
    assert link_tool_calls(calls.limit(0), results, tools).count() == 0


def test_parameter_names_may_hold_any_signs(spark):
    # Made-up call of a tool whose parameters have signs that paths use.
    calls = spark.createDataFrame(
        [("v", "a", 1, "f", '{"tags[]": [1], "a.b": "x", "it\'s": 1.0}', None)],
        "conv_id string, call_id string, turn int, name string, arguments string, after string",
    )
    results = spark.createDataFrame([("v", "a", 2, "r")], "conv_id string, call_id string, turn int, content string")
    parameters = [("tags[]", "array", True), ("a.b", "string", True), ("it's", "number", True), ("c", "string", True)]
    tools = spark.createDataFrame([("f", parameters)], "name string, parameters array<struct<name:string,type:string,required:boolean>>")
    assert link_tool_calls(calls, results, tools).first()["problems"] == ["argument:c"]


def one_edit(term: str, letters: str) -> set[str]:
    """Every spelling of a term with one edit."""
    out = {term[:i] + term[i + 1 :] for i in range(len(term))}
    out |= {term[:i] + c + term[i + k :] for i in range(len(term) + 1) for c in letters for k in (0, 1)}
    return out | {term[:i] + term[i + 1] + term[i] + term[i + 2 :] for i in range(len(term) - 1)}


def test_fuzzy_trie_finds_all_single_edits():
    rng, letters = random.Random(5), "abc"
    terms = ["abcab", "abcbb", "bacab", "cab", "bbbbbb"]
    trie = FuzzyTrie(terms, min_fuzzy_chars=5)
    spellings = set().union(*[one_edit(t, letters) for t in terms if len(t) >= 5])
    for _ in range(5000):
        word = "".join(rng.choices(letters, k=rng.randint(1, 8)))
        assert (trie.find(word) is not None) == (word in spellings or word.startswith(tuple(terms))), word


def score_misspelled(spark, spellings: list[str]) -> tuple[list[float], list[float]]:
    """Scores of made-up documents with one misspelled abusive word each, and of clean ones, none of them learned from."""
    rng = random.Random(3)
    plain = [a + b for a in ("ta", "ve", "ku", "ri", "so", "ge") for b in ("lan", "mir", "dep", "fot", "zun")] + ["crown", "oron"]
    text = lambda *more: " ".join(rng.sample([*rng.choices(plain, k=30), *more], 30 + len(more)))
    abuse = ["moron", "stupid", "clown", "idiot"]
    known = [(i, text(rng.choice(abuse)) if i % 4 == 0 else text(), int(i % 4 == 0)) for i in range(240)]
    known = spark.createDataFrame(known, "doc_id long, text string, toxic int")
    model = fit_toxicity(known.select("doc_id", "text"), known.select("doc_id", "toxic"))
    new = [(i, text(w)) for i, w in enumerate(spellings)] + [(1000 + i, text("crown", "oron")) for i in range(20)]
    rows = score_toxicity(spark.createDataFrame(new, "doc_id long, text string"), model).orderBy("doc_id").collect()
    return [r["score"] for r in rows[: len(spellings)]], [r["score"] for r in rows[len(spellings) :]]


def test_misspelled_words_are_scored_as_toxic(spark):
    toxic, clean = score_misspelled(spark, ["mroon", "stpuid", "cown", "idoit", "stuupid", "clawn", "morons"])
    assert min(toxic) > 0.5 > max(clean)


def test_masked_words_and_wrong_first_letters_are_scored_as_toxic(spark):
    toxic, clean = score_misspelled(spark, ["id1ot", "m0ron", "st*pid", "xdiot", "tupid", "omron", "aclown", "you*idiot"])
    assert min(toxic) > 0.5 > max(clean)


def test_toxicity_without_labels(spark):
    docs = spark.createDataFrame([(1, "any words"), (2, None), (None, "")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    rows = score_toxicity(docs, fit_toxicity(docs, labels)).collect()
    assert len(rows) == 3 and all(0 <= r["score"] < 0.01 and r["predicted"] == 0 for r in rows)


def test_pipeline_stages_on_odd_rows(spark):
    rng = random.Random(8)
    text = lambda: "\n".join(" ".join(rng.choices([f"w{i}" for i in range(500)], k=30)) for _ in range(4))
    same, long = text(), " ".join(f"n{i}" for i in range(30_000))
    texts = [same, same, None, "", long, *[text() for _ in range(6)]]
    rows = [(i, t, "en", f"h{i % 2}", len(t or ""), "a", "b", i) for i, t in enumerate(texts)]
    rows += [rows[5], (None, text(), None, None, None, None, None, None)]
    docs = spark.createDataFrame(rows, DOCUMENT + ", host string, row string, tokens long")
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), "").count() == 0, name
        docs = stage(spark, docs, "")
        docs = spark.createDataFrame(docs.collect(), docs.schema)
        if name == "near dedup":
            # One of the two equal texts, the long one and every clean one are left.
            assert {r["doc_id"] for r in docs.collect()} == {0, 4, 5, 6, 7, 8, 9, 10, None}
    assert docs.count() > 0 and docs.filter("NOT restored").count() == 0
