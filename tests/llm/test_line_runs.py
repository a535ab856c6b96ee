"""Later copies of line runs against a plain search over all earlier positions."""

from __future__ import annotations

from fleetwear.llm.line_runs import drop_repeated_runs, remove_later_copies


def brute_force(docs: list[tuple[int, str]], min_words: int) -> dict[int, list[int]]:
    """Lines in any run of enough words that starts anywhere earlier in the sequence."""
    places = [(d, i, line) for d, text in sorted(docs) for i, line in enumerate(text.split("\n")) if line.strip()]
    removed: dict[int, set[int]] = {d: set() for d, _ in docs}
    for x in range(len(places)):
        for y in range(x):
            n = 0
            while (x + n < len(places) and places[x + n][0] == places[x][0] and places[y + n][0] == places[y][0]
                   and places[x + n][2] == places[y + n][2]):
                n += 1
            if sum(len(p[2].split()) for p in places[x : x + n]) >= min_words:
                removed[places[x][0]] |= {p[1] for p in places[x : x + n]}
    return {d: sorted(r) for d, r in removed.items()}


def test_matches_brute_force(spark):
    a, b, c, d = "one two three", "four five", "six", "seven eight nine ten"
    docs = [
        (1, "\n".join([a, b, c, d])),
        (2, "\n".join(["own", a, b, c, "other words"])),
        (3, "\n".join([b, c, d, "", a, b])),
        (4, "\n".join([c] * 9)),
        (5, "\n".join([a, b, c, d])),
        (6, "\n".join([d, "x", d])),
        (7, ""),
        # Few words between many blanks, and many words between tabs.
        (8, " " * 60 + "return x\nown line"),
        (9, " " * 60 + "return x\n" + "\t".join("abcdefg")),
        (10, "first\n" + "\t".join("abcdefg")),
    ]
    for min_words in (4, 6):
        rows = remove_later_copies(spark.createDataFrame(docs, "doc_id long, text string"), min_words).collect()
        assert {r["row"]["doc_id"]: list(r["removed"]) for r in rows} == brute_force(docs, min_words)


def test_odd_rows_and_extra_columns(spark):
    line = "a line of words that is long enough"
    rows = [(1, line, 5, "x"), (1, line, 5, "x"), (None, "own words", 9, None), (2, None, None, "y"), (3, line, 5, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, removed string")
    kept = drop_repeated_runs(docs, 5)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] or 0, r["removed"]) for r in kept.collect()) == [(0, None), (1, "x"), (1, "x"), (2, "y")]
    assert drop_repeated_runs(docs.limit(0), 5).count() == 0
