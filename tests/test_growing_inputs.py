"""Inputs that grow or come in parts, and unusual characters in reading lines."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
from fleetwear.plans import curation
from fleetwear.sources.text import parse_reading_lines, quarantine_reading_lines
from fleetwear.streaming.ingest import stream_run_history_ingest


def test_line_separators_do_not_end_numbers(spark):
    # Made-up lines: the third token ends with a character that some patterns take for a line end.
    lines = [(1, i, f"1 2 3.5{c}") for i, c in enumerate(["\x85", " ", " ", " "])]
    df = spark.createDataFrame(lines, "batch_id long, line_no long, line string")
    assert [r["line_no"] for r in parse_reading_lines(df).collect()] == [3]
    assert {r["reason"] for r in quarantine_reading_lines(df).collect()} == {"not_numeric"}


def ledger(spark, store: str) -> list[tuple]:
    return sorted(tuple(r) for r in curation.read_ledger(spark, store).select("slice_id", "rows", "merged_at").collect())


def test_short_histories_are_merged_in_two_slices(spark, odd, tmp_path):
    rows = spark.read.parquet(f"{odd}/run_histories.parquet").orderBy("logged_at").limit(20)
    rows.write.parquet(f"{tmp_path}/run_histories.parquet")
    assert [r["rows"] > 0 for r in curation.merge_run_histories_ledger(spark, str(tmp_path)).collect()] == [True, True]


def add_rows(spark, table, path: str, name: str) -> None:
    """Add rows to a table's folder without the session's writers, as another program does."""
    pq.write_table(pa.Table.from_pandas(table.toPandas(), preserve_index=False), f"{path}/{name}.parquet",
                   coerce_timestamps="us")
