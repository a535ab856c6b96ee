"""Cleaning raw run histories: one trustworthy row per engine and cycle.

Rule: for each (unit, time) only the rows with the latest ``logged_at`` count. If they all
agree, that row is kept; if they disagree in any column, the key is dropped as a conflict.
NaN counts as NULL. The rule is associative and idempotent, which is what lets the same
resolver serve batch cleaning, incremental merges and streaming ingest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwear.operators.joins import join_small
from fleetwear.schema import KEYS, MEASURES
from fleetwear.session import stage_table

CONFLICT = "conflict"
HISTORY_COLUMNS = KEYS + MEASURES + ["fleet_id", "logged_at"]


def normalize_history(df: DataFrame) -> DataFrame:
    """Project raw run histories onto the curated columns, with NaN read as NULL."""
    numbers = [f"nullif(CAST({c} AS DOUBLE), double('NaN')) AS {c}" for c in MEASURES]
    longs = {c: f"CAST({c} AS BIGINT) AS {c}" for c in ("unit", "time", "fleet_id")}
    return df.selectExpr(longs["unit"], longs["time"], *numbers, longs["fleet_id"], "logged_at")


def resolve_latest(rows: DataFrame, keys: list[str] | None = None, order: str = "logged_at") -> DataFrame:
    """Resolve every key to its latest row, flagging keys whose latest rows disagree.

    ``rows`` holds normalized history rows and may carry a boolean ``conflict`` column
    (a stored tombstone from an earlier resolve). Output: one row per key with the latest
    values and ``conflict``.

    Most keys have a single row, which is its own latest. A count over the key columns finds the
    others, and only their rows are shuffled and compared. There is no window, so no key and no
    engine lands whole in one task.
    """
    keys = keys or list(KEYS)
    values = [c for c in rows.columns if c not in keys and c not in (order, CONFLICT)]
    flag = F.col(CONFLICT) if CONFLICT in rows.columns else F.lit(False)
    counts = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    repeated = counts.filter("_rows > 1").select(*[F.col(k).alias(f"_repeated_{k}") for k in keys])
    repeated = stage_table(repeated, "repeated-keys")
    # Keys may be missing, and missing ones belong together as in any grouping.
    same_key = F.expr(" AND ".join(f"{k} <=> _repeated_{k}" for k in keys))
    single = join_small(rows, repeated, same_key, "left_anti").select(*keys, *values, order, flag.alias(CONFLICT))
    latest = _latest(join_small(rows, repeated, same_key, "left_semi"), keys, values, order, flag)
    return single.unionByName(stage_table(latest, "latest-rows"))


def _latest(rows: DataFrame, keys: list[str], values: list[str], order: str, flag: Column) -> DataFrame:
    """The latest row of each key and whether the latest rows disagree, in one partially aggregated group-by."""
    ts = F.col(order)
    neg_ts = -F.unix_micros(ts)
    vals = F.struct(*[F.col(c) for c in values])
    agg = rows.groupBy(*keys).agg(
        F.max(F.struct(ts.alias("ts"), vals.alias("v"))).alias("_hi"),
        F.min(F.struct(neg_ts.alias("ts"), vals.alias("v"))).alias("_lo"),
        F.max(F.struct(ts.alias("ts"), flag.alias("f"))).alias("_flag"),
    )
    conflict: Column = (~F.col("_hi.v").eqNullSafe(F.col("_lo.v"))) | F.col("_flag.f")
    return agg.select(
        *keys,
        *[F.col(f"_hi.v.{c}").alias(c) for c in values],
        F.col("_hi.ts").alias(order),
        conflict.alias(CONFLICT),
    )


def clean_histories(raw: DataFrame) -> DataFrame:
    """Cleaned run histories: keys with a consistent latest row, in the curated column order."""
    resolved = resolve_latest(normalize_history(raw))
    return resolved.filter(~F.col(CONFLICT)).select(*HISTORY_COLUMNS)


def first_deliveries(batches: DataFrame) -> DataFrame:
    """The batch that first delivered each reading file (earliest received_at, then lowest id).

    Output: ``batch_id``, ``fleet_id``, ``reading_file``, ``label_file``, ``received_at``.
    Partially aggregated per file, so repeated deliveries never gather in one task.
    """
    firsts = batches.groupBy("reading_file").agg(
        F.min(F.struct("received_at", "batch_id")).alias("_first")
    )
    first_ids = firsts.select(F.col("_first.batch_id").alias("batch_id"))
    return batches.join(first_ids, "batch_id", "left_semi")
