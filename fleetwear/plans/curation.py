"""The curated readings table: an upsert target keyed by (unit, time).

Run-history rows are merged in slices of their arrival time. Each slice is resolved with the
cleaning rule (latest arrival wins; disagreeing latest rows make the key a conflict) and written as
a Parquet folder of its own. The rule is associative and idempotent, so readers resolve the slices
once more and get what a batch clean of everything merged gives, whatever the size of the slices,
their order, or how often rows are merged again after a stop. Conflicts are stored as flagged rows,
because a later arrival may still replace them; readers see only unflagged rows.

``ledger`` lists the complete slices. Folders that it does not name, left by a stop, do not count.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwear.operators.cleaning import CONFLICT, HISTORY_COLUMNS, normalize_history, resolve_latest
from fleetwear.schema import MEASURES
from fleetwear.session import new_run_dir
from fleetwear.sources.tables import read_or_empty, read_table

DAY_MICROS = 86_400_000_000
SLICE_SCHEMA = (
    "unit bigint, time bigint, " + ", ".join(f"{c} double" for c in MEASURES)
    + ", fleet_id bigint, logged_at timestamp, conflict boolean"
)
# ``origin`` and ``width`` (microseconds) say how arrival times are cut, ``arrival`` is the number
# of the cut; all three are null for rows merged as a whole.
LEDGER_SCHEMA = (
    "slice_id bigint, merged_at timestamp, rows bigint, folder string, arrival bigint, origin bigint, width bigint"
)


def read_ledger(spark: SparkSession, store: str) -> DataFrame:
    """The complete slices of a curated table; none while it does not exist."""
    return read_or_empty(spark, f"{store.rstrip('/')}/ledger", LEDGER_SCHEMA)


def last_slice(ledger: DataFrame) -> int:
    return ledger.agg(F.max("slice_id")).first()[0] or 0


def merge_rows(spark: SparkSession, store: str, rows: DataFrame, count: int | None = None,
               slice_id: int | None = None, arrival: tuple[int | None, ...] = (None, None, None)) -> None:
    """Upsert normalized history rows into ``store`` as one slice.

    ``count`` is the number of rows that are new, all of them by default; ``slice_id`` follows the
    last one by default.
    """
    folder = uuid.uuid4().hex
    resolved = resolve_latest(rows).select(*HISTORY_COLUMNS, CONFLICT)
    resolved.write.parquet(f"{store.rstrip('/')}/slices/{folder}")
    entry = {
        "slice_id": F.lit(slice_id or last_slice(read_ledger(spark, store)) + 1), "merged_at": F.current_timestamp(),
        "rows": F.lit(rows.count() if count is None else count), "folder": F.lit(folder),
        **{name: F.lit(value) for name, value in zip(("arrival", "origin", "width"), arrival)},
    }
    types = dict(field.split() for field in LEDGER_SCHEMA.split(", "))
    entry = spark.range(1).coalesce(1).select(*[column.cast(types[name]).alias(name) for name, column in entry.items()])
    entry.write.mode("append").parquet(f"{store.rstrip('/')}/ledger")


def curated(spark: SparkSession, store: str) -> DataFrame:
    """The curated readings: one agreed row per (unit, time)."""
    folders = [f"{store.rstrip('/')}/slices/{r['folder']}" for r in read_ledger(spark, store).select("folder").collect()]
    rows = spark.read.schema(SLICE_SCHEMA).parquet(*folders) if folders else spark.createDataFrame([], SLICE_SCHEMA)
    return resolve_latest(rows).filter(~F.col(CONFLICT)).select(*HISTORY_COLUMNS)


def arrival_cut(raw: DataFrame, ledger: DataFrame, slice_days: int) -> tuple[int, int]:
    """Origin and width in microseconds of the arrival slices: those of earlier merges, if any.

    A table that spans less than a slice is cut in two, so a merge of it can be stopped as well.
    """
    known = ledger.filter("width IS NOT NULL").select("origin", "width").first()
    if known:
        return known[0], known[1]
    low, high = raw.agg(F.min(F.unix_micros("logged_at")), F.max(F.unix_micros("logged_at"))).first()
    span = (high or 0) - (low or 0)
    width = slice_days * DAY_MICROS
    return low or 0, width if span >= width or span == 0 else span // 2 + 1


def run_merge(spark: SparkSession, input_folder: str, store: str, slice_days: int = 30,
              max_slices: int | None = None) -> DataFrame:
    """Merge run histories into ``store`` in arrival slices of ``slice_days`` of ``logged_at``.

    Rows are only ever added to the histories, so an arrival slice has new rows exactly when it
    holds more than the ledger says; one pass over the arrival times finds these slices. Such a
    slice is merged again as a whole, which changes nothing for the rows merged before.
    ``max_slices`` stops after so many slices; the next run goes on. Returns the curated table.
    """
    raw = read_table(spark, input_folder, "run_histories")
    ledger = read_ledger(spark, store)
    origin, width = arrival_cut(raw, ledger, slice_days)
    arrival = F.floor((F.unix_micros("logged_at") - F.lit(origin)) / F.lit(width)).cast("bigint")
    found = raw.groupBy(arrival.alias("arrival")).agg(F.count(F.lit(1)).alias("found"))
    merged = ledger.groupBy("arrival").agg(F.sum("rows").alias("merged"))
    new = F.col("found") - F.coalesce("merged", F.lit(0))
    open_slices = found.join(merged, "arrival", "left").select("arrival", new.alias("new")).filter("new > 0")
    open_slices = sorted(tuple(r) for r in open_slices.collect())[:max_slices]
    if not open_slices:
        return curated(spark, store)
    # Dealt out by slice once, the histories are not read again for every slice.
    dealt = new_run_dir(spark, "arrivals")
    numbers = [number for number, _ in open_slices]
    raw.withColumn("_arrival", arrival).filter(F.col("_arrival").isin(numbers)).write.partitionBy("_arrival").parquet(dealt)
    for slice_id, (number, count) in enumerate(open_slices, last_slice(ledger) + 1):
        rows = spark.read.schema(raw.schema).parquet(f"{dealt}/_arrival={number}")
        merge_rows(spark, store, normalize_history(rows), count, slice_id, (number, origin, width))
    return curated(spark, store)


def merge_run_histories(spark: SparkSession, folder: str, slice_days: int = 30) -> DataFrame:
    """Merge the run histories of ``folder`` into a fresh curated table and return it."""
    return run_merge(spark, folder, new_run_dir(spark, "curated"), slice_days)


def merge_run_histories_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """The slices of a merge that stops after its first slice and is then resumed to the end."""
    store = new_run_dir(spark, "curated")
    run_merge(spark, folder, store, max_slices=1)
    run_merge(spark, folder, store)
    return read_ledger(spark, store).select("slice_id", "merged_at", "rows")
