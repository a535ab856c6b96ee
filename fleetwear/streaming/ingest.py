"""Streaming ingest of run-history rows into the curated readings table.

Each micro-batch is upserted with the same conflict-aware merge as the batch job, so late and
corrected rows, however late, are applied; no watermark drops anything. The stream's checkpoint
records finished micro-batches, and a micro-batch replayed after a failure merges to the same
result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetwear.operators.cleaning import normalize_history
from fleetwear.plans.curation import curated, merge_rows
from fleetwear.session import new_run_dir
from fleetwear.sources.tables import stream_path


def start_ingest(spark: SparkSession, source: str, store: str, checkpoint: str,
                 files_per_trigger: int | None = None, available_now: bool = True,
                 pattern: str | None = None):
    """Start the ingest stream from the Parquet files in the folder ``source``.

    ``pattern`` restricts the files read (a file-name glob). Returns the running query.
    """
    schema = (spark.read.option("pathGlobFilter", pattern) if pattern else spark.read).parquet(source).schema
    reader = spark.readStream.schema(schema)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    stream = reader.parquet(source)

    def merge_batch(batch: DataFrame, epoch_id: int) -> None:
        merge_rows(batch.sparkSession, store, normalize_history(batch))

    writer = stream.writeStream.foreachBatch(merge_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def stream_run_history_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream ``folder``'s run histories into a fresh curated table and return the table."""
    run = new_run_dir(spark, "ingest-stream")
    query = start_ingest(spark, stream_path(folder, "run_histories"), f"{run}/store", f"{run}/checkpoint")
    query.awaitTermination()
    return curated(spark, f"{run}/store")
