"""Input tables stored as Parquet, one folder per table (``<folder>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def table_path(folder: str, name: str) -> str:
    """Where table ``name`` of ``folder`` is stored."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def stream_path(folder: str, name: str) -> str:
    """Pattern that matches table ``name`` only: a stream reads a single file just by a pattern."""
    return f"{folder.rstrip('/')}/{name}.[p]arquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` below ``folder``; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(folder, name))


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet table at ``path``, or an empty one while nothing has been written there."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def table_version(spark: SparkSession, folder: str, name: str) -> tuple[int, int]:
    """File count and a checksum of the files of a table: names, sizes and times, no contents."""
    files = spark.read.format("binaryFile").load(table_path(folder, name))
    found = files.agg(F.count("path"), F.expr("bit_xor(xxhash64(path, length, modificationTime))")).first()
    return found[0], found[1]
