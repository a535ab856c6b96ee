"""Shared column expressions for documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A word: a run of characters other than space, tab, line feed, vertical tab, form feed and
# carriage return.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def filled(text: Column | str) -> Column:
    """The text, with null as the empty text."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def words_of(text: Column) -> Column:
    """Array of the words of a text."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    """Number of words of a text."""
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long")


def rows_where(df: DataFrame, condition: Column, row: str) -> DataFrame:
    """The column ``row`` where a costly condition holds.

    A plain filter would be pushed below the steps that compute its condition, and those would
    then run many times per row. Rows without the condition become null first, which keeps the
    filter in place.
    """
    kept = df.select(F.explode_outer(F.array(F.when(condition, F.col(row)))).alias(row))
    return kept.filter(F.col(row).isNotNull())
