"""The headerless text formats of in-service deliveries.

Readings files hold one engine cycle per line: unit, cycle, three settings and 21 sensors,
separated by runs of white space (spaces, tabs), often with trailing spaces or a carriage
return. Label files hold one integer per line, the cycles engine *i* ran after its last
recorded cycle. Files arrive as tables of raw lines (``batch_id, line_no, line``); the
parsers below turn them into typed rows and set aside every line they cannot read, with the
reason, so no line is lost silently. All checks are regular-expression and array functions
evaluated in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetwear.operators.joins import join_small
from fleetwear.functions import DECIMAL_PATTERN, INTEGER_PATTERN, nan_to_null, positive_zero, tokens, trimmed
from fleetwear.schema import KEYS, MEASURES, READING_COLUMNS

MAX_TOKENS = len(READING_COLUMNS)


def _classify(df: DataFrame, line: str = "line", missing: str | None = None) -> DataFrame:
    body = trimmed(F.col(line))
    toks = tokens(body)
    n = F.size("_toks")
    first_two_int = F.get("_toks", 0).rlike(INTEGER_PATTERN) & F.coalesce(
        F.get("_toks", 1).rlike(INTEGER_PATTERN), F.lit(True)
    )
    all_decimal = F.forall("_toks", lambda t: t.rlike(DECIMAL_PATTERN) | (t == F.lit(missing if missing else "")))
    numeric = all_decimal & first_two_int
    reason: Column = (
        F.when(F.length("_body") == 0, F.lit("blank"))
        .when(n > MAX_TOKENS, F.lit("too_many_tokens"))
        .when(~numeric, F.lit("not_numeric"))
        .when(n < 2, F.lit("too_few_tokens"))
        .when(F.get("_toks", 0).try_cast("bigint").isNull() | F.get("_toks", 1).try_cast("bigint").isNull(),
              F.lit("not_numeric"))
    )
    return df.withColumn("_body", body).withColumn("_toks", toks).withColumn("_reason", reason)


def _typed(toks: str = "_toks") -> list[Column]:
    cols = [
        F.get(toks, 0).try_cast("bigint").alias("unit"),
        F.get(toks, 1).try_cast("bigint").alias("time"),
    ]
    for i, c in enumerate(MEASURES, start=2):
        cols.append(nan_to_null(positive_zero(F.get(toks, i).try_cast("double"))).alias(c))
    return cols


def parse_reading_lines(lines: DataFrame, ids: list[str] | None = None, missing: str | None = None) -> DataFrame:
    """Typed readings from raw lines: ``ids..., unit, time, op1..op3, s1..s21``.

    One row per valid line (2 to 26 plain-decimal tokens, the first two integers); missing
    trailing tokens give NULL, '-0.0000' reads as 0, repeated lines each give a row. ``missing``
    is a token, such as 'NaN', that stands for a missing setting or sensor value.
    """
    ids = ids if ids is not None else ["batch_id", "line_no"]
    classified = _classify(lines, missing=missing)
    return classified.filter(F.col("_reason").isNull()).select(*ids, *_typed())


def quarantine_reading_lines(lines: DataFrame, ids: list[str] | None = None, missing: str | None = None) -> DataFrame:
    """Non-blank lines that cannot be parsed: ``ids..., line, reason``.

    reason: 'too_many_tokens' (over 26), else 'not_numeric' (a token that is not a plain
    decimal, or a non-integer unit or cycle), else 'too_few_tokens' (a single token).
    """
    ids = ids if ids is not None else ["batch_id", "line_no"]
    classified = _classify(lines, missing=missing)
    bad = F.col("_reason").isNotNull() & (F.col("_reason") != "blank")
    return classified.filter(bad).select(*ids, "line", F.col("_reason").alias("reason"))


def classify_reading_lines(lines: DataFrame, ids: list[str] | None = None) -> DataFrame:
    """Every line with its outcome and its values: ``ids..., outcome, line, unit, time, op1..s21``.

    ``outcome`` is 'parsed', 'blank' or the reason why a line cannot be read. Only unreadable lines
    keep their text; the values count for parsed lines only.
    """
    ids = ids if ids is not None else ["batch_id", "line_no"]
    outcome = F.coalesce(F.col("_reason"), F.lit("parsed"))
    bad = ~outcome.isin("parsed", "blank")
    return _classify(lines).select(*ids, outcome.alias("outcome"), F.when(bad, F.col("line")).alias("line"), *_typed())


def parse_label_lines(lines: DataFrame, group: str = "batch_id") -> DataFrame:
    """Final remaining-life labels: ``group, unit, final_rul`` with unit = line number.

    Only lines that are one integer after trimming give a row; other lines neither give a row
    nor shift the numbering.
    """
    body = trimmed(F.col("line"))
    value = body.try_cast("bigint")
    return (
        lines.withColumn("_body", body)
        .filter(F.col("_body").rlike(INTEGER_PATTERN) & value.isNotNull())
        .select(group, F.col("line_no").alias("unit"), value.alias("final_rul"))
    )


def read_text_lines(spark: SparkSession, paths: list[str] | str, id_column: str = "file",
                    by_folder: bool = False, line_end: str | None = None) -> DataFrame:
    """Raw lines of text files as ``file, line_no, line`` (line numbers from 1).

    A file is known by its path or, with ``by_folder``, by the folder ``<id_column>=<name>`` that
    holds it.

    Files are read in parallel splits. Each row keeps the start offset of its file block and
    its position in the read order; a small table with one row per block (its line count)
    gives every block the number of lines before it in the file, so line numbers are exact
    without reading any file in one task. Line ends are ``\\n``, ``\\r\\n`` or ``\\r``, unless
    ``line_end`` names the only one.
    """
    reader = spark.read if line_end is None else spark.read.option("lineSep", line_end)
    if by_folder:
        reader = reader.schema(f"value string, {id_column} string")
    raw = reader.text(paths if isinstance(paths, list) else [paths])
    rows = raw.select(
        F.col(id_column if by_folder else "_metadata.file_path").alias(id_column),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_seq"),
        F.col("value").alias("line"),
    ).checkpoint(eager=True)
    blocks = rows.groupBy(id_column, "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_seq").alias("_first"))
    before = Window.partitionBy(id_column).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    numbered = join_small(rows, blocks.select(id_column, "_block", "_offset", "_first"), [id_column, "_block"])
    return numbered.select(
        id_column,
        (F.col("_offset") + F.col("_seq") - F.col("_first") + 1).cast("bigint").alias("line_no"),
        "line",
    )


def read_readings_file(spark: SparkSession, paths: list[str] | str) -> tuple[DataFrame, DataFrame]:
    """Typed readings and quarantined lines of headerless readings files.

    Returns ``(readings, quarantine)``: ``file, line_no, unit, time, op1..s21`` and
    ``file, line_no, line, reason``.
    """
    lines = read_text_lines(spark, paths)
    return parse_reading_lines(lines, ["file", "line_no"]), quarantine_reading_lines(lines, ["file", "line_no"])


def _plain_decimal(c: Column) -> Column:
    """The shortest digits that read back as the same number, without an exponent."""
    text = c.cast("string")
    return F.when(text.contains("E"), F.rtrim(F.format_string("%.340f", c), F.lit("0"))).otherwise(text)


def write_readings_file(readings: DataFrame, path: str, missing: str = "NaN") -> None:
    """Write ``unit, time, op1..s21`` as headerless text, in order, with ``missing`` for NULL."""
    values = [F.coalesce(F.regexp_replace(_plain_decimal(nan_to_null(c)), r"\.$", ".0"), F.lit(missing)) for c in MEASURES]
    ordered = readings.orderBy(*KEYS)
    ordered.select(F.concat_ws(" ", *[F.col(k).cast("string") for k in KEYS], *values).alias("value")).write.text(path)


def read_label_file(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Final remaining-life labels of label files: ``file, unit, final_rul`` (unit = line number)."""
    return parse_label_lines(read_text_lines(spark, paths), group="file")
