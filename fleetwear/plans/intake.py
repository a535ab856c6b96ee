"""Intake of in-service deliveries: parse, check, quarantine and label each file once.

A delivery (``batches`` row) names a readings file and, usually, a label file. Files are
sometimes delivered twice; only the first delivery of a readings file (earliest
``received_at``, then lowest ``batch_id``) is loaded. Every non-blank line ends up either
parsed or quarantined with a reason. ``run_intake`` reads each line once and writes the typed
readings, quarantine and labels partitioned by delivery. It then records the delivery with its
counts, so a rerun or a restart after a failure never loads a file twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwear.operators.cleaning import first_deliveries
from fleetwear.operators.joins import join_small
from fleetwear.operators.labels import label_truncated
from fleetwear.operators.scaling import apply_scaler
from fleetwear.schema import MEASURES
from fleetwear.session import new_run_dir, stage_table
from fleetwear.sources.bundle import scaler_from_params
from fleetwear.sources.sinks import write_partitions
from fleetwear.sources.tables import read_or_empty, read_table
from fleetwear.sources.text import classify_reading_lines, parse_label_lines as parse_labels_op
from fleetwear.sources.text import parse_reading_lines, quarantine_reading_lines

READING_KEYS = ["batch_id", "unit", "time"]
LINE_COUNTS = ["lines", "blank", "parsed", "quarantined", "rows", "labels"]
DELIVERY_SCHEMA = (
    "batch_id bigint, reading_file string, status string, " + ", ".join(f"{c} bigint" for c in LINE_COUNTS)
    + ", loaded_at timestamp"
)


def parse_service_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rows of every valid readings line: ``batch_id, line_no, unit, time, op1..s21``."""
    return parse_reading_lines(read_table(spark, folder, "scoring_lines"))


def quarantine_service_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Unparsable non-blank lines with the reason: ``batch_id, line_no, line, reason``."""
    return quarantine_reading_lines(read_table(spark, folder, "scoring_lines"))


def quarantine_counts(quarantined: DataFrame, batches: DataFrame) -> DataFrame:
    """Quarantined lines per delivery and reason: ``batch_id, reason, received_at, lines``."""
    counts = quarantined.groupBy("batch_id", "reason").agg(F.count(F.lit(1)).alias("lines"))
    received = batches.groupBy("batch_id").agg(F.min("received_at").alias("received_at"))
    return counts.join(received, "batch_id", "left").select("batch_id", "reason", "received_at", "lines")


def quarantine_summary(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines of each delivery are unreadable, by reason, to follow file quality over time."""
    return quarantine_counts(quarantine_service_lines(spark, folder), read_table(spark, folder, "batches"))


def parse_label_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Final remaining-life labels: ``batch_id, unit, final_rul``."""
    return parse_labels_op(read_table(spark, folder, "label_lines"))


def first_lines(parsed: DataFrame, file: str = "batch_id") -> DataFrame:
    """One row per (delivered file, unit, cycle): the lowest line wins.

    A partial aggregate keyed by (file, unit, cycle) keeps even a huge delivery spread over
    many tasks.
    """
    keys = [file, "unit", "time"]
    best = parsed.groupBy(*keys).agg(F.min(F.struct("line_no", *[F.col(c) for c in MEASURES])).alias("_first"))
    return best.select(*keys, *[F.col(f"_first.{c}").alias(c) for c in MEASURES])


def first_readings(parsed: DataFrame, batches: DataFrame) -> DataFrame:
    """Readings of first deliveries, one row per (batch, unit, cycle)."""
    loaded = first_deliveries(batches).select("batch_id")
    return first_lines(join_small(parsed, loaded, ["batch_id"], "left_semi"))


def clean_service_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Typed in-service readings counting each delivered file once: ``batch_id, unit, time, ...``."""
    return first_readings(parse_service_lines(spark, folder), read_table(spark, folder, "batches"))


def coverage(readings: DataFrame, labels: DataFrame, batches: DataFrame) -> DataFrame:
    """Per first delivery: engines, label rows and whether the labels cover exactly the engines."""
    loaded = first_deliveries(batches).select("batch_id", "fleet_id")
    units = readings.select("batch_id", "unit").distinct().withColumn("_u", F.lit(1))
    labs = labels.select("batch_id", "unit").withColumn("_l", F.lit(1))
    both = units.join(labs, ["batch_id", "unit"], "full_outer").groupBy("batch_id").agg(
        F.count("_u").alias("units"), F.count("_l").alias("labels"),
        F.count(F.when(F.col("_u").isNotNull() & F.col("_l").isNotNull(), 1)).alias("_matched"),
    )
    out = loaded.join(both, "batch_id", "left")
    units_n = F.coalesce(F.col("units"), F.lit(0))
    labels_n = F.coalesce(F.col("labels"), F.lit(0))
    matched = F.coalesce(F.col("_matched"), F.lit(0))
    status = (
        F.when(labels_n == 0, "no_labels")
        .when((units_n == labels_n) & (matched == units_n), "match")
        .otherwise("mismatch")
    )
    return out.select(
        "batch_id", "fleet_id", units_n.cast("bigint").alias("units"), labels_n.cast("bigint").alias("labels"),
        status.alias("status"),
    )


def label_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Does each loaded delivery's label file cover exactly its engines?"""
    batches = read_table(spark, folder, "batches")
    return coverage(clean_service_readings(spark, folder), parse_label_lines(spark, folder), batches)


def ingest_service_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load every delivery of ``folder`` into fresh intake tables and return the report."""
    return run_intake(spark, folder, new_run_dir(spark, "intake"))


def label_service_histories(spark: SparkSession, folder: str) -> DataFrame:
    """Per-cycle truth of labelled in-service engines: ``batch_id, unit, time, true_rul``."""
    readings = clean_service_readings(spark, folder).select(*READING_KEYS)
    labels = parse_label_lines(spark, folder)
    return label_truncated(readings, labels, ["batch_id", "unit"]).select(*READING_KEYS, "true_rul")


def apply_saved_scaler(spark: SparkSession, folder: str, model_id: int = 1) -> DataFrame:
    """In-service readings standardized with a saved model's statistics."""
    scaler = scaler_from_params(read_table(spark, folder, "scaler_params"), model_id)
    return apply_scaler(clean_service_readings(spark, folder), scaler)


def run_intake(spark: SparkSession, input_folder: str, output_folder: str) -> DataFrame:
    """Load every delivery that is not recorded yet, write the intake tables and return the report.

    Written below ``output_folder``: ``readings/`` and ``labels/`` of first deliveries and
    ``quarantine/`` of all, partitioned by ``batch_id`` (only the partitions of this run are
    replaced), then ``deliveries/``, one row of counts for each delivery. Each line is read and
    classified once. A stop before the last write only causes the same partitions to be written
    again. A delivery whose lines have not arrived yet is reported with zeros and looked for again
    by the next run; a run without open deliveries reads no lines.
    """
    out = output_folder.rstrip("/")
    batches = read_table(spark, input_folder, "batches")
    done = read_or_empty(spark, f"{out}/deliveries", DELIVERY_SCHEMA)
    first = first_deliveries(batches).select("batch_id", F.lit("loaded").alias("_first"))
    loaded_files = done.filter("status = 'loaded'").select("reading_file", F.lit(True).alias("_known")).distinct()
    pending = batches.select("batch_id", "reading_file").join(done.select("batch_id"), "batch_id", "left_anti")
    pending = pending.join(first, "batch_id", "left").join(loaded_files, "reading_file", "left")
    status = F.when(F.col("_known").isNull(), F.col("_first"))
    pending = stage_table(
        pending.select("batch_id", "reading_file", F.coalesce(status, F.lit("repeat_delivery")).alias("status")), "pending"
    )
    if not pending.isEmpty():
        load_deliveries(spark, input_folder, out, pending)
        done = read_or_empty(spark, f"{out}/deliveries", DELIVERY_SCHEMA)
    waiting = pending.join(done.select("batch_id"), "batch_id", "left_anti")
    zeros = [F.lit(0).cast("bigint").alias(c) for c in LINE_COUNTS]
    return done.drop("loaded_at").unionByName(waiting.select("*", *zeros))


def load_deliveries(spark: SparkSession, input_folder: str, out: str, pending: DataFrame) -> None:
    """Write the tables of the pending deliveries whose lines are there, then record these deliveries."""
    lines = join_small(read_table(spark, input_folder, "scoring_lines"), pending.select("batch_id"), ["batch_id"], "left_semi")
    lines = stage_table(classify_reading_lines(lines), "classified-lines")
    outcome = F.col("outcome")
    counts = lines.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(outcome == "blank").alias("blank"),
        F.count_if(outcome == "parsed").alias("parsed"),
        F.count_if(~outcome.isin("blank", "parsed")).alias("quarantined"),
    )
    loaded = pending.filter("status = 'loaded'").select("batch_id")
    readings = first_lines(join_small(lines.filter(outcome == "parsed"), loaded, ["batch_id"], "left_semi"))
    write_partitions(readings, f"{out}/readings", ["batch_id"])
    bad = lines.filter(~outcome.isin("blank", "parsed")).select("batch_id", "line_no", "line", outcome.alias("reason"))
    write_partitions(bad, f"{out}/quarantine", ["batch_id"])
    labels = parse_labels_op(join_small(read_table(spark, input_folder, "label_lines"), loaded, ["batch_id"], "left_semi"))
    labels = stage_table(labels, "labels")
    write_partitions(labels, f"{out}/labels", ["batch_id"])

    written = join_small(read_or_empty(spark, f"{out}/readings", "batch_id bigint"), loaded, ["batch_id"], "left_semi")
    found = pending.join(counts, "batch_id")
    for part, name in ((written, "rows"), (labels, "labels")):
        found = found.join(part.groupBy("batch_id").agg(F.count(F.lit(1)).alias(name)), "batch_id", "left")
    record = found.select(
        "batch_id", "reading_file", "status", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in LINE_COUNTS],
        F.lit(dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)).cast("timestamp").alias("loaded_at"),
    )
    record.write.mode("append").parquet(f"{out}/deliveries")


_WS = r"[ \t\r\n\f\x0B]"
_TYPED = ", ".join(
    ["TRY_CAST(toks[1] AS BIGINT) AS unit", "TRY_CAST(toks[2] AS BIGINT) AS time"]
    + [f"CAST(toks[{i}] AS DOUBLE) + 0.0 AS {c}" for i, c in enumerate(MEASURES, start=3)]
)

# DuckDB statements of the intake queries, used by the tests as independent checks.
CLASSIFIED_LINES_SQL = f"""
SELECT *, CASE
    WHEN body = '' THEN 'blank'
    WHEN len(toks) > 26 THEN 'too_many_tokens'
    WHEN NOT (list_bool_and(list_transform(toks, lambda x: regexp_full_match(x, '[+-]?[0-9]+([.][0-9]+)?')))
              AND regexp_full_match(toks[1], '[+-]?[0-9]+')
              AND (len(toks) < 2 OR regexp_full_match(toks[2], '[+-]?[0-9]+'))) THEN 'not_numeric'
    WHEN len(toks) < 2 THEN 'too_few_tokens'
    WHEN TRY_CAST(toks[1] AS BIGINT) IS NULL OR TRY_CAST(toks[2] AS BIGINT) IS NULL THEN 'not_numeric'
    ELSE 'parsed' END AS outcome
FROM (SELECT *, regexp_extract_all(body, '[^ \t\r\n\f\x0B]+') AS toks
      FROM (SELECT *, regexp_replace(line, '^{_WS}+|{_WS}+$', '', 'g') AS body FROM scoring_lines))
"""

PARSE_SERVICE_LINES_SQL = f"""
SELECT batch_id, line_no, {_TYPED} FROM ({CLASSIFIED_LINES_SQL}) WHERE outcome = 'parsed'
"""

QUARANTINE_SERVICE_LINES_SQL = f"""
SELECT batch_id, line_no, line, outcome AS reason FROM ({CLASSIFIED_LINES_SQL}) WHERE outcome NOT IN ('parsed', 'blank')
"""

PARSE_LABEL_LINES_SQL = f"""
SELECT batch_id, line_no AS unit, TRY_CAST(body AS BIGINT) AS final_rul
FROM (SELECT *, regexp_replace(line, '^{_WS}+|{_WS}+$', '', 'g') AS body FROM label_lines)
WHERE regexp_full_match(body, '[+-]?[0-9]+') AND TRY_CAST(body AS BIGINT) IS NOT NULL
"""

FIRST_DELIVERIES_SQL = """
SELECT * FROM batches QUALIFY row_number() OVER (PARTITION BY reading_file ORDER BY received_at, batch_id) = 1
"""

CLEAN_SERVICE_READINGS_SQL = f"""
SELECT batch_id, unit, time, {", ".join(MEASURES)} FROM ({PARSE_SERVICE_LINES_SQL})
WHERE batch_id IN (SELECT batch_id FROM ({FIRST_DELIVERIES_SQL}))
QUALIFY row_number() OVER (PARTITION BY batch_id, unit, time ORDER BY line_no) = 1
"""

QUARANTINE_SUMMARY_SQL = f"""
SELECT q.batch_id, q.reason, b.received_at, count(*) AS lines
FROM ({QUARANTINE_SERVICE_LINES_SQL}) q LEFT JOIN batches b USING (batch_id)
GROUP BY q.batch_id, q.reason, b.received_at
"""

LABEL_COVERAGE_SQL = f"""
WITH f AS ({FIRST_DELIVERIES_SQL}),
u AS (SELECT DISTINCT batch_id, unit FROM ({CLEAN_SERVICE_READINGS_SQL})),
l AS (SELECT batch_id, unit FROM ({PARSE_LABEL_LINES_SQL})),
c AS (SELECT f.batch_id, f.fleet_id,
        (SELECT count(*) FROM u WHERE u.batch_id = f.batch_id) AS units,
        (SELECT count(*) FROM l WHERE l.batch_id = f.batch_id) AS labels,
        (SELECT count(*) FROM u JOIN l USING (batch_id, unit) WHERE u.batch_id = f.batch_id) AS matched
      FROM f)
SELECT batch_id, fleet_id, units, labels,
       CASE WHEN labels = 0 THEN 'no_labels' WHEN units = labels AND matched = units THEN 'match' ELSE 'mismatch' END AS status
FROM c
"""

INGEST_SERVICE_FILES_SQL = f"""
WITH f AS ({FIRST_DELIVERIES_SQL}),
o AS (SELECT batch_id, count(*) AS lines, count(*) FILTER (WHERE outcome = 'blank') AS blank,
             count(*) FILTER (WHERE outcome = 'parsed') AS parsed,
             count(*) FILTER (WHERE outcome NOT IN ('blank', 'parsed')) AS quarantined
      FROM ({CLASSIFIED_LINES_SQL}) GROUP BY batch_id),
r AS (SELECT batch_id, count(*) AS rows FROM ({CLEAN_SERVICE_READINGS_SQL}) GROUP BY batch_id),
l AS (SELECT batch_id, count(*) AS labels FROM ({PARSE_LABEL_LINES_SQL}) WHERE batch_id IN (SELECT batch_id FROM f) GROUP BY batch_id)
SELECT b.batch_id, b.reading_file,
       CASE WHEN b.batch_id IN (SELECT batch_id FROM f) THEN 'loaded' ELSE 'repeat_delivery' END AS status,
       coalesce(o.lines, 0) AS lines, coalesce(o.blank, 0) AS blank, coalesce(o.parsed, 0) AS parsed,
       coalesce(o.quarantined, 0) AS quarantined, coalesce(r.rows, 0) AS rows, coalesce(l.labels, 0) AS labels
FROM batches b LEFT JOIN o USING (batch_id) LEFT JOIN r USING (batch_id) LEFT JOIN l USING (batch_id)
"""

LABEL_SERVICE_HISTORIES_SQL = f"""
WITH r AS ({CLEAN_SERVICE_READINGS_SQL}), l AS ({PARSE_LABEL_LINES_SQL})
SELECT r.batch_id, r.unit, r.time, l.final_rul + max(r.time) OVER (PARTITION BY r.batch_id, r.unit) - r.time AS true_rul
FROM r JOIN l USING (batch_id, unit)
"""

APPLY_SAVED_SCALER_SQL = f"""
WITH r AS ({CLEAN_SERVICE_READINGS_SQL}),
p AS (SELECT DISTINCT column_name, mean, scale FROM scaler_params WHERE model_id = 1)
SELECT batch_id, unit, time,
  {", ".join(f"({c} - (SELECT mean FROM p WHERE column_name = '{c}')) / (SELECT scale FROM p WHERE column_name = '{c}') AS {c}" for c in MEASURES)}
FROM r
"""
