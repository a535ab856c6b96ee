"""Checks of delivered readings against the run histories of their fleet.

The forest cannot extrapolate, so readings outside what the histories hold deserve a look before
their predictions are trusted: ``service_drift`` compares whole deliveries column by column,
``detect_anomalies`` finds single readings that jump away from the engine's own recent course.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwear.operators.conditions import CONDITION, fit_by_condition, flat_by_condition, scale_by_condition, with_condition
from fleetwear.operators.joins import join_small
from fleetwear.operators.scaling import fit_scaler, unpivot
from fleetwear.operators.windows import CHUNK, HALO, ChunkedWindow
from fleetwear.plans import intake
from fleetwear.plans.history import CLEAN_RUN_HISTORIES_SQL, cleaned
from fleetwear.schema import MEASURES, ROLL_WINDOW, SENSORS
from fleetwear.session import new_run_dir, prefer_fast_planning, stage_table
from fleetwear.sources.sinks import write_table
from fleetwear.sources.tables import read_table


def fleet_readings(spark: SparkSession, folder: str) -> DataFrame:
    """In-service readings of first deliveries with the ``fleet_id`` of their delivery."""
    fleets = read_table(spark, folder, "batches").select("batch_id", "fleet_id")
    return join_small(intake.clean_service_readings(spark, folder), fleets, ["batch_id"])


def drift(readings: DataFrame, histories: DataFrame) -> DataFrame:
    """Delivered values beside those of the fleet's histories, per delivery and column.

    ``outside`` counts values below the lowest or above the highest of the fleet's. The fleet's
    statistics are one row per fleet and column; the readings are aggregated once, where they lie.
    """
    stats = stage_table(fit_scaler(histories, MEASURES, ["fleet_id"]), "fleet-statistics")
    ranges = stats.groupBy("fleet_id").agg(
        *[F.expr(f"max({f}) FILTER (WHERE column_name = '{c}') AS _{f}_{c}") for c in MEASURES for f in ("min", "max")]
    )
    joined = join_small(readings, ranges, ["fleet_id"], "left")
    outside = lambda c: f"count_if({c} < _min_{c} OR {c} > _max_{c})"
    wide = joined.groupBy("batch_id", "fleet_id").agg(*[
        F.expr(f"{f} AS {name}_{c}") for c in MEASURES
        for name, f in (("n", f"count({c})"), ("mean", f"avg({c})"), ("outside", outside(c)))
    ])
    long = unpivot(wide, MEASURES, ["n", "mean", "outside"], "column_name", ["batch_id", "fleet_id"])
    fleet = stats.select("fleet_id", "column_name", F.col("mean").alias("fleet_mean"),
                         F.when(F.col("min").isNotNull(), F.col("scale")).alias("fleet_scale"))
    found = long.join(fleet, ["fleet_id", "column_name"], "left")
    known = F.when(F.col("fleet_mean").isNotNull(), F.col("outside"))
    return found.select("batch_id", "fleet_id", "column_name", "n", "mean", "fleet_mean", "fleet_scale", known.alias("outside"))


def service_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Do the delivered files still resemble the run histories of their fleet?"""
    return drift(fleet_readings(spark, folder), cleaned(spark, folder))


def jumps(scaled: DataFrame, keys: list[str], carry: list[str]) -> DataFrame:
    """``keys, time, carry...`` and, for each sensor, its scaled value minus its trailing mean."""
    w = ChunkedWindow(keys, "time", ROLL_WINDOW - 1)
    framed = w.prepare(scaled.select(*keys, "time", *carry, *[f"{s}_scaled" for s in SENSORS]))
    frame = w.over(ROLL_WINDOW - 1)
    full = lambda x: f"count({x}) {frame} = {ROLL_WINDOW}"
    moved = [
        f"CASE WHEN {full(f'{s}_scaled')} THEN {s}_scaled - avg({s}_scaled) {frame} END AS {s}_jump" for s in SENSORS
    ]
    return w.finish(framed.selectExpr(*keys, "time", *carry, CHUNK, HALO, *moved))


def run_anomaly_check(spark: SparkSession, folder: str, output_folder: str, limit: float = 3.0) -> DataFrame:
    """Find readings whose jump is more than ``limit`` times as large as usual in the histories.

    Sensors are scaled within the fleet and operating condition. Written below ``output_folder``:
    ``anomalies/`` and ``unknown_conditions/``, the in-service rows whose fleet or condition the
    histories lack and which therefore cannot be judged. Flat sensors are not judged either.
    """
    prefer_fast_planning(spark)
    out = output_folder.rstrip("/")
    histories = stage_table(with_condition(cleaned(spark, folder)), "histories")
    stats = stage_table(fit_by_condition(histories), "condition-statistics")
    past = scale_by_condition(histories, stats)
    flat = flat_by_condition(past)
    spreads = jumps(past, ["fleet_id", "unit"], []).groupBy("fleet_id").agg(
        *[F.expr(f"stddev_pop({s}_jump) AS spread_{s}") for s in SENSORS]
    )
    spreads = unpivot(spreads, SENSORS, ["spread"], "sensor", ["fleet_id"]).join(flat, ["fleet_id", "sensor"], "left_anti")
    spreads = stage_table(spreads.filter("spread >= 1e-9"), "jump-spreads")

    readings = stage_table(with_condition(fleet_readings(spark, folder)), "readings")
    unknown = readings.join(stats.select("fleet_id", CONDITION).distinct(), ["fleet_id", CONDITION], "left_anti")
    write_table(unknown.select("batch_id", "unit", "time", "fleet_id", CONDITION), f"{out}/unknown_conditions")
    moved = jumps(scale_by_condition(readings, stats), ["batch_id", "unit"], ["fleet_id"])
    long = unpivot(moved.withColumnsRenamed({f"{s}_jump": f"jump_{s}" for s in SENSORS}), SENSORS, ["jump"], "sensor",
                   ["batch_id", "unit", "time", "fleet_id"])
    score = F.col("jump") / F.col("spread")
    found = join_small(long, spreads, ["fleet_id", "sensor"]).withColumn("score", score).filter(F.abs("score") > limit)
    by_name = ", ".join(f"'{s}', {s}" for s in SENSORS)
    values = readings.selectExpr("batch_id", "unit", "time", f"map({by_name}) AS _v")
    found = values.join(found, ["batch_id", "unit", "time"])
    write_table(found.select("batch_id", "unit", "time", "sensor", F.col("_v")[F.col("sensor")].alias("value"), "score"), f"{out}/anomalies")
    return spark.read.parquet(f"{out}/anomalies")


def detect_anomalies(spark: SparkSession, folder: str, limit: float = 3.0) -> DataFrame:
    return run_anomaly_check(spark, folder, new_run_dir(spark, "anomalies"), limit)


_LONG = "CROSS JOIN LATERAL (VALUES " + ", ".join(f"('{c}', {c})" for c in MEASURES) + ") x(column_name, v)"

SERVICE_DRIFT_SQL = f"""
WITH f AS (
  SELECT fleet_id, column_name, avg(v) AS a, stddev_pop(v) AS sd, min(v) AS lo, max(v) AS hi
  FROM ({CLEAN_RUN_HISTORIES_SQL}) {_LONG} GROUP BY fleet_id, column_name
)
SELECT r.batch_id, b.fleet_id, r.column_name, count(v) AS n, avg(v) AS mean,
       CASE WHEN lo = hi THEN lo ELSE a END AS fleet_mean,
       CASE WHEN lo = hi THEN 1.0 ELSE sd END AS fleet_scale,
       CASE WHEN lo IS NOT NULL THEN count(*) FILTER (WHERE v < lo OR v > hi) END AS outside
FROM (SELECT * FROM ({intake.CLEAN_SERVICE_READINGS_SQL}) {_LONG}) r
JOIN batches b USING (batch_id) LEFT JOIN f USING (fleet_id, column_name)
GROUP BY r.batch_id, b.fleet_id, r.column_name, a, sd, lo, hi
"""
