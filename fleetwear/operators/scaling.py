"""Standardization of settings and sensors, and detection of flat sensors.

The fitted statistics follow the classic standard scaler: the mean and the *population*
deviation over non-missing values; a constant column keeps its value as the mean and a
scale of 1, so it scales to exactly 0. Flatness is tested after scaling, so only sensors
that are constant over the training rows count as flat.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetwear.schema import FLAT_THRESHOLD, MEASURES, SENSORS

SCALER_SCHEMA = T.StructType(
    [
        T.StructField("column_name", T.StringType()),
        T.StructField("mean", T.DoubleType()),
        T.StructField("scale", T.DoubleType()),
        T.StructField("min", T.DoubleType()),
        T.StructField("max", T.DoubleType()),
    ]
)


def unpivot(wide: DataFrame, columns: list[str], fields: list[str], name_col: str,
            group: list[str] | None = None) -> DataFrame:
    """Turn wide aggregate rows with ``<field>_<column>`` entries into one row per column."""
    rows = [f"struct('{c}' AS {name_col}, {', '.join(f'{f}_{c} AS {f}' for f in fields)})" for c in columns]
    return wide.selectExpr(*(group or []), f"inline(array({', '.join(rows)}))")


def fit_scaler(df: DataFrame, columns: list[str] | None = None, group: list[str] | None = None) -> DataFrame:
    """Statistics per column: ``column_name, mean, scale, min, max`` (one partial aggregate).

    With ``group`` they are fitted within each of its values, which lead the columns.
    """
    columns, group = columns or MEASURES, group or []
    statistics = {"avg": "avg", "sd": "stddev_pop", "min": "min", "max": "max"}
    aggs = [F.expr(f"{f}({c}) AS {name}_{c}") for c in columns for name, f in statistics.items()]
    wide = df.groupBy(*group).agg(*aggs)
    long = unpivot(wide, columns, ["avg", "sd", "min", "max"], "column_name", group)
    constant = F.col("min") == F.col("max")
    return long.select(
        *group,
        "column_name",
        F.when(constant, F.col("min")).otherwise(F.col("avg")).alias("mean"),
        F.when(F.col("min").isNull() | constant, F.lit(1.0)).otherwise(F.col("sd")).alias("scale"),
        "min",
        "max",
    )


@dataclass(frozen=True)
class Scaler:
    """Fitted statistics held on the driver: one (mean, scale) pair per column (24 at most)."""

    stats: tuple[tuple[str, float | None, float], ...]

    @classmethod
    def from_frame(cls, stats: DataFrame) -> "Scaler":
        rows = stats.select("column_name", "mean", "scale").collect()
        return cls(tuple((r["column_name"], r["mean"], r["scale"]) for r in rows))

    def as_frame(self, spark: SparkSession) -> DataFrame:
        schema = T.StructType(SCALER_SCHEMA.fields[:3])
        return spark.createDataFrame([tuple(s) for s in self.stats], schema)

    @property
    def columns(self) -> list[str]:
        return [c for c, _, _ in self.stats]

    def expressions(self) -> dict[str, str]:
        """The SQL that scales each fitted column; NULL where no mean could be fitted."""
        number = lambda x: "CAST(NULL AS DOUBLE)" if x is None else f"{float(x)!r}D"
        return {c: f"({c} - {number(mean)}) / {number(scale)} AS {c}" for c, mean, scale in self.stats}


def apply_scaler(df: DataFrame, scaler: Scaler) -> DataFrame:
    """Replace each fitted column by (x - mean) / scale; other columns pass through unchanged.

    The statistics are literals in one projection, so scaling fuses into the scan's code.
    """
    exprs = scaler.expressions()
    return df.selectExpr(*[exprs.get(c, f"`{c}`") for c in df.columns])


def sensor_stddev(scaled: DataFrame, sensors: list[str] | None = None) -> DataFrame:
    """Sample deviation of each scaled sensor: ``sensor, stddev`` (NULL under two values)."""
    sensors = sensors or SENSORS
    wide = scaled.agg(*[F.stddev_samp(c).alias(f"sd_{c}") for c in sensors])
    return unpivot(wide, sensors, ["sd"], "sensor").withColumnRenamed("sd", "stddev")


def flat_sensors(stddev: DataFrame, threshold: float = FLAT_THRESHOLD, group: list[str] | None = None) -> DataFrame:
    """Sensors whose scaled sample deviation is strictly below ``threshold`` or undefined."""
    return stddev.filter(F.col("stddev").isNull() | (F.col("stddev") < threshold)).select(*(group or []), "sensor")


def flat_sensor_list(stddev: DataFrame, threshold: float = FLAT_THRESHOLD) -> list[str]:
    """The flat sensors in sensor order (at most 21 names reach the driver)."""
    names = {r["sensor"] for r in flat_sensors(stddev, threshold).collect()}
    return [s for s in SENSORS if s in names]
