"""Column layout of engine readings.

A reading is one row per engine (``unit``) and operating cycle (``time``): three operating
settings and twenty-one sensors. Derived feature names follow the suffix rules used by the
feature builder: ``sN_roll_mean``/``sN_roll_std`` for every sensor, ``sN_delta``/``sN_slope``
for sensors that are not flat.
"""

from __future__ import annotations

from pyspark.sql import types as T

UNIT = "unit"
TIME = "time"
KEYS = [UNIT, TIME]

# Operating settings and sensors of the headerless readings format, in file order.
SETTINGS = ["op1", "op2", "op3"]
SENSORS = [f"s{i}" for i in range(1, 22)]
MEASURES = SETTINGS + SENSORS

# Position of each column in a readings line: unit, cycle, three settings, 21 sensors.
READING_COLUMNS = KEYS + MEASURES

RUL = "rul"

# Window lengths of the feature layout: trailing 5-row statistics and a 3-row trend.
ROLL_WINDOW = 5
SLOPE_WINDOW = 3

# Sensors whose scaled sample deviation is below this are flat and dropped as inputs.
FLAT_THRESHOLD = 1e-3


def readings_schema() -> T.StructType:
    """Declared types of a readings row: two longs and 24 doubles."""
    return T.StructType(
        [T.StructField(UNIT, T.LongType()), T.StructField(TIME, T.LongType())]
        + [T.StructField(c, T.DoubleType()) for c in MEASURES]
    )


def feature_names(flat: list[str] | tuple[str, ...]) -> list[str]:
    """Model feature order for a given flat-sensor list.

    Scaled settings, surviving scaled sensors, rolling mean/std interleaved for all 21
    sensors, then delta/slope interleaved for the surviving sensors.
    """
    flat_set = set(flat)
    survivors = [s for s in SENSORS if s not in flat_set]
    names = list(SETTINGS) + survivors
    for s in SENSORS:
        names += [f"{s}_roll_mean", f"{s}_roll_std"]
    for s in survivors:
        names += [f"{s}_delta", f"{s}_slope"]
    return names
