"""Per-engine window features over scaled readings.

For every sensor: trailing 5-row mean and sample deviation. For every sensor that is not
flat: the change from the previous row and the 3-row trend, which is the difference of two
adjacent 3-row trailing means and reduces exactly to (x[t] - x[t-3]) / 3. Frames count rows of
the engine ordered by cycle, and a statistic is missing unless its whole frame is present and
non-missing. All expressions share one chunked window pass (see ``windows``), so the feature
table costs a single shuffle of the readings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwear.operators.windows import CHUNK, DEFAULT_CHUNK_CYCLES, HALO, ChunkedWindow
from fleetwear.schema import ROLL_WINDOW, SENSORS, SETTINGS, SLOPE_WINDOW, feature_names

LOOKBACK = max(ROLL_WINDOW, SLOPE_WINDOW + 1) - 1

# Each feature is parsed from SQL text: a hundred features then take some hundred calls to Spark, not thousands.


def _rolling(window: ChunkedWindow, c: str, size: int) -> tuple[Column, Column]:
    frame = window.over(size - 1)
    full = f"CASE WHEN count({c}) {frame} = {size} THEN"
    return F.expr(f"{full} avg({c}) {frame} END"), F.expr(f"{full} stddev_samp({c}) {frame} END")


def _delta(window: ChunkedWindow, c: str) -> Column:
    return F.expr(f"{c} - lag({c}, 1) {window.over()}")


def _slope(window: ChunkedWindow, c: str, size: int) -> Column:
    change = f"({c} - lag({c}, {size}) {window.over()}) / {size}D"
    return F.expr(f"CASE WHEN count({c}) {window.over(size)} = {size + 1} THEN {change} END")


def rolling_profile(scaled: DataFrame, keys: list[str] | None = None, order: str = "time",
                    sensors: list[str] | None = None, chunk_cycles: int = DEFAULT_CHUNK_CYCLES) -> DataFrame:
    """Long table ``keys, time, sensor, value, roll_mean, roll_std`` for every sensor."""
    keys = keys or ["unit"]
    sensors = sensors or SENSORS
    w = ChunkedWindow(keys, order, ROLL_WINDOW - 1, chunk_cycles)
    framed = w.prepare(scaled.select(*keys, order, *sensors))
    rows = []
    for c in sensors:
        mean, std = _rolling(w, c, ROLL_WINDOW)
        rows.append(F.struct(F.lit(c).alias("sensor"), F.col(c).alias("value"), mean.alias("roll_mean"), std.alias("roll_std")))
    wide = w.finish(framed.select(*keys, order, CHUNK, HALO, F.array(*rows).alias("_p")))
    return wide.select(*keys, order, F.inline("_p"))


def trend_features(scaled: DataFrame, flat: list[str], keys: list[str] | None = None, order: str = "time",
                   chunk_cycles: int = DEFAULT_CHUNK_CYCLES) -> DataFrame:
    """Long table ``keys, time, sensor, delta, slope`` for every sensor not in ``flat``."""
    keys = keys or ["unit"]
    survivors = [s for s in SENSORS if s not in set(flat)]
    w = ChunkedWindow(keys, order, SLOPE_WINDOW, chunk_cycles)
    framed = w.prepare(scaled.select(*keys, order, *survivors))
    rows = [
        F.struct(F.lit(c).alias("sensor"), _delta(w, c).alias("delta"), _slope(w, c, SLOPE_WINDOW).alias("slope"))
        for c in survivors
    ]
    wide = w.finish(framed.select(*keys, order, CHUNK, HALO, F.array(*rows).alias("_p")))
    return wide.select(*keys, order, F.inline("_p"))


def build_features(scaled: DataFrame, flat: list[str], keys: list[str] | None = None, order: str = "time",
                   carry: list[str] | None = None, chunk_cycles: int = DEFAULT_CHUNK_CYCLES,
                   drop_incomplete: bool = True) -> DataFrame:
    """Wide feature table: ``keys, time, carry..., <features in model order>``.

    ``carry`` columns (such as the label) pass through. With ``drop_incomplete`` rows with
    any missing feature are removed, so each engine starts at its fifth row.
    """
    keys, carry = keys or ["unit"], carry or []
    w = ChunkedWindow(keys, order, LOOKBACK, chunk_cycles)
    framed = w.prepare(scaled.select(*keys, order, *carry, *SETTINGS, *SENSORS))
    names = feature_names(flat)
    exprs = _expressions(w, names, [ROLL_WINDOW])
    out = w.finish(framed.select(*keys, order, *carry, CHUNK, HALO, *[exprs[n, ROLL_WINDOW].alias(n) for n in names]))
    if drop_incomplete:
        out = out.filter(complete(*keys, order, *carry, *names))
    return out


def _expressions(w: ChunkedWindow, names: list[str], windows: list[int]) -> dict[tuple[str, int], Column]:
    """The expression of each model feature, by name and length of the rolling window."""
    found = {}
    for size in windows:
        for c in SETTINGS + SENSORS:
            found[c, size] = F.col(c)
        for c in SENSORS:
            found[f"{c}_roll_mean", size], found[f"{c}_roll_std", size] = _rolling(w, c, size)
            found[f"{c}_delta", size], found[f"{c}_slope", size] = _delta(w, c), _slope(w, c, SLOPE_WINDOW)
    return {(n, size): found[n, size] for n in names for size in windows}


def rolled(name: str, window: int) -> str:
    """The name of a feature in a table that holds rolling statistics of several lengths."""
    return f"{name}_{window}" if "_roll_" in name else name


def features_by_window(scaled: DataFrame, flat: list[str], windows: list[int], carry: list[str],
                       keys: list[str] | None = None, order: str = "time",
                       chunk_cycles: int = DEFAULT_CHUNK_CYCLES) -> DataFrame:
    """``keys, time, carry...`` and the model features with rolling statistics of several lengths.

    All lengths come from one pass over the readings. Rolling features carry their length
    (``rolled``), and ``usable_<length>`` tells whether a row has all features of that length.
    """
    keys = keys or ["unit"]
    names = feature_names(flat)
    w = ChunkedWindow(keys, order, max(*windows, SLOPE_WINDOW + 1) - 1, chunk_cycles)
    framed = w.prepare(scaled.select(*keys, order, *carry, *SETTINGS, *SENSORS))
    exprs = {rolled(n, size): e for (n, size), e in _expressions(w, names, windows).items()}
    out = w.finish(framed.select(*keys, order, *carry, CHUNK, HALO, *[e.alias(n) for n, e in exprs.items()]))
    return out.select("*", *[complete(*[rolled(n, size) for n in names]).alias(f"usable_{size}") for size in windows])


def complete(*columns: str) -> Column:
    """True when none of ``columns`` is NULL.

    Written as one array predicate instead of a NULL test per column: with a hundred
    window columns, per-column tests make the optimizer's constraint inference explode.
    """
    return F.expr(f"NOT array_contains(array({', '.join(f'{c} IS NULL' for c in columns)}), true)")
