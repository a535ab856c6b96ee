"""Remaining-useful-life labels.

Run-to-failure histories end at failure, so a row's remaining life is the engine's last
cycle minus the row's cycle. In-service histories stop early; their label file gives the
cycles left after the last recorded one, and the per-row truth adds the cycles to the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwear.operators.joins import join_small
from fleetwear.operators.windows import CHUNK, DEFAULT_CHUNK_CYCLES, chunk_last


def with_last_cycle(df: DataFrame, keys: list[str], order: str = "time", name: str = "last_cycle",
                    chunk_cycles: int = DEFAULT_CHUNK_CYCLES) -> DataFrame:
    """Add the highest ``order`` of each key group to every row of the group.

    The maximum is aggregated per (key, chunk of cycles) and joined back on that pair, which
    keeps a long history spread over many tasks instead of one.
    """
    lasts = chunk_last(df, keys, order, chunk_cycles).withColumnRenamed("_last", name)
    chunk = F.floor(F.col(order) / F.lit(chunk_cycles)).cast("bigint")
    return join_small(df.withColumn(CHUNK, chunk), lasts, [*keys, CHUNK]).drop(CHUNK)


def label_rul(df: DataFrame, keys: list[str] | None = None, order: str = "time", name: str = "rul") -> DataFrame:
    """Add remaining useful life: last cycle of the engine minus the row's cycle (0 at failure)."""
    keys = keys or ["unit"]
    labelled = with_last_cycle(df, keys, order, "_last_cycle")
    return labelled.withColumn(name, F.col("_last_cycle") - F.col(order)).drop("_last_cycle")


def label_truncated(df: DataFrame, final_rul: DataFrame, keys: list[str], order: str = "time",
                    name: str = "true_rul") -> DataFrame:
    """Per-row truth for histories that stop before failure: final_rul + last cycle - cycle.

    ``final_rul`` has ``keys`` and ``final_rul``; rows without a label are dropped.
    """
    labelled = with_last_cycle(join_small(df, final_rul, keys), keys, order, "_last_cycle")
    return labelled.withColumn(name, F.col("final_rul") + F.col("_last_cycle") - F.col(order)).drop(
        "_last_cycle", "final_rul"
    )
