"""Trailing row windows that stay parallel when one engine holds a large share of the rows.

A window partitioned by engine runs each engine's whole history in one task. One test engine
may carry a large fraction of all readings, so the history of every engine is cut into chunks
of consecutive cycles, and each chunk is windowed on its own. Each chunk also receives a
"halo": copies of the last ``lookback`` rows of the engine before the chunk. A trailing frame of
up to ``lookback`` earlier rows therefore sees exactly the rows it would see in an unchunked
window, and the halo rows are dropped after the window is evaluated.

Only engines with rows in several chunks need halos. One narrow aggregate finds them; where there
are none, which is the usual case, the readings are read and shuffled once and nothing is added.
For the others, only the last ``lookback`` rows of every chunk can belong to any halo, and a
per-group limit on a window (pushed below the shuffle by Spark) selects them. Among those few tail
rows, a row belongs to the halo of each later chunk that starts within the next ``lookback`` tail
rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fleetwear.operators.joins import join_small
from fleetwear.session import stage_table

CHUNK = "_chunk"
HALO = "_halo"

# Cycles per chunk: a window task holds at most this many rows of one engine, and the halo step
# handles four narrow rows per chunk. Engines with shorter histories form a single chunk.
DEFAULT_CHUNK_CYCLES = 1 << 18


class ChunkedWindow:
    """Row windows over ``keys`` ordered by ``order`` (unique within the keys), evaluated per chunk."""

    def __init__(self, keys: list[str], order: str, lookback: int, chunk_cycles: int = DEFAULT_CHUNK_CYCLES):
        if lookback < 0:
            raise ValueError("lookback must be >= 0")
        self.keys = list(keys)
        self.order = order
        self.lookback = lookback
        self.chunk_cycles = chunk_cycles

    def chunk_of(self, order_col) -> F.Column:
        return F.floor(order_col / F.lit(self.chunk_cycles)).cast("bigint")

    def tails(self, df: DataFrame) -> DataFrame:
        """The last ``lookback`` rows of every chunk (with ``_chunk``)."""
        by_chunk_desc = Window.partitionBy(*self.keys, CHUNK).orderBy(F.col(self.order).desc())
        return (
            df.withColumn(CHUNK, self.chunk_of(F.col(self.order)))
            .withColumn("_tail_rank", F.row_number().over(by_chunk_desc))
            .filter(F.col("_tail_rank") <= self.lookback)
            .drop("_tail_rank")
        )

    def long_histories(self, df: DataFrame) -> DataFrame:
        """The keys whose rows lie in more than one chunk."""
        chunk = self.chunk_of(F.col(self.order))
        spans = df.groupBy(*self.keys).agg(F.min(chunk).alias("_low"), F.max(chunk).alias("_high"))
        return stage_table(spans.filter("_low < _high").select(*self.keys), "long-histories")

    def prepare(self, df: DataFrame) -> DataFrame:
        """Rows with ``_chunk`` and ``_halo`` (False for own rows), plus halo copies (True)."""
        own = df.withColumn(CHUNK, self.chunk_of(F.col(self.order))).withColumn(HALO, F.lit(False))
        if self.lookback == 0:
            return own
        several = self.long_histories(df)
        if several.isEmpty():
            return own
        tails = self.tails(join_small(df, several, self.keys, "left_semi"))
        # Halo targets are found on the key columns of the tails only; the values are joined
        # back on (key, order). The one step that orders all tails of an engine thus handles
        # a few narrow rows per chunk, however long the history.
        tail_keys = tails.select(*self.keys, self.order, CHUNK)
        by_key = Window.partitionBy(*self.keys).orderBy(self.order)
        upcoming = F.array(*[F.lead(CHUNK, j).over(by_key) for j in range(1, self.lookback + 1)])
        targets = F.array_distinct(F.filter(upcoming, lambda c: c.isNotNull() & (c != F.col(CHUNK))))
        halo_keys = tail_keys.withColumn("_targets", targets).select(
            *self.keys, self.order, F.explode("_targets").alias("_target")
        )
        halo = (
            tails.join(halo_keys, [*self.keys, self.order])
            .withColumn(CHUNK, F.col("_target"))
            .drop("_target")
            .withColumn(HALO, F.lit(True))
        )
        return own.unionByName(halo)

    def spec(self) -> WindowSpec:
        """Window by key and chunk, ordered by ``order``; add a frame with ``rowsBetween``."""
        return Window.partitionBy(*self.keys, CHUNK).orderBy(self.order)

    def over(self, preceding: int | None = None) -> str:
        """The same window as SQL text, with a frame of the row and ``preceding`` rows before it."""
        frame = "" if preceding is None else f" ROWS BETWEEN {preceding} PRECEDING AND CURRENT ROW"
        return f"OVER (PARTITION BY {', '.join([*self.keys, CHUNK])} ORDER BY {self.order}{frame})"

    @staticmethod
    def finish(df: DataFrame) -> DataFrame:
        """Drop halo copies and helper columns after the window expressions are evaluated."""
        return df.filter(~F.col(HALO)).drop(HALO, CHUNK)


def chunk_last(df: DataFrame, keys: list[str], order: str, chunk_cycles: int = DEFAULT_CHUNK_CYCLES) -> DataFrame:
    """Highest ``order`` value per key, attached to each (key, chunk) as ``_last``.

    A partial aggregate per (key, chunk) followed by a window over the few chunk rows of a
    key, so even an engine with a huge history never lands whole in one task.
    """
    chunk = F.floor(F.col(order) / F.lit(chunk_cycles)).cast("bigint")
    per_chunk = df.groupBy(*keys, chunk.alias(CHUNK)).agg(F.max(order).alias("_chunk_max"))
    return per_chunk.withColumn("_last", F.max("_chunk_max").over(Window.partitionBy(*keys))).drop("_chunk_max")
