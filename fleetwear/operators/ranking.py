"""Consecutive ranks within groups without gathering a group into one task.

``row_number()`` over a window partitioned by the group sorts each whole group in a single
task, which does not scale when a group (a model, a fleet) holds millions of rows. Instead,
the rows are sorted globally with range partitioning, which splits even one huge group over
many tasks; each row takes its position inside its partition; partition sizes (one number per
partition, a bound known from the partition count) give every partition its starting offset;
and a group's rank is the row's global position minus the group's first position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetwear.operators.joins import join_small
from fleetwear.session import ensure_checkpoint_dir


def ranked(df: DataFrame, group: list[str], order: list[Column | str], name: str = "rank") -> DataFrame:
    """Add ``name`` = 1, 2, ... within each ``group`` following ``order``.

    ``order`` must break all ties so that ranks are reproducible.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    ordered = (
        df.orderBy(*[F.col(g) for g in group], *[F.col(o) if isinstance(o, str) else o for o in order])
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_seq", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("n"), F.min("_seq").alias("first")).collect()
    offsets, running = [], 0
    for row in sorted(sizes, key=lambda r: r["_part"]):
        offsets.append((row["_part"], running - row["first"]))
        running += row["n"]
    schema = T.StructType([T.StructField("_part", T.IntegerType()), T.StructField("_shift", T.LongType())])
    shifts = spark.createDataFrame(offsets, schema)
    positioned = ordered.join(F.broadcast(shifts), "_part").withColumn("_pos", F.col("_seq") + F.col("_shift"))
    if not group:
        return positioned.withColumn(name, F.col("_pos") + 1).drop("_part", "_seq", "_shift", "_pos")
    starts = positioned.groupBy(*group).agg(F.min("_pos").alias("_start"))
    return (
        join_small(positioned, starts, group)
        .withColumn(name, F.col("_pos") - F.col("_start") + 1)
        .drop("_part", "_seq", "_shift", "_pos", "_start")
    )
