"""Regression accuracy: MAE, RMSE and R² = 1 - SSE/SST, in one partial aggregate per group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwear.functions import r2_score


def regression_metrics(df: DataFrame, group: list[str], truth: str, pred: str, count_name: str = "rows") -> DataFrame:
    """``group..., <count_name>, mae, rmse, r2`` of ``pred`` against ``truth``.

    An empty ``group`` gives a single row (NULL metrics and count 0 on empty input).
    """
    err = F.col(truth).cast("double") - F.col(pred).cast("double")
    aggs = [
        F.count(F.lit(1)).alias("_n"),
        F.avg(F.abs(err)).alias("mae"),
        F.avg(err * err).alias("_mse"),
        F.sum(err * err).alias("_sse"),
        F.var_pop(F.col(truth).cast("double")).alias("_var"),
    ]
    grouped = df.groupBy(*group).agg(*aggs) if group else df.agg(*aggs)
    return grouped.select(
        *group,
        F.col("_n").alias(count_name),
        "mae",
        F.sqrt("_mse").alias("rmse"),
        r2_score(F.col("_n"), F.col("_var"), F.col("_sse")).alias("r2"),
    )


def prediction_errors(df: DataFrame, truth: str, pred: str) -> DataFrame:
    """Add ``residual`` = truth - prediction and ``abs_error``."""
    residual = F.col(truth).cast("double") - F.col(pred)
    return df.withColumn("residual", residual).withColumn("abs_error", F.abs(F.col("residual")))
