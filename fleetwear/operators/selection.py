"""Row selection by engine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwear.operators.joins import join_small


def filter_units(df: DataFrame, units, column: str = "unit") -> DataFrame:
    """Rows of the given engines: a list becomes an IN filter (pushed to the scan), a table of
    engine ids a semi join (broadcast when its size allows)."""
    if isinstance(units, DataFrame):
        return join_small(df, units.select(F.col(units.columns[0]).alias(column)).distinct(), [column], "left_semi")
    return df.filter(F.col(column).isin(list(units)))
