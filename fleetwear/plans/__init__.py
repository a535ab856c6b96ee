"""Whole jobs and table-level queries built from the operators.

Every query function takes ``(spark, folder)``, where ``folder`` holds the input tables as
``<name>.parquet``, and returns a lazy DataFrame. Job functions (``run_*``) also take output
paths and write their tables.
"""
