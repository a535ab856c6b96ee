"""Reusable column expressions.

Everything here is a built-in Spark expression, so it stays inside whole-stage code
generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space of the text formats: space, tab, carriage return (and form feeds, vertical tabs,
# new lines, which the same trimming removes).
WHITESPACE_CHARS = " \t\r\n\f\u000b"
_WS_CLASS = r"[ \t\r\n\f\x0B]"

# Patterns end with \z: in Java, $ also matches before a final line separator such as U+0085.
# A plain decimal token: optional sign, digits, optional fraction; no exponent, no NaN.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# An integer token: optional sign and digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def trimmed(c: Column | str) -> Column:
    """The text without leading and trailing white space (spaces, tabs, carriage returns)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(c, rf"^{_WS_CLASS}+|{_WS_CLASS}+$", "")


def tokens(c: Column | str) -> Column:
    """Array of the white-space separated tokens of a text (runs of white space split once)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_extract_all(c, F.lit(r"[^ \t\r\n\f\x0B]+"), 0)


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL; Spark would otherwise count NaN and propagate it through averages."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(c), c)


def positive_zero(c: Column) -> Column:
    """Map negative zero to zero so that '-0.0000' reads as 0."""
    return F.when(c == 0, F.lit(0.0)).otherwise(c)


def split_bucket(*parts: Column) -> Column:
    """First 8 hex digits of md5('p1:p2:...') as an unsigned 32-bit integer.

    The text joins the parts with ':' in decimal form, e.g. '42:1000005:17'. The result is
    reproducible under any partitioning, unlike a random split.
    """
    text = F.concat_ws(":", *[p.cast("string") for p in parts])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def r2_score(n: Column, var_pop_y: Column, sse: Column) -> Column:
    """Coefficient of determination 1 - SSE/SST, with SST = n * var_pop(y).

    ``var_pop`` merges partial aggregates with a numerically stable update, so the metric
    needs a single aggregation pass. When SST is 0, a perfect fit scores 1 and anything
    else 0; without rows the metric is NULL.
    """
    sst = var_pop_y * n
    return (
        F.when(n == 0, F.lit(None).cast("double"))
        .when(sst <= 0, F.when(sse == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
        .otherwise(1 - sse / sst)
    )
