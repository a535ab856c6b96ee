"""Column expressions shared by the operators; all run inside Spark's JVM code generation."""

from fleetwear.functions.columns import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    WHITESPACE_CHARS,
    nan_to_null,
    positive_zero,
    r2_score,
    split_bucket,
    tokens,
    trimmed,
)

__all__ = [
    "DECIMAL_PATTERN",
    "INTEGER_PATTERN",
    "WHITESPACE_CHARS",
    "nan_to_null",
    "positive_zero",
    "r2_score",
    "split_bucket",
    "tokens",
    "trimmed",
]
