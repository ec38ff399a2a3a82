"""Strict number parsing and Java-style number rendering.

Spark's casts accept more than a message format allows (they trim spaces, take a
``d`` suffix, parse hexadecimal floats), so each parser checks the text against
the grammar first and only then casts. Everything stays a JVM expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventide.functions.text import col, java_trim

# Decimal or exponent notation, or the words NaN and Infinity, with an optional sign.
DOUBLE_TEXT = r"^[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\z"
# An optionally signed run of digits.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"


def parse_double(c: str | Column, trim: bool = False) -> Column:
    """Text to double: decimal, exponent, NaN or Infinity; null for anything else.

    With ``trim`` the text may carry surrounding whitespace, as Java's
    ``Double.parseDouble`` allows.
    """
    t = java_trim(col(c)) if trim else col(c)
    return F.when(t.rlike(DOUBLE_TEXT), t.try_cast("double"))


def parse_float(c: str | Column, trim: bool = False) -> Column:
    """Text to float with the grammar of :func:`parse_double`."""
    t = java_trim(col(c)) if trim else col(c)
    return F.when(t.rlike(DOUBLE_TEXT), t.try_cast("float"))


def parse_long(c: str | Column) -> Column:
    """Text to a 64-bit integer: digits with an optional sign, no spaces; null on overflow."""
    t = col(c)
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("bigint"))


def parse_int(c: str | Column) -> Column:
    """Text to a 32-bit integer: digits with an optional sign, no spaces; null on overflow."""
    t = col(c)
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("int"))


def java_string(c: str | Column) -> Column:
    """Render a number as Java's ``toString`` does (``1.0``, ``1.0E7``, ``NaN``).

    Spark's cast to string calls the JVM's own ``Double.toString`` and
    ``Float.toString``; integers render in decimal.
    """
    return col(c).cast("string")


def is_nan_safe_ge(c: str | Column, threshold: float) -> Column:
    """``c >= threshold`` where NaN compares false (Spark orders NaN above every number)."""
    x = col(c)
    return x.isNotNull() & ~F.isnan(x) & (x >= F.lit(threshold))


def is_nan_safe_gt(c: str | Column, threshold: float) -> Column:
    x = col(c)
    return x.isNotNull() & ~F.isnan(x) & (x > F.lit(threshold))


def is_nan_safe_lt(c: str | Column, threshold: float) -> Column:
    x = col(c)
    return x.isNotNull() & ~F.isnan(x) & (x < F.lit(threshold))


def is_finite(name: str) -> Column:
    """Neither NaN nor an infinity."""
    return ~F.isnan(name) & (F.abs(name) != F.lit(float("inf")))
