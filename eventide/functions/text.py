"""Splitting and cleaning message text with JVM-side expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Java's String.trim() removes: everything up to and including the space.
_EDGE_WS = r"^[\x00-\x20]+|[\x00-\x20]+\z"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_one_cr(c: str | Column) -> Column:
    """Remove one carriage return at the very end of the text, if present."""
    return F.regexp_replace(col(c), r"\r\z", "")


def java_trim(c: str | Column) -> Column:
    """Trim the way Java's String.trim() does (all control characters and spaces)."""
    return F.regexp_replace(col(c), _EDGE_WS, "")


def split_fields(c: str | Column, sep: str = ",") -> Column:
    """Split on a literal separator and drop trailing empty fields.

    This is what a message decoder built on Java's ``String.split`` sees: ``"a,b,,"``
    has two fields, ``"a,,b"`` three. Spark's ``split`` keeps trailing empties, so
    they are cut off first.
    """
    q = _regex_quote(sep)
    return F.split(F.regexp_replace(col(c), f"(?:{q})+\\z", ""), q)


def field(fields: Column, i: int) -> Column:
    """The i-th field (1-based) of an array of fields, or null when it is missing."""
    return F.get(fields, i - 1)


def _regex_quote(s: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\/" else ch for ch in s)
