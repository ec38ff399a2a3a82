"""CSV message codecs as JVM-side expressions.

Decoding uses Spark's ``from_csv`` to split quoted fields, then the strict
parsers of :mod:`eventide.functions.numbers` to type them, so a bad field turns
null without failing the job and the result does not depend on Spark's own
lenient number parsing. Encoding builds the text with plain string functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventide.functions.numbers import parse_double, parse_float, parse_int, parse_long
from eventide.functions.text import col
from eventide.functions.times import parse_utc_micros

CORRUPT = "_corrupt_record"

_PARSERS = {
    "string": lambda c: c,
    "int": parse_int,
    "integer": parse_int,
    "bigint": parse_long,
    "long": parse_long,
    "float": parse_float,
    "double": parse_double,
    "timestamp": lambda c: F.timestamp_micros(parse_utc_micros(c)),
    "boolean": lambda c: F.when(F.lower(c).isin("true", "false"), F.lower(c) == "true"),
}


def split_csv(c: str | Column, names: Sequence[str], sep: str = ",", flag_count: bool = False) -> Column:
    """Split one CSV message into a struct of string fields (double-quote quoting,
    doubled quotes inside). Missing fields are null, extra ones dropped. With
    ``flag_count`` the struct also holds ``_corrupt_record``, non-null when the
    message has fewer or more fields than ``names``."""
    schema = ", ".join(f"`{n}` string" for n in names)
    opts = {"sep": sep, "quote": '"', "escape": '"', "mode": "PERMISSIVE"}
    if flag_count:
        schema += f", {CORRUPT} string"
        opts["columnNameOfCorruptRecord"] = CORRUPT
    return F.from_csv(col(c), schema, opts)


def typed_field(text: Column, type_name: str) -> Column:
    """Parse one text field as ``type_name``; null when it does not parse."""
    return _PARSERS[type_name.lower()](text)


def decode_typed(c: str | Column, fields: Sequence[tuple[str, str]], prefix: str = "") -> tuple[list[Column], Column]:
    """Decode a CSV message against ``(name, type)`` pairs, leniently.

    Returns the typed columns (aliased ``prefix + name``) and a boolean ``corrupt``
    column: true when a non-empty field fails its type or the field count is
    wrong. An empty message gives all nulls and is not corrupt.
    """
    names = [n for n, _ in fields]
    parts = split_csv(c, names, flag_count=True)
    cols, failed = [], F.lit(False)
    for name, type_name in fields:
        text = parts[name]
        value = typed_field(text, type_name)
        cols.append(value.alias(prefix + name))
        if type_name.lower() != "string":
            failed = failed | (text.isNotNull() & value.isNull())
    corrupt = failed | parts[CORRUPT].isNotNull()
    return cols, corrupt


def encode_csv(cols: Sequence[str | Column], sep: str = ",", quote_chars: str = ',"\r\n') -> Column:
    """Join fields as one CSV message.

    Null becomes an empty field; an empty string is written ``""`` so it stays
    distinct from null; a field containing a character of ``quote_chars`` (or the
    separator) is wrapped in double quotes with inner quotes doubled. No trimming.
    """
    chars = "".join(sorted(set(quote_chars + sep)))
    needs_quote = "[" + "".join("\\" + ch if ch in "\\[]^-" else ch for ch in chars) + "]"
    parts = []
    for c in cols:
        x = col(c).cast("string")
        parts.append(
            F.when(x.isNull(), F.lit(""))
            .when(x == "", F.lit('""'))
            .when(x.rlike(needs_quote), F.concat(F.lit('"'), F.replace(x, F.lit('"'), F.lit('""')), F.lit('"')))
            .otherwise(x)
        )
    return F.concat_ws(sep, *parts)


def join_fields(cols: Sequence[str | Column], sep: str = ",", null_text: str = "null") -> Column:
    """Join fields as text with nulls shown as ``null_text`` (numbers as Java prints them)."""
    return F.concat_ws(sep, *[F.coalesce(col(c).cast("string"), F.lit(null_text)) for c in cols])
