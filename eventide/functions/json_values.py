"""Collect every value of a key at any depth of a JSON document.

Spark's JSON path functions have no recursive descent, so this runs as an
Arrow-batched pandas UDF: each document is parsed with the standard library and
walked in document order. In an object, a field named ``key`` contributes its
value and is not searched further; other values and all array elements are
searched. Values render as text the way a Java JSON tree prints them: strings as
decoded text, integers in decimal, other numbers as Java prints doubles,
``true``/``false``, ``null`` for JSON null, and objects and arrays as ''. A single
value stands alone; each of several is followed by the separator, the last one included.
"""

from __future__ import annotations

import json
import math

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

import eventide.functions.json_values as _this

# Executors need this module's code even when the package is not installed there.
cloudpickle.register_pickle_by_value(_this)

RESULT_TYPE = "bad_json boolean, found string"


def java_double_text(x: float) -> str:
    """Text of a double as Java's ``Double.toString`` prints it (shortest digits)."""
    if math.isnan(x):
        return "NaN"
    if math.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    if x == 0:
        return "-0.0" if math.copysign(1.0, x) < 0 else "0.0"
    sign = "-" if x < 0 else ""
    mantissa, _, exp_text = repr(abs(x)).partition("e")
    whole, _, frac = mantissa.partition(".")
    digits = (whole + frac).lstrip("0")
    point = len(whole) + (int(exp_text) if exp_text else 0) - (len(whole + frac) - len(digits))
    digits = digits.rstrip("0") or "0"
    if 1e-3 <= abs(x) < 1e7:
        if point <= 0:
            text = "0." + "0" * -point + digits
        elif point >= len(digits):
            text = digits + "0" * (point - len(digits)) + ".0"
        else:
            text = digits[:point] + "." + digits[point:]
    else:
        text = digits[0] + "." + (digits[1:] or "0") + "E" + str(point - 1)
    return sign + text


def value_text(v) -> str:
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, int):
        return str(v)
    if isinstance(v, float):
        return java_double_text(v)
    if isinstance(v, str):
        return v.encode("utf-8", "replace").decode("utf-8")
    return ""


def _reject_constant(name: str):
    raise ValueError(f"not JSON: {name}")


def parse_document(text: str):
    """Parse one JSON document; raises ValueError when it is not valid JSON."""
    return json.loads(text, parse_constant=_reject_constant)


def find_nodes(doc, key: str) -> list:
    """All values of ``key`` in document order (matched values not entered)."""
    found = []
    stack = [doc]
    while stack:
        node = stack.pop()
        if isinstance(node, dict):
            pending = []
            for k, v in node.items():
                if k == key:
                    pending.append(("hit", v))
                else:
                    pending.append(("walk", v))
            for kind, v in reversed(pending):
                stack.append((kind, v))
        elif isinstance(node, list):
            for v in reversed(node):
                stack.append(("walk", v))
        elif isinstance(node, tuple):
            kind, v = node
            if kind == "hit":
                found.append(v)
            elif isinstance(v, (dict, list)):
                stack.append(v)
    return found


def find_values(doc, key: str) -> list[str]:
    """Texts of all values of ``key`` in document order."""
    return [value_text(v) for v in find_nodes(doc, key)]


def join_values(values: list[str], sep: str, after_one: bool = False) -> str:
    """A single value alone, or each of several followed by ``sep``; with ``after_one`` a single one too."""
    return values[0] if len(values) == 1 and not after_one else "".join(v + sep for v in values)


def search(text: str | None, key: str, sep: str, after_one: bool = False) -> tuple[bool | None, str | None]:
    """(bad_json, found) for one document; both null for a null document."""
    if text is None:
        return None, None
    try:
        doc = parse_document(text)
    except (ValueError, RecursionError):
        return True, None
    return False, join_values(find_values(doc, key), sep, after_one)


def json_find_values(c: str | Column, key: str, sep: str = "@@", after_one: bool = False) -> Column:
    """Struct ``(bad_json, found)`` for a column of JSON documents.

    With ``after_one``, the separator follows a single value too, so that joined texts can be strung together.
    """

    @F.pandas_udf(RESULT_TYPE)
    def _search(docs: pd.Series) -> pd.DataFrame:
        pairs = [search(d, key, sep, after_one) for d in docs]
        return pd.DataFrame({"bad_json": [p[0] for p in pairs], "found": [p[1] for p in pairs]})

    return _search(F.col(c) if isinstance(c, str) else c)


def json_has_value(c: str | Column, key: str) -> Column:
    """Whether a column's JSON documents hold ``key`` with a value other than null or ''.

    False for null and invalid documents; objects and arrays have no text of their own.
    """

    @F.pandas_udf("boolean")
    def _has(docs: pd.Series) -> pd.Series:
        def has(text):
            try:
                return any(v is not None and value_text(v) != "" for v in find_nodes(parse_document(text or ""), key))
            except (ValueError, RecursionError):
                return False

        return pd.Series([has(d) for d in docs], dtype=bool)

    return _has(F.col(c) if isinstance(c, str) else c)
