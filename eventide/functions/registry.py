"""Named scalar functions callable from SQL.

A function is registered under the name given to :func:`sql_function`, or its
own name when none is given. Parameters bound at registration time make one
Python function serve several SQL names (``register_functions(spark, [f],
params={"f": {"suffix": "!"}})``). Functions marked ``vectorized`` receive and
return pandas Series and run as Arrow-batched pandas UDFs; others run per row.
JVM functions without constructor arguments register by class name.
"""

from __future__ import annotations

import inspect
import typing
from collections.abc import Callable, Iterable

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def sql_function(name: str | None = None, return_type: str = "string", vectorized: bool = True):
    """Mark a Python function for registration in SQL."""

    def mark(fn: Callable) -> Callable:
        fn.__sql_name__ = name or fn.__name__
        fn.__sql_type__ = return_type
        fn.__sql_vectorized__ = vectorized
        return fn

    return mark


def register_functions(spark: SparkSession, functions: Iterable[Callable],
                       params: dict[str, dict] | None = None) -> list[str]:
    """Register each marked function; returns the SQL names registered."""
    names = []
    for fn in functions:
        name = getattr(fn, "__sql_name__", fn.__name__)
        bound = _bind(fn, (params or {}).get(name, {}))
        return_type = getattr(fn, "__sql_type__", "string")
        if getattr(fn, "__sql_vectorized__", False):
            udf = F.pandas_udf(bound, return_type)
        else:
            udf = F.udf(bound, return_type)
        spark.udf.register(name, udf)
        names.append(name)
    return names


def register_from_text(spark: SparkSession, text: str, functions: Iterable[Callable]) -> list[str]:
    """Register the functions that ``text`` names, as in ``name?arg&arg;name``.

    Arguments fill, in order, the parameters of the function that have defaults; SQL passes
    the others.
    """
    known = {getattr(fn, "__sql_name__", fn.__name__): fn for fn in functions}
    names = []
    for entry in filter(None, text.split(";")):
        name, _, rest = entry.partition("?")
        if name not in known:
            raise ValueError(f"no function is named {name!r}")
        given = rest.split("&") if rest else []
        settings = {n: p.default for n, p in inspect.signature(known[name]).parameters.items() if p.default is not p.empty}
        if len(given) > len(settings):
            raise ValueError(f"{name} takes {len(settings)} arguments, not {len(given)}")
        names += register_functions(spark, [known[name]], {name: settings | dict(zip(settings, given))})
    return names


def _bind(fn: Callable, kwargs: dict) -> Callable:
    """``fn`` with ``kwargs`` fixed, keeping the signature and type hints of the
    remaining parameters (pandas UDFs read them)."""
    if not kwargs:
        return fn
    sig = inspect.signature(fn)

    def bound(*args):
        return fn(*args, **kwargs)

    bound.__signature__ = sig.replace(parameters=[p for n, p in sig.parameters.items() if n not in kwargs])
    bound.__annotations__ = {k: v for k, v in typing.get_type_hints(fn).items() if k not in kwargs}
    bound.__name__ = fn.__name__
    return bound


def register_jvm_function(spark: SparkSession, name: str, class_name: str, return_type: str | None = None) -> None:
    """Register a JVM UDF class (no constructor arguments) under ``name``."""
    spark.udf.registerJavaFunction(name, class_name, return_type)
