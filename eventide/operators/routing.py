"""Rule-based routing: each row goes to the first route whose rule holds.

The reference's side outputs become one ``route`` column, so a single scan
feeds every output and one partitioned write (or one ``foreachBatch``) serves
them all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def route(df: DataFrame, rules: Sequence[tuple[str, Column]], default: str = "main",
          name: str = "route") -> DataFrame:
    """Add ``name``: the first rule's route whose predicate is true, else ``default``.

    A null predicate counts as false.
    """
    expr = None
    for target, predicate in rules:
        cond = F.coalesce(predicate, F.lit(False))
        expr = F.when(cond, F.lit(target)) if expr is None else expr.when(cond, F.lit(target))
    expr = F.lit(default) if expr is None else expr.otherwise(F.lit(default))
    return df.withColumn(name, expr)


def write_routes(df: DataFrame, path: str, routes: Sequence[str] | None = None,
                 route_col: str = "route", line_col: str = "line") -> None:
    """Overwrite one text folder per route (``<path>/route=<name>/``) in one pass."""
    out = df if routes is None else df.where(F.col(route_col).isin(list(routes)))
    # Rebalancing on the route gives each route folder a few well-sized files instead of
    # one file per task, and lets adaptive execution split a busy route over tasks.
    out.select(route_col, line_col).hint("rebalance", route_col).write.mode("overwrite").partitionBy(route_col).text(path)
