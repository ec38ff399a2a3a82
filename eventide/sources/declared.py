"""Property-map table declarations.

A declaration is a set of ``(decl_name, prop_seq, prop_key, prop_value)`` rows
such as ``schema.0.name = imsi``, ``schema.0.type = STRING``,
``schema.3.proctime = true``, ``format.field-delimiter = ,`` and
``connector.topic = cells``. When a key repeats, the highest ``prop_seq`` wins.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Declared type names and the Spark types they map to (compared ignoring case).
TYPE_NAMES = {
    "STRING": "string",
    "INT": "int",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "FLOAT": "float",
    "DOUBLE": "double",
    "SQL_TIMESTAMP": "timestamp",
    "TIMESTAMP": "timestamp",
    "BOOLEAN": "boolean",
}

_SCHEMA_KEY = r"^schema\.(\d+)\.(name|type|proctime)$"


def latest_properties(decls: DataFrame) -> DataFrame:
    """One row per (decl_name, prop_key): the value with the highest prop_seq."""
    return decls.groupBy("decl_name", "prop_key").agg(
        F.max_by("prop_value", "prop_seq").alias("prop_value")
    )


def spark_type_of(type_name) -> F.Column:
    """Declared type name to a Spark type name, ignoring case; null when unknown."""
    expr = None
    for name, spark_type in TYPE_NAMES.items():
        cond = F.upper(type_name) == F.lit(name)
        expr = F.when(cond, F.lit(spark_type)) if expr is None else expr.when(cond, F.lit(spark_type))
    return expr


def declared_columns(decls: DataFrame) -> DataFrame:
    """Ordered typed column lists of every declaration, as a DataFrame.

    Columns: decl_name, col_index, col_name, type_name, spark_type, accepted, proctime.
    """
    props = latest_properties(decls).where(F.col("prop_key").rlike(_SCHEMA_KEY))
    props = props.select(
        "decl_name",
        F.regexp_extract("prop_key", _SCHEMA_KEY, 1).cast("int").alias("col_index"),
        F.regexp_extract("prop_key", _SCHEMA_KEY, 2).alias("attr"),
        "prop_value",
    )
    wide = props.groupBy("decl_name", "col_index").agg(
        F.max(F.when(F.col("attr") == "name", F.col("prop_value"))).alias("col_name"),
        F.max(F.when(F.col("attr") == "type", F.col("prop_value"))).alias("type_name"),
        F.max(F.when(F.col("attr") == "proctime", F.col("prop_value"))).alias("_proctime"),
    )
    return wide.where(F.col("col_name").isNotNull()).select(
        "decl_name", "col_index", "col_name", "type_name",
        spark_type_of(F.col("type_name")).alias("spark_type"),
        spark_type_of(F.col("type_name")).isNotNull().alias("accepted"),
        F.coalesce(F.lower(F.col("_proctime")) == "true", F.lit(False)).alias("proctime"),
    )


@dataclass
class Declaration:
    """One declared table: its columns and its connector and format properties."""

    name: str
    columns: list[tuple[str, str, bool]]  # (name, spark type, is processing time)
    properties: dict[str, str] = field(default_factory=dict)

    @property
    def payload_columns(self) -> list[tuple[str, str]]:
        """Columns carried in the message, in order (processing-time columns excluded)."""
        return [(n, t) for n, t, proc in self.columns if not proc]

    @property
    def proctime_column(self) -> str | None:
        return next((n for n, _, proc in self.columns if proc), None)

    @property
    def delimiter(self) -> str:
        return self.properties.get("format.field-delimiter", ",")

    @property
    def topic(self) -> str | None:
        return self.properties.get("connector.topic")

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{n}` {t}" for n, t, _ in self.columns)


def load_declaration(decls: DataFrame, name: str) -> Declaration:
    """Read one declaration into a :class:`Declaration`.

    A declaration is a handful of metadata rows, so it is brought to the driver
    to build the schema. Unknown type names are rejected.
    """
    one = decls.where(F.col("decl_name") == F.lit(name))
    cols = declared_columns(one).orderBy("col_index").collect()
    if not cols:
        raise KeyError(f"no declaration named {name!r}")
    bad = [r.type_name for r in cols if not r.accepted]
    if bad:
        raise ValueError(f"declaration {name!r} uses unknown type names: {bad}")
    props = {r.prop_key: r.prop_value for r in latest_properties(one).collect()}
    return Declaration(name, [(r.col_name, r.spark_type, r.proctime) for r in cols], props)

