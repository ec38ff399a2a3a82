"""Building blocks for the DuckDB statements that state what the jobs return.

Each job that can be written as plain SQL carries a ``*_SQL`` constant beside
its code, over views named after the tables; the tests run it in DuckDB and
compare. These helpers hold the pieces several of them share.
"""

from __future__ import annotations

# Decimal or exponent notation, or NaN / Infinity, with an optional sign (RE2 syntax).
DOUBLE_RE = r"[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)"
INTEGER_RE = r"[+-]?[0-9]+"


def java_double_sql(x: str) -> str:
    """SQL text rendering double ``x`` as Java's Double.toString does.

    DuckDB prints the shortest digits too, in decimal for the middle range and
    with an exponent elsewhere; outside [1e-3, 1e7) the digits are rearranged
    into Java's ``d.dddE<n>`` form.
    """
    s = f"CAST(abs({x}) AS VARCHAR)"
    # Digits and decimal exponent from either '123.45' or '1.5e-05'.
    mant = f"regexp_extract({s}, '^([0-9.]+)', 1)"
    e10 = f"COALESCE(TRY_CAST(regexp_extract({s}, 'e([+-]?[0-9]+)$', 1) AS INTEGER), 0)"
    ipart = f"split_part({mant}, '.', 1)"
    fpart = f"split_part({mant}, '.', 2)"
    raw = f"({ipart} || {fpart})"
    lead = f"(length({raw}) - length(ltrim({raw}, '0')))"
    digits = f"rtrim(ltrim({raw}, '0'), '0')"
    exp = f"(length({ipart}) + {e10} - {lead} - 1)"
    sci = (f"(CASE WHEN {x} < 0 THEN '-' ELSE '' END) || substr({digits}, 1, 1) || '.' || "
           f"COALESCE(NULLIF(substr({digits}, 2), ''), '0') || 'E' || CAST({exp} AS VARCHAR)")
    return (
        f"(CASE WHEN {x} IS NULL THEN NULL WHEN isnan({x}) THEN 'NaN' "
        f"WHEN isinf({x}) AND {x} > 0 THEN 'Infinity' WHEN isinf({x}) THEN '-Infinity' "
        f"WHEN {x} = 0 THEN '0.0' "
        f"WHEN abs({x}) >= 0.001 AND abs({x}) < 10000000 THEN "
        f"(CASE WHEN CAST({x} AS VARCHAR) LIKE '%.%' THEN CAST({x} AS VARCHAR) ELSE CAST({x} AS VARCHAR) || '.0' END) "
        f"ELSE {sci} END)"
    )


def utc_hour_sql(ts: str) -> str:
    """Start of the UTC hour of a timestamp, whatever the connection's zone."""
    return f"make_timestamp((epoch_us({ts}) // 3600000000) * 3600000000)"


def utc_ts_sql(ts: str) -> str:
    """A timestamp with time zone as a plain UTC timestamp."""
    return f"make_timestamp(epoch_us({ts}))"


def split_fields_sql(v: str) -> str:
    """Split on ',' dropping trailing empty fields."""
    return f"string_split(regexp_replace({v}, ',+$', ''), ',')"


def is_double_sql(v: str) -> str:
    return f"({v} IS NOT NULL AND regexp_full_match({v}, '{DOUBLE_RE}'))"


def is_long_sql(v: str) -> str:
    return f"({v} IS NOT NULL AND regexp_full_match({v}, '{INTEGER_RE}') AND TRY_CAST({v} AS BIGINT) IS NOT NULL)"


def trimmed_sql(v: str) -> str:
    """Java-style trim: drop control characters and spaces at both ends."""
    return f"regexp_replace({v}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"


VALID_PAYMENTS_CTE = f"""
pay_msgs AS (SELECT DISTINCT topic, kpartition, koffset, msg_key, value, arrival_ts FROM pay_feed),
pay_parts AS (SELECT *, {split_fields_sql('value')} AS f FROM pay_msgs WHERE value IS NOT NULL),
payments AS (
  SELECT kpartition, koffset, msg_key, arrival_ts, f[1] AS id, f[2] AS type,
         TRY_CAST(f[3] AS DOUBLE) AS volume, TRY_CAST(f[4] AS BIGINT) AS ts
  FROM pay_parts
  WHERE len(f) >= 4 AND f[1] <> '' AND {is_double_sql('f[3]')} AND {is_long_sql('f[4]')})"""

# One CSV field: a quoted run with doubled quotes inside, or unquoted text (RE2 syntax).
_CSV_FIELD = r',("(?:[^"]|"")*"|[^,"]*)'
DATETIME_RE = r"\d{4}-\d{2}-\d{2} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?"


def csv_fields_sql(v: str) -> str:
    """Fields of one CSV message (double-quote quoting), quotes removed.

    A comma is put in front so every field, empty ones included, is a non-empty
    match starting with its separator.
    """
    return (f"list_transform(regexp_extract_all(',' || {v}, '{_CSV_FIELD}', 1), "
            "lambda x: CASE WHEN length(x) >= 2 AND x[1] = '\"' AND x[-1] = '\"' "
            "THEN replace(x[2:-2], '\"\"', '\"') ELSE x END)")


def strip_one_cr_sql(v: str) -> str:
    return f"regexp_replace({v}, '\\r$', '')"


def utc_micros_sql(c: str) -> str:
    """'yyyy-MM-dd HH:mm:ss[.fraction]' in UTC to epoch microseconds; null unless valid."""
    return (f"(CASE WHEN regexp_full_match({c}, '{DATETIME_RE}') AND TRY_CAST(substr({c}, 1, 10) AS DATE) IS NOT NULL "
            f"THEN epoch_us(CAST(substr({c}, 1, 19) AS TIMESTAMP)) "
            f"+ CAST(rpad(substr(COALESCE(NULLIF(split_part({c}, '.', 2), ''), '0'), 1, 6), 6, '0') AS BIGINT) END)")


def int_sql(v: str) -> str:
    return f"(CASE WHEN regexp_full_match({v}, '{INTEGER_RE}') THEN TRY_CAST({v} AS INTEGER) END)"
