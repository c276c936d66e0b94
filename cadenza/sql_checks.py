"""Helpers to run a query's SQL statement over the same Parquet tables in DuckDB.

Several jobs carry a plain-SQL statement of what they compute (constants
named ``*_SQL`` next to the job).  These helpers register the tables of a
folder as DuckDB views and return the rows, so tests can compare the Spark
result with an independent engine.  DuckDB is imported only when used.
"""

from __future__ import annotations

import glob
import math
import os

# Python's whitespace (str.isspace) as an RE2 character class, for SQL that
# tokenizes progressions the way the Spark jobs do.
RE2_WS = (r"[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
          r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+")


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` with every ``<name>.parquet`` of ``folder`` as view ``<name>``."""
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def normalize(value, digits: int = 6):
    """Comparable form of a cell: floats rounded, maps and lists made hashable."""
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, digits)
    if isinstance(value, dict):
        return tuple(sorted((normalize(k, digits), normalize(v, digits)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        # A nested struct compares like a DuckDB struct: sorted (field, value) pairs.
        return normalize(value.asDict(recursive=False), digits)
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v, digits) for v in value)
    if hasattr(value, "tzinfo") and value.tzinfo is not None:
        return value.replace(tzinfo=None)
    return value


def as_bag(rows) -> list:
    """Rows as a sorted list of normalized tuples (order-insensitive comparison)."""
    return sorted((tuple(normalize(v) for v in r) for r in rows), key=repr)
