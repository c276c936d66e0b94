"""Text helpers with Python's notion of whitespace, expressed as Spark regexes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.isspace() accepts: Java's (?U)\s plus the four
# information separators U+001C..U+001F, which Java does not count as space.
WS_CLASS = r"\s\x{1c}-\x{1f}"
WS_RUN = rf"(?U)[{WS_CLASS}]+"
NON_WS_RUN = rf"(?U)[^{WS_CLASS}]+"
OUTER_WS = rf"(?U)^[{WS_CLASS}]+|[{WS_CLASS}]+$"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ws_pieces(c: str | Column) -> Column:
    """Split on runs of whitespace, no empty pieces (Python ``str.split()``).

    A null input gives null; callers coalesce where an empty list is wanted.
    """
    return F.regexp_extract_all(col_of(c), F.lit(NON_WS_RUN), 0)


def py_strip(c: str | Column) -> Column:
    """Remove outer whitespace as ``str.strip()`` does (Spark's trim only drops spaces)."""
    return F.regexp_replace(col_of(c), OUTER_WS, "")


def is_blank(c: str | Column) -> Column:
    """True for null, empty or whitespace-only text."""
    return col_of(c).isNull() | (py_strip(c) == F.lit(""))


def seeded_hash(*parts) -> Column:
    """First 8 hex digits of MD5 of the colon-joined parts, as an unsigned integer.

    Parts are Columns or plain values (taken as literals).  Reproducible in any
    engine with MD5, unlike Spark's internal ``hash``; used for seeded
    sampling, splits and shuffles.
    """
    cols = [p if isinstance(p, Column) else F.lit(str(p)) for p in parts]
    joined = F.concat_ws(":", *[c.cast("string") for c in cols])
    return F.conv(F.substring(F.md5(joined), 1, 8), 16, 10).cast("long")


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once per row and pass it to ``body`` as a lambda variable.

    Column expressions that reuse a sub-expression copy it, and Spark then
    evaluates every copy (inside a higher-order function, once per array
    element).  Binding it through a one-element ``transform`` evaluates it a
    single time; ``body`` may reference the bound variable freely.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def substr_from(text: Column, start: Column) -> Column:
    """The rest of ``text`` from 1-based position ``start`` ('' past the end)."""
    return F.substr(text, start)
