"""Join keys for artist and title names, and the token-sort form used for fuzzy scores.

The only Python step is Unicode NFKD folding (Spark has no NFKD function); it
runs as an Arrow-batched pandas UDF with an ASCII fast path.  Everything else
is JVM-side regex work.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from .text import col_of

# After folding only ASCII is left; keep word characters and the ASCII
# characters Python counts as whitespace (tab, LF, VT, FF, CR, U+001C-U+001F, space).
NOT_KEY_CHAR = r"[^A-Za-z0-9_\t\n\x{0b}\x{0c}\r\x{1c}-\x{1f} ]"
ASCII_WS = r"\t\n\x{0b}\x{0c}\r\x{1c}-\x{1f} "
OUTER_ASCII_WS = rf"^[{ASCII_WS}]+|[{ASCII_WS}]+$"
ASCII_WS_RUN = rf"[{ASCII_WS}]+"


def _fold(value):
    if value is None:
        return ""
    if value.isascii():
        return value
    return unicodedata.normalize("NFKD", value).encode("ascii", "ignore").decode("ascii")


@pandas_udf(StringType())
def ascii_fold(texts: pd.Series) -> pd.Series:
    """NFKD, then drop every non-ASCII character; null becomes ''."""
    return texts.map(_fold)


def match_key(text: str | Column) -> Column:
    """Accent-folded, punctuation-free, stripped, lowercase key; never null.

    Inner whitespace runs are kept as they are.
    """
    folded = ascii_fold(col_of(text).cast("string"))
    kept = F.regexp_replace(folded, NOT_KEY_CHAR, "")
    return F.lower(F.regexp_replace(kept, OUTER_ASCII_WS, ""))


def clean_text(text: str | Column) -> Column:
    """``match_key`` with every whitespace run collapsed to one space."""
    return F.regexp_replace(match_key(text), ASCII_WS_RUN, " ")


def token_sort_form(key: str | Column) -> Column:
    """Words of the text (non-alphanumerics read as spaces), lowercased, sorted, joined by one space.

    This is the string the similarity score compares; '' when no word is left.
    """
    words = F.split(F.regexp_replace(F.lower(col_of(key)), r"[^a-z0-9]+", " "), " ", -1)
    words = F.filter(words, lambda w: w != F.lit(""))
    return F.array_join(F.array_sort(words), " ")
