"""Progression tokenizers for statistics, sections and the chord vocabulary.

Three tokenizations coexist on purpose:

* statistics tokens -- whitespace pieces; a piece that starts with '<' and
  ends with '>' is a section marker and is dropped;
* key tokens -- split by the progression's own separator (``music.key_tokens``);
* section tokens -- whitespace pieces; a piece is a marker when it *starts*
  with ``<label>``, so ``<a>C`` is a marker and ``<>`` is a chord.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col_of, let, ws_pieces

SECTION_MARKER_RE = r"^<[^>]+>"
SECTION_LABEL_RE = r"^<([^>]+)>"
# A note letter, an 's' sharp, then the rest of the chord symbol.
TRAILING_S_SHARP_RE = r"([A-G])s([a-zA-Z0-9/]*)"


def pieces(c: str | Column) -> Column:
    """Whitespace pieces; null text gives an empty array."""
    return F.coalesce(ws_pieces(c), F.array().cast("array<string>"))


def is_statistics_marker(token: Column) -> Column:
    return token.startswith("<") & token.endswith(">")


def is_section_marker(token: Column) -> Column:
    return token.rlike(SECTION_MARKER_RE)


def section_tokens(c: str | Column) -> Column:
    """Whitespace pieces that are not section markers (vocabulary and encoding)."""
    return F.filter(pieces(c), lambda t: ~is_section_marker(t))


def respell_sharps(c: str | Column) -> Column:
    """Write 'Cs'-style sharps as 'C#' everywhere in the text; null stays null."""
    return F.regexp_replace(col_of(c), TRAILING_S_SHARP_RE, "$1#$2")


def sections(c: str | Column) -> Column:
    """array<struct<section, chords>> of a progression.

    Chords before the first marker are lost and empty sections dropped.  A
    label seen again keeps the place of its first non-empty section and the
    chords of its last one.  Every intermediate array is bound once per row
    (``let``), so the cost is linear in tokens plus quadratic only in the
    number of sections.
    """
    def with_toks(toks):
        marks = F.filter(F.transform(toks, lambda t, i: F.when(is_section_marker(t), i + 1).otherwise(0)),
                         lambda x: x > 0)
        return let(marks, lambda m: with_marks(toks, m))

    def with_marks(toks, marks):
        n, nm = F.size(toks), F.size(marks)

        def seg(m, j):
            nxt = F.when(j + 1 < nm, F.element_at(marks, j + 2)).otherwise(n + 1)
            return F.struct(F.regexp_extract(F.element_at(toks, m), SECTION_LABEL_RE, 1).alias("section"),
                            F.slice(toks, m + 1, nxt - m - 1).alias("chords"))

        segs = F.filter(F.transform(marks, seg), lambda s: F.size(s["chords"]) > 0)
        return let(segs, lambda s: dedupe(s))

    def dedupe(segs):
        return let(F.transform(segs, lambda s: s["section"]), lambda labels: F.transform(
            F.filter(F.transform(segs, lambda s, j: F.struct(s["section"].alias("section"), j.alias("j"))),
                     lambda r: F.array_position(labels, r["section"]) == r["j"] + 1),
            lambda r: F.struct(
                r["section"].alias("section"),
                F.element_at(segs, F.size(labels) + 1
                             - F.array_position(F.reverse(labels), r["section"]).cast("int"))["chords"]
                .alias("chords"))))

    return let(pieces(c), with_toks)


def respell_section_chords(secs: Column) -> Column:
    """Respell every chord of a section list; labels are left alone."""
    return F.transform(secs, lambda s: F.struct(
        s["section"].alias("section"),
        F.transform(s["chords"], lambda ch: respell_sharps(ch)).alias("chords")))
