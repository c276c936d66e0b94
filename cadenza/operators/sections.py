"""The words of a song's sections beside the chords played to them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import music as mu
from ..functions.text import py_strip
from .harmony import with_estimated_key


def kind_of(label: Column) -> Column:
    """'Verse 2' and 'verse_2' are both of the kind 'verse'."""
    return F.regexp_replace(F.regexp_replace(F.lower(label), r"[0-9]+\z", ""), r"\A[\s_]+|[\s_]+\z", "")


def numbered(parts: Column, label: Callable[[Column], Column]) -> Column:
    """The parts of a row as sections: kind, number and the parts of each, in order.

    ``label`` gives a part that opens a section its label, and null for others.  Numbers count the sections of a kind.
    """
    def sections(s: Column) -> Column:
        ends = F.concat(F.slice(s["opens"], 2, F.size(s["parts"])), F.array(F.size(s["parts"])))
        return F.transform(s["opens"], lambda at, i: F.named_struct(
            F.lit("kind"), kind_of(F.get(s["labels"], at)),
            F.lit("parts"), F.slice(s["parts"], at + 2, F.get(ends, i) - at - 1)))

    def counted(found: Column) -> Column:
        return F.transform(found, lambda x, i: F.named_struct(
            F.lit("kind"), x["kind"], F.lit("number"), F.size(F.filter(F.slice(found, 1, i + 1), lambda y: y["kind"] == x["kind"])),
            F.lit("parts"), x["parts"]))

    def once(value: Column, then: Callable[[Column], Column]) -> Column:  # found once, however often it is used
        return F.get(F.transform(F.array(value), then), F.lit(0))

    labelled = once(parts, lambda p: F.named_struct(F.lit("parts"), p, F.lit("labels"), F.transform(p, label)))
    opened = once(labelled, lambda s: F.named_struct(
        F.lit("parts"), s["parts"], F.lit("labels"), s["labels"], F.lit("opens"),
        F.filter(F.transform(s["labels"], lambda x, i: F.when(x.isNotNull(), i)), lambda i: i.isNotNull())))
    return F.filter(once(once(opened, sections), counted), lambda x: F.size(x["parts"]) > 0)


def pair_sections(linked: DataFrame) -> DataFrame:
    """id, kind, number, words, chords and numerals of every section that a song's lyrics and chords both have.

    ``linked`` has id, chords and lyrics.  Chord sections open with a token such as ``<verse_1>``, lyric
    sections with a line such as ``[Verse 1: Singer]``.  The first verse of one side belongs to the first verse of the
    other, whatever their labels count.  Sections without words or chords are left out.
    """
    songs = linked.where(F.col("lyrics").isNotNull()).select("id", "chords", "lyrics")

    def header(part: Column) -> Column:
        line = py_strip(part)
        return F.when(line.startswith("[") & line.endswith("]") & (F.length(line) > 1),
                      F.substring_index(F.substr(line, F.lit(2), F.length(line) - 2), ":", 1))

    def marker(part: Column) -> Column:
        return F.nullif(F.regexp_extract(part["chord"], "^<([^>]+)>", 1), F.lit(""))

    keyed = with_estimated_key(songs, "chords", "estimated")
    tokens = F.arrays_zip(mu.key_tokens("chords").alias("chord"), mu.token_numerals("chords", F.col("estimated")).alias("numeral"))
    # Both sides of a song are in one row, so its text is never shuffled.
    sides = keyed.select("id", numbered(tokens, marker).alias("played"),
                         F.inline(numbered(F.split("lyrics", "\n", -1), header)).alias("kind", "number", "lines"))
    same = F.filter("played", lambda x: (x["kind"] == F.col("kind")) & (x["number"] == F.col("number")))
    rows = sides.select("id", "kind", "number", py_strip(F.array_join("lines", "\n")).alias("words"), F.get(same, F.lit(0))["parts"].alias("parts"))
    return rows.where((F.col("words") != "") & F.col("parts").isNotNull()).select(
        "id", "kind", "number", "words", F.transform("parts", lambda p: p["chord"]).alias("chords"),
        F.transform("parts", lambda p: p["numeral"]).alias("numerals"))
