"""Exploration of a song table: shape, null profile, chord, artist, genre and decade statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import py_strip, seeded_hash
from ..functions.tokens import is_statistics_marker, pieces, respell_sharps, sections, section_tokens
from .common import ranked_top, ranked_top_per_group


# ---------------------------------------------------------------------------
# Shape and nulls
# ---------------------------------------------------------------------------

def table_shape(df: DataFrame) -> DataFrame:
    """One row: rows, columns and column names (names and count come from the schema)."""
    names = F.array(*[F.lit(c) for c in df.columns]).cast("array<string>")
    return df.agg(F.count(F.lit(1)).alias("rows")).select(
        "rows", F.lit(len(df.columns)).cast("int").alias("columns"), names.alias("column_names"))


def column_null_profile(df: DataFrame) -> DataFrame:
    """Per column: position, Spark type name, non-null and null counts.

    One aggregation pass counts every column; ``inline`` then turns the
    single result row into one row per column.
    """
    counts = df.agg(F.count(F.lit(1)).alias("__rows"),
                    *[F.count(F.col(f"`{c}`")).alias(f"__nn{i}") for i, c in enumerate(df.columns)])
    entries = [F.struct(F.lit(f.name).alias("column"), F.lit(i).cast("int").alias("position"),
                        F.lit(f.dataType.simpleString()).alias("data_type"),
                        F.col(f"__nn{i}").cast("long").alias("non_null"),
                        (F.col("__rows") - F.col(f"__nn{i}")).cast("long").alias("nulls"))
               for i, f in enumerate(df.schema.fields)]
    return counts.select(F.inline(F.array(*entries)))


# ---------------------------------------------------------------------------
# Chord statistics
# ---------------------------------------------------------------------------

def chord_token_rows(songs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per chord occurrence: id, pos among whitespace pieces, chord; markers dropped."""
    cols = ["id"] + list(keep or [])
    return (songs.select(*cols, F.posexplode(pieces("chords")).alias("pos", "chord"))
            .where(~is_statistics_marker(F.col("chord")))
            .select(*cols, F.col("pos").cast("int").alias("pos"), "chord"))


def chord_frequency(songs: DataFrame) -> DataFrame:
    """Occurrences of each distinct chord token (partial counts combine map-side)."""
    return (chord_token_rows(songs).groupBy("chord")
            .agg(F.count(F.lit(1)).alias("occurrences")))


def top_chords(songs: DataFrame, k: int = 15) -> DataFrame:
    return ranked_top(chord_frequency(songs), "chord", "occurrences", k)


def chord_statistics(songs: DataFrame, k: int = 20) -> DataFrame:
    """One row: total_chord_instances, unique_chords and a map of the k most common chords.

    The totals and the distributed top-k are combined in one final
    aggregate over k + 1 rows, never collecting all distinct chords.
    """
    freq = chord_frequency(songs)
    totals = freq.agg(F.sum("occurrences").alias("total"), F.count(F.lit(1)).alias("uniq")).select(
        "total", "uniq", F.lit(None).cast("int").alias("rank"), F.lit(None).cast("string").alias("chord"),
        F.lit(None).cast("long").alias("occurrences"))
    top = ranked_top(freq, "chord", "occurrences", k).select(
        F.lit(None).cast("long").alias("total"), F.lit(None).cast("long").alias("uniq"),
        "rank", "chord", "occurrences")
    entries = F.array_sort(F.collect_list(F.when(F.col("rank").isNotNull(),
                                                 F.struct("rank", "chord", "occurrences"))))
    return totals.unionByName(top).agg(
        F.coalesce(F.max("total"), F.lit(0)).cast("long").alias("total_chord_instances"),
        F.coalesce(F.max("uniq"), F.lit(0)).cast("long").alias("unique_chords"),
        F.map_from_entries(F.transform(entries, lambda e: F.struct(e["chord"], e["occurrences"])))
        .alias("most_common"))


def top_values(df: DataFrame, column: str, k: int, count_name: str = "songs") -> DataFrame:
    """Ranked most frequent non-null values of a column."""
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias(count_name))
    return ranked_top(counts, column, count_name, k)


def top_chords_per_genre(songs: DataFrame, k: int = 5) -> DataFrame:
    """The k most common chord tokens within each main genre (null genre is a group)."""
    counts = (chord_token_rows(songs, keep=["main_genre"])
              .groupBy("main_genre", "chord").agg(F.count(F.lit(1)).alias("occurrences")))
    return ranked_top_per_group(counts, "main_genre", "chord", "occurrences", k)


def decade_distribution(songs: DataFrame) -> DataFrame:
    """Songs per non-null decade, ascending, labelled like '1990s'."""
    return (songs.where(F.col("decade").isNotNull()).groupBy("decade")
            .agg(F.count(F.lit(1)).alias("songs"))
            .select("decade", F.concat(F.col("decade").cast("long").cast("string"), F.lit("s")).alias("label"),
                    "songs")
            .orderBy("decade"))


# ---------------------------------------------------------------------------
# Names
# ---------------------------------------------------------------------------

def metadata_coverage(named: DataFrame) -> DataFrame:
    """Songs, non-null names and titles, distinct names and titles (exact strings)."""
    return named.agg(
        F.count(F.lit(1)).alias("songs"),
        F.count("artist_name").alias("with_artist_name"),
        F.count("song_title").alias("with_song_title"),
        F.count_distinct("artist_name").alias("unique_artists"),
        F.count_distinct("song_title").alias("unique_songs"))


def approx_metadata_coverage(named: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per main genre: exact songs and HyperLogLog++ estimates of distinct names, titles, progressions.

    With rsd 0.01 the sketches stay within a few percent; each estimate is
    clipped to the group's row count.  Sketches merge map-side, so a huge
    genre costs one small register array per partition.
    """
    songs = F.count(F.lit(1))
    def est(c):
        return F.least(F.approx_count_distinct(c, rsd), songs).cast("long")
    return named.groupBy("main_genre").agg(
        songs.alias("songs"), est("artist_name").alias("approx_artists"),
        est("song_title").alias("approx_titles"), est("chords").alias("approx_progressions"))


def top_artist_songs(named: DataFrame, k: int = 10) -> DataFrame:
    """All songs of the k most frequent artists, sorted by artist, title (nulls last), id.

    The top list has at most k rows, so it is broadcast for the semi join.
    """
    top = top_values(named, "artist_name", k).select("artist_name")
    return (named.join(F.broadcast(top), "artist_name", "left_semi")
            .select("id", "artist_name", "song_title", "chords", "genres", "decade", "main_genre")
            .orderBy(F.col("artist_name").asc_nulls_last(), F.col("song_title").asc_nulls_last(), "id"))


def song_previews(named: DataFrame) -> DataFrame:
    """Display line per song: artist and title ('Unknown' when null) and its first section's chords."""
    c = F.col("chords")
    first = F.when(F.instr(c, "<") > 0, F.split_part(c, F.lit("<"), F.lit(2))).otherwise(c)
    first = F.when(F.instr(first, ">") > 0, F.split_part(first, F.lit(">"), F.lit(2))).otherwise(first)
    return named.select("id", F.coalesce("artist_name", F.lit("Unknown")).alias("artist"),
                        F.coalesce("song_title", F.lit("Unknown")).alias("title"),
                        py_strip(first).alias("preview"))


# ---------------------------------------------------------------------------
# Rows
# ---------------------------------------------------------------------------

def head_rows(df: DataFrame, n: int = 5, order_by: str = "id") -> DataFrame:
    """First n rows by a column (distributed top-k)."""
    return df.orderBy(order_by).limit(n)


def sample_rows(df: DataFrame, n: int = 5, seed: int = 42, id_col: str = "id") -> DataFrame:
    """Exactly min(n, rows) rows: the smallest (md5-hash(seed, id), id)."""
    return (df.withColumn("__h", seeded_hash(seed, F.col(id_col)))
            .orderBy("__h", id_col).limit(n).drop("__h"))


# ---------------------------------------------------------------------------
# Sections
# ---------------------------------------------------------------------------

def chords_by_section(songs: DataFrame, column: str = "chords") -> DataFrame:
    """id and the (section, chords) list of a progression column."""
    return songs.select("id", sections(column).alias("sections"))


def respell_progressions(songs: DataFrame, column: str = "chords") -> DataFrame:
    """id and the progression with trailing-'s' sharps respelled ('Cs' to 'C#')."""
    return songs.select("id", respell_sharps(column).alias("chords_sharp"))


def section_label_counts(songs: DataFrame) -> DataFrame:
    """Per section label: songs containing it and chords kept under it."""
    return (songs.select("id", F.explode(sections("chords")).alias("s"))
            .groupBy(F.col("s.section").alias("section"))
            .agg(F.count(F.lit(1)).alias("songs"), F.sum(F.size("s.chords")).cast("long").alias("chords")))


def truncation_stats(romanized: DataFrame, max_length: int = 50) -> DataFrame:
    """Per main genre: songs, songs whose numeral tokens exceed max_length - 2, longest count."""
    n = F.size(section_tokens("roman_chords"))
    return (romanized.select("main_genre", n.alias("n")).groupBy("main_genre").agg(
        F.count(F.lit(1)).alias("songs"),
        F.count_if(F.col("n") > max_length - 2).alias("truncated"),
        F.coalesce(F.max("n"), F.lit(0)).cast("long").alias("max_tokens")))


def explore_report(named: DataFrame) -> DataFrame:
    """The whole exploration as rows of (section, item, rank, value).

    Two passes over the songs: one grouping-sets aggregation counts rows and
    songs per artist, per genre and per decade together (one scan of the
    catalog-joined table, one shuffle, map-side partial counts), and one token
    pass counts chords, whose aggregate feeds both the totals and the top
    list.  The sections that read the same aggregate share its exchange.
    """
    def row(section, item, rank, value):
        return F.struct(F.lit(section).alias("section"), item.cast("string").alias("item"),
                        rank.cast("int").alias("rank"), value.cast("long").alias("value"))

    none = F.lit(None).cast("int")
    # grouping_id bits (artist_name, main_genre, decade): 1 marks a column summed over.
    counts = (named.groupingSets([["artist_name"], ["main_genre"], ["decade"], []],
                                 "artist_name", "main_genre", "decade")
              .agg(F.count(F.lit(1)).alias("n"), F.grouping_id().alias("gid")))
    shape = counts.agg(F.coalesce(F.max(F.when(F.col("gid") == 7, F.col("n"))), F.lit(0)).alias("n")).select(
        F.inline(F.array(row("shape", F.lit("rows"), none, F.col("n")),
                         row("shape", F.lit("columns"), none, F.lit(len(named.columns))))))
    freq = chord_frequency(named)
    chords = freq.agg(F.coalesce(F.sum("occurrences"), F.lit(0)).alias("t"),
                      F.count(F.lit(1)).alias("u")).select(F.inline(F.array(
                          row("chords", F.lit("total_chord_instances"), none, F.col("t")),
                          row("chords", F.lit("unique_chords"), none, F.col("u")))))
    tc = ranked_top(freq, "chord", "occurrences", 15).select(
        F.lit("top_chord").alias("section"), F.col("chord").alias("item"), "rank",
        F.col("occurrences").alias("value"))

    def top(column, gid, section, k):
        values = counts.where((F.col("gid") == gid) & F.col(column).isNotNull()).select(column, "n")
        return ranked_top(values, column, "n", k).select(
            F.lit(section).alias("section"), F.col(column).cast("string").alias("item"), "rank",
            F.col("n").alias("value"))

    ta = top("artist_name", 3, "top_artist", 10)
    tg = top("main_genre", 5, "top_genre", 10)
    dd = counts.where((F.col("gid") == 6) & F.col("decade").isNotNull()).select(
        F.lit("decade").alias("section"),
        F.concat(F.col("decade").cast("long").cast("string"), F.lit("s")).alias("item"),
        none.alias("rank"), F.col("n").alias("value"))
    out = shape
    for part in (chords, tc, ta, tg, dd):
        out = out.unionByName(part)
    return out


def report_object(report: DataFrame) -> DataFrame:
    """The (section, item, rank, value) rows as one object of nested maps, for a JSON report.

    At most a few dozen rows reach the final aggregate.
    """
    entries = F.array_sort(F.collect_list(F.struct(F.coalesce("rank", F.lit(0)).alias("r"), "item", "value")))
    per_section = report.groupBy("section").agg(
        F.map_from_entries(F.transform(entries, lambda e: F.struct(e["item"], e["value"]))).alias("m"))
    return per_section.agg(F.map_from_entries(F.collect_list(F.struct("section", "m"))).alias("report"))
