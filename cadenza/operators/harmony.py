"""Harmony jobs: split progressions, parse chords, estimate keys, rewrite as Roman numerals.

All of it is per-song column work (higher-order functions over the token
array), so a harmony job is a single narrow stage: scan, project, write.
No shuffle, and Python workers only for the runs of chords.  Intermediate arrays (tokens, histogram,
key) are projected as their own columns, so each is computed once per row
rather than re-evaluated inside every lambda that reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ..functions import music as mu
from ..functions.matchkeys import clean_text
from ..functions.numerals import numeral_runs
from ..functions.text import substr_from
from ..functions.tokens import is_statistics_marker, pieces, respell_section_chords, sections
from .common import ranked_top, ranked_top_per_group, require_columns, safe_percent


def progression_tokens(songs: DataFrame, column: str = "chords") -> DataFrame:
    """id, the progression's own separator and its stripped, non-empty tokens."""
    return songs.select("id", mu.separator(column).alias("separator"),
                        mu.key_tokens(column).alias("tokens"))


def parsed_chords(songs: DataFrame, column: str = "chords") -> DataFrame:
    """One row per key token: root, pitch class, quality, slash bass and minor flag."""
    toks = songs.select("id", F.posexplode(mu.key_tokens(column)).alias("pos", "token"))
    toks = toks.withColumn("__root", mu.root_of(F.col("token")))
    toks = toks.withColumn("__quality", mu.quality_of(F.col("token"), F.col("__root")))
    has_root = F.col("__root") != F.lit("")
    quality = F.col("__quality")
    slash = F.instr(quality, "/")
    return toks.select(
        "id", F.col("pos").cast("int").alias("pos"), "token",
        F.when(has_root, F.col("__root")).alias("root"),
        mu.pitch_class_of(F.col("__root")).cast("int").alias("pitch_class"),
        F.when(has_root, quality).alias("quality"),
        F.when(has_root & (slash > 0), substr_from(quality, slash + 1)).alias("bass"),
        mu.is_minor_chord(F.col("token")).alias("is_minor"))


def with_histogram(songs: DataFrame, column: str = "chords", corrected: bool = False) -> DataFrame:
    """Adds ``__hist`` (counts[12], rooted, minor) from the progression's key tokens."""
    return (songs.withColumn("__tokens", mu.key_tokens(column))
            .withColumn("__hist", mu.root_histogram(F.col("__tokens"), corrected))
            .drop("__tokens"))


def pitch_class_histogram(songs: DataFrame, column: str = "chords") -> DataFrame:
    """Per song: root counts per pitch class (C first), rooted and minor chord counts."""
    h = with_histogram(songs.select("id", column), column)
    return h.select("id", F.col("__hist.counts").alias("counts"), F.col("__hist.rooted").alias("rooted"),
                    F.col("__hist.minor").alias("minor"))


def key_scores(songs: DataFrame, column: str = "chords") -> DataFrame:
    """Long form: each song's score for all 24 keys (12 tonics x major/minor)."""
    h = pitch_class_histogram(songs, column)
    entries = [F.struct(F.lit(t).cast("int").alias("tonic"), F.lit(m).alias("is_minor"),
                        mu.key_score(F.col("counts"), t, m).alias("score"))
               for m in (False, True) for t in range(12)]
    return h.select("id", F.inline(F.array(*entries)))


def with_estimated_key(songs: DataFrame, column: str = "chords", name: str = "estimated_key",
                       minor_name: str | None = None, corrected: bool = False) -> DataFrame:
    """Appends (or replaces in place) the estimated key name, and optionally its minor flag."""
    h = with_histogram(songs, column, corrected)
    h = h.withColumn("__key", mu.best_key(F.col("__hist")))
    h = h.withColumn(name, mu.key_name(F.col("__key.tonic"), F.col("__key.is_minor")))
    if minor_name:
        h = h.withColumn(minor_name, F.col("__key.is_minor"))
    return h.drop("__hist", "__key")


def estimate_keys(songs: DataFrame, column: str = "chords") -> DataFrame:
    """id, estimated_key and is_minor of every song."""
    return with_estimated_key(songs.select("id", column), column, "estimated_key", "is_minor").select(
        "id", "estimated_key", "is_minor")


def romanize_songs(songs: DataFrame, chord_column: str = "chords", key_column: str | None = None,
                   estimate_keys: bool = False, corrected: bool = False) -> DataFrame:
    """Appends ``roman_chords`` (and ``estimated_key`` when estimating), replacing them in place.

    With ``estimate_keys`` (or when ``key_column`` is absent from the table)
    every song's key is estimated and kept as ``estimated_key``.  Otherwise
    the given key is used and only null keys are estimated, silently.  A
    missing chord column or a non-text key column fails before any row is read.

    ``corrected`` repairs three misreadings before and during the estimate:
    'Cs' is read as a sharp, 'Cmaj7' as major, and Gb as the same note as F#.
    The chord column itself stays as it was.
    """
    require_columns(songs, [chord_column], "songs")
    if corrected:
        respelled = songs.withColumn("__respelled", mu.respell_note_sharps(chord_column))
        return _romanize(respelled, "__respelled", key_column, estimate_keys, True).drop("__respelled")
    return _romanize(songs, chord_column, key_column, estimate_keys, False)


def _romanize(songs: DataFrame, chord_column: str, key_column: str | None, estimate_keys: bool,
              corrected: bool) -> DataFrame:
    use_given = key_column is not None and key_column in songs.columns and not estimate_keys
    if use_given:
        if not isinstance(songs.schema[key_column].dataType, StringType):
            raise TypeError(f"key column {key_column!r} must be text, "
                            f"is {songs.schema[key_column].dataType.simpleString()}")
        out = with_estimated_key(songs, chord_column, "__est", corrected=corrected)
        out = out.withColumn("__use_key", F.coalesce(F.col(key_column), F.col("__est")))
        out = out.withColumn("roman_chords", mu.roman_progression(chord_column, F.col("__use_key")))
        return out.drop("__est", "__use_key")
    out = with_estimated_key(songs, chord_column, "estimated_key", corrected=corrected)
    return out.withColumn("roman_chords", mu.roman_progression(chord_column, F.col("estimated_key")))


def normalize_chords(songs: DataFrame, chord_column: str = "chords") -> DataFrame:
    """All song columns plus estimated_key and roman_chords."""
    return romanize_songs(songs, chord_column, estimate_keys=True)


def corrected_harmony(songs: DataFrame) -> DataFrame:
    """id, estimated_key and roman_chords with sharps, major sevenths and Gb read as they are meant."""
    return romanize_songs(songs.select("id", "chords"), estimate_keys=True, corrected=True).select(
        "id", "estimated_key", "roman_chords")


def top_chord_runs(songs: DataFrame, length: int = 4, k: int = 10) -> DataFrame:
    """Per main genre: the ``k`` runs of ``length`` successive chords that most songs contain.

    Runs are compared as numerals in each song's corrected key; tokens without a
    root interrupt a run.  A song counts once for each run, so runs are made
    distinct inside the row and only (genre, run) counts are shuffled.
    """
    counts = (songs.select("main_genre", F.explode(numeral_runs("chords", length)).alias("numerals"))
              .groupBy("main_genre", "numerals").agg(F.count(F.lit(1)).alias("songs")))
    return ranked_top_per_group(counts, "main_genre", "numerals", "songs", k)


def minor_key_words(linked: DataFrame) -> DataFrame:
    """Per lyric word: songs that use it, and how many of them are in a minor key.

    ``linked`` has chords and lyrics.  Songs without lyrics or without a rooted
    chord have no known key or words and don't count.
    """
    keyed = with_histogram(linked.where(F.col("lyrics").isNotNull())
                           .select("lyrics", mu.respell_note_sharps("chords").alias("chords")), corrected=True)
    words = (keyed.where(F.col("__hist.rooted") > 0)
             .select(mu.best_key(F.col("__hist"))["is_minor"].alias("minor"), clean_text("lyrics").alias("text"))
             .select("minor", F.explode(F.array_distinct(F.split("text", " "))).alias("word")))
    return (words.where(F.col("word") != "").groupBy("word")
            .agg(F.count(F.lit(1)).alias("songs"), F.count_if("minor").alias("minor_songs"))
            .withColumn("minor_share", F.col("minor_songs") / F.col("songs")))


def romanize_with_song_key(songs: DataFrame) -> DataFrame:
    """id, song_key and roman_chords using the given key, estimating only null ones."""
    return romanize_songs(songs.select("id", "chords", "song_key"), "chords", "song_key").select(
        "id", "song_key", "roman_chords")


def chord_scale_degrees(songs: DataFrame) -> DataFrame:
    """Scale degree of each rooted key token relative to its song's estimated key."""
    keyed = with_estimated_key(songs.select("id", "chords"), "chords", "__k", "__minor")
    toks = keyed.select("id", "__k", "__minor", F.posexplode(mu.key_tokens("chords")).alias("pos", "token"))
    root = mu.root_of(F.col("token"))
    return (toks.where(root != F.lit(""))
            .select("id", F.col("pos").cast("int").alias("pos"), root.alias("root"),
                    mu.degree_of(root, mu.tonic_of(F.col("__k")), F.col("__minor")).alias("degree")))


def top_roman_chords(songs: DataFrame, k: int = 15) -> DataFrame:
    """The k most common Roman-numeral tokens after key estimation."""
    roman = normalize_chords(songs.select("id", "chords"))
    counts = (roman.select(F.explode(pieces("roman_chords")).alias("numeral"))
              .where(~is_statistics_marker(F.col("numeral")))
              .groupBy("numeral").agg(F.count(F.lit(1)).alias("occurrences")))
    return ranked_top(counts, "numeral", "occurrences", k)


def estimated_key_counts(songs: DataFrame) -> DataFrame:
    """Songs per (decade, estimated key) and their share of the decade.

    The share divides by a per-decade total computed over the already
    aggregated rows (at most decades x 24 of them).
    """

    keyed = with_estimated_key(songs.select("decade", "chords"), "chords", "estimated_key")
    counts = keyed.groupBy("decade", "estimated_key").agg(F.count(F.lit(1)).alias("songs"))
    w = Window.partitionBy("decade")
    return counts.withColumn("share", F.col("songs") / F.sum("songs").over(w))


def roman_sections_sharp(songs: DataFrame) -> DataFrame:
    """Section lists of the Roman-numeral progressions with trailing-'s' sharps respelled."""
    roman = normalize_chords(songs.select("id", "chords"))
    return roman.select("id", respell_section_chords(sections("roman_chords")).alias("sections"))


def key_agreement(songs: DataFrame) -> DataFrame:
    """Per main genre: how often the estimated key equals the transcriber's key.

    Only songs whose ``song_key`` parses (``given_key``) count.  ``same_key``
    means the same tonic pitch class and mode; ``relative_key`` means the
    estimate is the given key's relative major or minor, the usual near miss
    of a root-histogram estimate.  One narrow pass plus a map-side combined
    aggregation per genre.
    """
    require_columns(songs, ["chords", "song_key", "main_genre"], "songs")
    keyed = (with_histogram(songs.select("main_genre", "chords", "song_key"), "chords")
             .select("main_genre", mu.given_key("song_key").alias("g"), mu.best_key(F.col("__hist")).alias("e"))
             .where(F.col("g").isNotNull()))
    g_tonic, g_minor = F.col("g.tonic"), F.col("g.is_minor")
    e_tonic, e_minor = F.col("e.tonic"), F.col("e.is_minor")
    same = (e_tonic == g_tonic) & (e_minor == g_minor)
    relative = ((~g_minor & e_minor & (e_tonic == F.pmod(g_tonic + 9, F.lit(12))))
                | (g_minor & ~e_minor & (e_tonic == F.pmod(g_tonic + 3, F.lit(12)))))
    agg = keyed.groupBy("main_genre").agg(F.count(F.lit(1)).alias("keyed_songs"),
                                          F.count_if(same).alias("same_key"),
                                          F.count_if(relative).alias("relative_key"))
    return agg.select("main_genre", F.col("keyed_songs").cast("long"), F.col("same_key").cast("long"),
                      F.col("relative_key").cast("long"),
                      safe_percent(F.col("same_key"), F.col("keyed_songs")).alias("same_key_percent"))
