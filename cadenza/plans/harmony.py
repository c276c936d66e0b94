"""Harmony jobs over the song table: keys, Roman numerals, sections and their statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import explore as ex
from ..operators import harmony as hm
from ..session import work_dir
from ..sources.files import scan_csv, sink_csv
from . import tables


def progression_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Each progression's separator and key tokens."""
    return hm.progression_tokens(tables.songs(spark, folder))


def parsed_chords(spark: SparkSession, folder: str) -> DataFrame:
    """One row per key token with root, pitch class, quality, bass and minor flag."""
    return hm.parsed_chords(tables.songs(spark, folder))


def pitch_class_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Root counts per pitch class, rooted and minor chord counts per song."""
    return hm.pitch_class_histogram(tables.songs(spark, folder))


def key_scores(spark: SparkSession, folder: str) -> DataFrame:
    """All 24 key scores per song."""
    return hm.key_scores(tables.songs(spark, folder))


def estimate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated key and minor flag of every song."""
    return hm.estimate_keys(tables.songs(spark, folder))


def normalize_chords(spark: SparkSession, folder: str) -> DataFrame:
    """Every song with its estimated key and Roman-numeral progression."""
    return hm.normalize_chords(tables.songs(spark, folder))


def corrected_harmony(spark: SparkSession, folder: str) -> DataFrame:
    """Keys and numerals with 'Cs' read as a sharp, 'Cmaj7' as major and Gb as F#."""
    return hm.corrected_harmony(tables.songs(spark, folder))


def top_chord_runs(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 most widespread runs of four chords in each main genre, as numerals."""
    return hm.top_chord_runs(tables.songs(spark, folder))


def romanize_with_song_key(spark: SparkSession, folder: str) -> DataFrame:
    """Roman numerals in each song's given key, estimating only missing keys."""
    return hm.romanize_with_song_key(tables.songs(spark, folder))


def chord_scale_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """Scale degree of every rooted chord in its song's estimated key."""
    return hm.chord_scale_degrees(tables.songs(spark, folder))


def top_roman_chords(spark: SparkSession, folder: str) -> DataFrame:
    """The 15 most common Roman-numeral chords."""
    return hm.top_roman_chords(tables.songs(spark, folder), 15)


def estimated_key_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Songs per estimated key within each decade, with shares."""
    return hm.estimated_key_counts(tables.songs(spark, folder))


def roman_sections_sharp(spark: SparkSession, folder: str) -> DataFrame:
    """Section lists of Roman-numeral progressions, sharps respelled."""
    return hm.roman_sections_sharp(tables.songs(spark, folder))


def truncation_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per main genre: songs whose numeral progressions exceed the 50-id encoder."""
    roman = hm.normalize_chords(tables.songs(spark, folder).select("id", "chords", "main_genre"))
    return ex.truncation_stats(roman, max_length=50)


def run_normalize_chords(spark: SparkSession, songs_path: str, out: str | None = None,
                         chord_column: str = "chords", key_column: str | None = None,
                         estimate_keys: bool = True, corrected: bool = False) -> str:
    """Harmony job: read a song table (Parquet, or headed CSV by its name), append keys and numerals, write headed CSV.

    The chord column is checked against the schema before any row is read;
    the CSV replaces an earlier output only after it is complete.
    """
    songs = scan_csv(spark, songs_path) if songs_path.rstrip("/").endswith("csv") else spark.read.parquet(songs_path)
    result = hm.romanize_songs(songs, chord_column, key_column, estimate_keys, corrected)
    return sink_csv(result, out or f"{work_dir(spark, 'normalized')}/csv")


def key_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Per main genre: songs with a readable transcriber key, and how often the estimate agrees."""
    return hm.key_agreement(tables.songs(spark, folder))
