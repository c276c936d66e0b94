"""Exploration jobs: shape, null profile, chord, artist, genre and decade statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import explore as ex
from ..session import work_dir
from ..sources.files import sink_json_records, sink_json_report
from . import tables


def table_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, column count and column names of the song table."""
    return ex.table_shape(tables.songs(spark, folder))


def column_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Type, non-null and null count of every song column, in one scan."""
    return ex.column_null_profile(tables.songs(spark, folder))


def metadata_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Songs with artist names and titles, and exact distinct counts of both."""
    return ex.metadata_coverage(tables.named_songs(spark, folder))


def approx_metadata_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per main genre: HyperLogLog estimates of distinct artists, titles and progressions."""
    return ex.approx_metadata_coverage(tables.named_songs(spark, folder))


def chord_token_rows(spark: SparkSession, folder: str) -> DataFrame:
    """One row per chord occurrence with its whitespace position; markers dropped."""
    return ex.chord_token_rows(tables.songs(spark, folder))


def chord_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of every distinct chord token."""
    return ex.chord_frequency(tables.songs(spark, folder))


def chord_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Total and distinct chord tokens and a map of the 20 most common ones."""
    return ex.chord_statistics(tables.songs(spark, folder), k=20)


def top_chords(spark: SparkSession, folder: str) -> DataFrame:
    """The 15 most common chord tokens, ranked."""
    return ex.top_chords(tables.songs(spark, folder), k=15)


def top_artists(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 artist names with the most songs, ranked."""
    return ex.top_values(tables.named_songs(spark, folder), "artist_name", 10)


def top_main_genres(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 most common main genres, ranked."""
    return ex.top_values(tables.songs(spark, folder), "main_genre", 10)


def top_artist_songs(spark: SparkSession, folder: str) -> DataFrame:
    """All songs of the 10 most frequent artist names, sorted by artist and title."""
    return ex.top_artist_songs(tables.named_songs(spark, folder), k=10)


def decade_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Songs per decade, ascending, labelled like '1990s'."""
    return ex.decade_distribution(tables.songs(spark, folder))


def first_songs(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 songs with the smallest ids."""
    return ex.head_rows(tables.songs(spark, folder), 5, "id")


def sample_songs(spark: SparkSession, folder: str) -> DataFrame:
    """A seeded sample of 5 songs (seed 42), reproducible in any engine with MD5."""
    return ex.sample_rows(tables.songs(spark, folder), 5, 42)


def song_previews(spark: SparkSession, folder: str) -> DataFrame:
    """Artist, title and first-section chords of every song."""
    return ex.song_previews(tables.named_songs(spark, folder))


def top_chords_per_genre(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 most common chord tokens within each main genre."""
    return ex.top_chords_per_genre(tables.songs(spark, folder), k=5)


def chords_by_section(spark: SparkSession, folder: str) -> DataFrame:
    """Each progression's chords grouped under their section labels."""
    return ex.chords_by_section(tables.songs(spark, folder))


def section_label_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Songs and chords per section label."""
    return ex.section_label_counts(tables.songs(spark, folder))


def respell_sharps(spark: SparkSession, folder: str) -> DataFrame:
    """Progressions with 'Cs'-style sharps written as 'C#'."""
    return ex.respell_progressions(tables.songs(spark, folder))


def explore_songs_report(spark: SparkSession, folder: str) -> DataFrame:
    """The whole exploration as (section, item, rank, value) rows."""
    return ex.explore_report(tables.named_songs(spark, folder))


def run_exploration(spark: SparkSession, folder: str, out: str | None = None) -> dict[str, str]:
    """Exploration job with its exports: report object, top-artist songs, sample.

    Writes under ``out`` (default: a fresh folder in the checkpoint folder)
    and returns the paths written.
    """
    out = (out or work_dir(spark, "exploration")).rstrip("/")
    named = tables.named_songs(spark, folder)
    report = ex.explore_report(named)
    paths = {
        "report": sink_json_report(ex.report_object(report), f"{out}/report"),
        "chord_statistics": sink_json_report(ex.chord_statistics(named, 20), f"{out}/chord_statistics"),
        "top_artist_songs": sink_json_records(ex.top_artist_songs(named, 10), f"{out}/top_artist_songs"),
        "sample": sink_json_records(ex.sample_rows(tables.songs(spark, folder), 5, 42), f"{out}/sample"),
    }
    return paths
