"""Ingest and export jobs: CSV round trips, role-bound lyrics, enriched-or-raw song reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import work_dir
from ..sources import files
from . import tables


def songs_csv_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Export the song table as headed CSV, then ingest it back typed, markers nulled."""
    songs = tables.songs(spark, folder)
    path = files.sink_csv(songs, f"{work_dir(spark, 'songs-csv')}/songs")
    return files.scan_csv(spark, path, schema=songs.schema)


def lyrics_csv_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the lyrics as headed CSV and read them back; multi-line quoted text survives."""
    lyrics = tables.lyrics(spark, folder)
    path = files.sink_csv(lyrics, f"{work_dir(spark, 'lyrics-csv')}/lyrics")
    return files.scan_csv(spark, path, schema=lyrics.schema)


def lyrics_roles_ingest(spark: SparkSession, folder: str, language_column: str | None = None) -> DataFrame:
    """Lyrics with artist, title, lyrics and language bound by column-name synonyms."""
    return files.bind_roles(tables.lyrics(spark, folder), keep=["row_no"], language_column=language_column)


def read_enriched_or_raw(spark: SparkSession, folder: str) -> DataFrame:
    """The enriched song table when the folder has one, otherwise the raw songs."""
    base = folder.rstrip("/")
    return files.scan_first_available(spark, [
        f"{base}/songs_enriched", f"{base}/songs_enriched.parquet", f"{base}/songs.parquet"])
