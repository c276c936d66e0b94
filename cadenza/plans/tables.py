"""Loading the song, catalog, lookup-state, lyrics and prompt tables of a folder.

Every job reads its inputs through these helpers, so column pruning and
filters reach the Parquet scan (Catalyst pushes them through the plain
``read.parquet``).  ``named_songs`` is the song table with the display names
a catalog lookup gives; most exploration and linkage jobs start from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.common import spread
from ..operators.enrich import with_catalog_names
from ..session import ensure_package_shipped
from ..sources.files import read_table

SONG_COLUMNS = ["id", "chords", "release_date", "decade", "genres", "main_genre",
                "song_key", "spotify_artist_id", "spotify_song_id"]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``<folder>/<name>.parquet``, with this package shipped to the Python workers."""
    ensure_package_shipped(spark)
    return read_table(spark, folder, name)


def songs(spark: SparkSession, folder: str) -> DataFrame:
    """The song table, spread over the cluster when it scans into too few partitions."""
    return spread(table(spark, folder, "songs"))


def lyrics(spark: SparkSession, folder: str) -> DataFrame:
    """The lyrics table, spread like ``songs``."""
    return spread(table(spark, folder, "lyrics"))


def named_songs(spark: SparkSession, folder: str) -> DataFrame:
    """Songs plus ``artist_name`` and ``song_title`` from the artist and track catalogs."""
    return with_catalog_names(songs(spark, folder), read_table(spark, folder, "artist_catalog"),
                              read_table(spark, folder, "track_catalog"))
