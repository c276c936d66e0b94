"""Lyrics linkage jobs over a folder: keys, deduplication, index, exact and fuzzy matches."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import harmony as hm
from ..operators import linkage as lk
from ..operators.sections import pair_sections
from ..operators.versions import group_versions
from ..session import checkpoint_root, work_dir
from ..sources.files import commit_write, resolve_roles, sink_csv
from ..sources.records import read_numbered_csv
from . import tables

log = logging.getLogger(__name__)


def _link(spark, folder, languages=None) -> lk.Linkage:
    return lk.link_lyrics(tables.named_songs(spark, folder), tables.lyrics(spark, folder), 85, 85, languages)


def lyrics_match_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Match keys of every lyrics row's artist and title."""
    return lk.lyrics_match_keys(tables.lyrics(spark, folder))


def lyrics_clean_text(spark: SparkSession, folder: str) -> DataFrame:
    """Lyric text normalized like match keys, whitespace collapsed."""
    return lk.lyrics_clean_text(tables.lyrics(spark, folder))


def language_filter_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Lyrics rows kept and removed by an English-only filter."""
    return lk.language_filter_stats(tables.lyrics(spark, folder), ["en"], "language_cld3")


def lyrics_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """One lyrics row per cleaned (artist, title), the last scraped winning."""
    return lk.lyrics_dedup(lk.prepare_lyrics(tables.lyrics(spark, folder)))


def artist_title_index(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct cleaned titles per lyrics artist, in first-seen order."""
    return lk.artist_title_index(lk.lyrics_dedup(lk.prepare_lyrics(tables.lyrics(spark, folder))))


def lyrics_index_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct cleaned key pairs and artists of the lyrics."""
    return lk.lyrics_index_stats(lk.prepare_lyrics(tables.lyrics(spark, folder)))


def exact_lyrics_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Every song's keys, whether its pair exists among the lyrics, and those lyrics."""
    dedup = lk.lyrics_dedup(lk.prepare_lyrics(tables.lyrics(spark, folder)))
    songs = lk.song_keys(tables.named_songs(spark, folder).select("id", "artist_name", "song_title"))
    return lk.exact_matches(songs, dedup).select("id", "artist_key", "title_key", "matched", F.col("__lyrics").alias("lyrics"))


def best_artist_match(spark: SparkSession, folder: str) -> DataFrame:
    """Best lyrics artist (score >= 85) for each song artist key without an exact match."""
    return _link(spark, folder).artists


def best_title_within_artist(spark: SparkSession, folder: str) -> DataFrame:
    """Best title (score >= 85) among the best artist's titles for each unmatched song key pair."""
    return _link(spark, folder).titles


def link_lyrics(spark: SparkSession, folder: str) -> DataFrame:
    """Every song with its lyrics, match type and fuzzy scores."""
    return _link(spark, folder).linked.select("id", "lyrics", "match_type", "artist_score", "title_score")


def relink_after_scrape(spark: SparkSession, folder: str) -> DataFrame:
    """Songs whose lyrics or kind of match changed through the rows scraped since the start of 2025."""
    checkpoint_root(spark)
    named, lyrics = tables.named_songs(spark, folder), tables.lyrics(spark, folder)
    before = F.col("scraped_at") < F.lit("2025-01-01T00:00:00Z").cast("timestamp")
    songs = lk.affected_songs(named.select("id", "artist_name", "song_title"), lyrics.where(~before)).checkpoint()
    return lk.changed_links(lk.link_lyrics(songs, lyrics.where(before)).linked, lk.link_lyrics(songs, lyrics).linked)


def run_relink(spark: SparkSession, saved_links: str, songs: DataFrame, lyrics: DataFrame,
               added: DataFrame | None = None) -> DataFrame:
    """Link again and bring the saved links (Parquet: id, lyrics, match_type) up to date; returns the changes.

    With ``added``, the lyrics rows that are new since the links were saved, only songs that they can
    affect are linked again.  The changes are written beside the saved links first; unchanged rows are
    copied as they are.
    """
    checkpoint_root(spark)
    saved = spark.read.parquet(saved_links).select("id", "lyrics", "match_type")
    songs = songs if added is None else lk.affected_songs(songs, added).checkpoint()
    changes = lk.changed_links(saved, lk.link_lyrics(songs, lyrics).linked).checkpoint(eager=True)
    updated = lk.apply_changes(saved, changes)
    commit_write(spark, saved_links, lambda path: updated.write.parquet(path))
    return changes


def minor_key_words(spark: SparkSession, folder: str) -> DataFrame:
    """For every lyric word: how many linked songs use it, and the share of them in a minor key."""
    return hm.minor_key_words(_link(spark, folder).linked)


def pair_section_lyrics(spark: SparkSession, folder: str) -> DataFrame:
    """The words of each section beside its chords, for every song with lyrics."""
    return pair_sections(_link(spark, folder).linked)


def group_song_versions(spark: SparkSession, folder: str) -> DataFrame:
    """The work that each song is a transcription of, and how many there are of it."""
    checkpoint_root(spark)
    return group_versions(tables.named_songs(spark, folder))


def match_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Exact, fuzzy, unmatched, matched and total songs with percentages."""
    return lk.match_stats(_link(spark, folder).linked)


def link_rate_by_language(spark: SparkSession, folder: str) -> DataFrame:
    """For each lyrics language: exact and fuzzy links when only that language is kept."""
    return lk.link_rate_by_language(tables.named_songs(spark, folder), tables.lyrics(spark, folder), 85, 85)


def late_scrapes(spark: SparkSession, folder: str) -> DataFrame:
    """Per scrape day: lyrics rows scraped earlier than a row before them in file order."""
    return lk.late_scrapes(tables.lyrics(spark, folder))


def lyrics_language_disagreement(spark: SparkSession, folder: str) -> DataFrame:
    """Lyrics rows per pair of differing language codes from the two detectors."""
    return lk.language_disagreement(tables.lyrics(spark, folder))


def fuzzy_threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Exact, fuzzy and unmatched songs at artist and title thresholds 70, 75, ..., 95."""
    return lk.threshold_sweep(tables.named_songs(spark, folder), tables.lyrics(spark, folder))


def run_linkage(spark: SparkSession, songs: DataFrame, lyrics: DataFrame, out: str | None = None,
                artist_threshold: float = 85, title_threshold: float = 85, languages=None) -> DataFrame:
    """Whole linkage job: link, log the counts, write all song columns plus lyrics as CSV; returns the links.

    ``lyrics`` needs row_no, which says which of several rows with equal keys is the latest.
    """
    out = (out or work_dir(spark, "linked")).rstrip("/")
    if languages:
        stats = lk.language_filter_stats(lk.bind_roles(lyrics, keep=["row_no"]), languages, "language")
        log.info("language filter: %s", stats.first().asDict())
    linked = lk.link_lyrics(songs, lyrics, artist_threshold, title_threshold, languages).linked.checkpoint(eager=True)
    for r in lk.match_stats(linked).collect():
        log.info("%s: %d songs (%.2f%%)", r["category"], r["songs"], r["percent"])
    sink_csv(linked.drop("lyrics_row_no", "match_type", "artist_score", "title_score"), f"{out}/csv")
    return linked


def link_lyrics_csv(spark: SparkSession, songs: DataFrame, path: str, out: str | None = None, **options) -> DataFrame:
    """``run_linkage`` with an ordinary lyrics CSV file: columns by role, records numbered by their order in it.

    Fails before any song is read if artist, title or lyrics has no column.
    """
    lyrics = read_numbered_csv(spark, path, "row_no")
    resolve_roles(lyrics.columns)
    return run_linkage(spark, songs, lyrics, out, **options)
