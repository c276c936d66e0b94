"""Enrichment jobs: give songs artist names and titles from saved lookups and the catalogs.

The lookup service is available as two catalog tables (artist and track
exports), so a lookup is a join against them.  Names saved by earlier runs
live in the lookup-state table; a run looks up only ids that carry no saved
name, appends what it resolved, and a rerun starts from there.  The state
passed in is never modified: new rows go to a state folder under the
session's checkpoint folder (or one the caller names).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import enrich as en
from ..operators import explore as ex
from ..operators.common import row_index
from ..session import work_dir
from ..sources.files import commit_write, read_table, sink_csv, sink_json_records, sink_json_report
from . import tables


def _catalog(spark, folder):
    return en.catalog_cache(read_table(spark, folder, "artist_catalog"),
                            read_table(spark, folder, "track_catalog"))


def pending_lookup_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct ids songs carry that have no saved name yet, with their song counts."""
    return en.pending_ids(tables.songs(spark, folder), read_table(spark, folder, "lookup_state"))


def lookup_batches(spark: SparkSession, folder: str) -> DataFrame:
    """The pending ids in batches of at most 50, artists before tracks."""
    return en.lookup_batches(pending_lookup_ids(spark, folder), 50)


def saved_name_cache(spark: SparkSession, folder: str) -> DataFrame:
    """Latest saved name of every looked-up id."""
    return en.saved_name_cache(read_table(spark, folder, "lookup_state"))


def _fetched(spark, folder):
    pending = en.pending_ids(tables.songs(spark, folder), read_table(spark, folder, "lookup_state"))
    return en.fetch_from_catalog(pending, _catalog(spark, folder))


def merge_name_cache(spark: SparkSession, folder: str) -> DataFrame:
    """Saved names upserted with names fetched now; fetched names win."""
    saved = en.saved_name_cache(read_table(spark, folder, "lookup_state"))
    return en.merge_name_cache(saved, _fetched(spark, folder))


def apply_catalog_names(spark: SparkSession, folder: str) -> DataFrame:
    """Each song's artist name and title looked up in the catalogs, overwriting earlier names."""
    named = tables.named_songs(spark, folder)
    return named.select("id", "spotify_artist_id", "artist_name", "spotify_song_id", "song_title")


def enrich_songs_resume(spark: SparkSession, folder: str) -> DataFrame:
    """All songs with names: saved names first, catalog lookups for the rest."""
    songs = tables.songs(spark, folder)
    state = read_table(spark, folder, "lookup_state")
    names = en.resolved_names(songs, state, _catalog(spark, folder))
    return en.apply_names(songs, names)


def enrich_until_complete(spark: SparkSession, folder: str) -> DataFrame:
    """Enrichment repeated in waves until a wave resolves nothing; returns the enriched songs."""
    songs = tables.songs(spark, folder)
    result = en.enrich_in_waves(songs, read_table(spark, folder, "lookup_state"),
                                lambda pending: en.fetch_from_catalog(pending, _catalog(spark, folder)),
                                work_dir(spark, "lookup-state"))
    return result.songs


def enrichment_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Completeness report of the enriched songs."""
    return en.enrichment_summary(enrich_songs_resume(spark, folder), rate_limited=False)


def clean_named_songs(spark: SparkSession, folder: str) -> DataFrame:
    """Songs having both names, with each row's position (by id) before filtering."""
    named = tables.named_songs(spark, folder)
    indexed = row_index(named, ["id"], "row_index")
    kept = indexed.where(F.col("artist_name").isNotNull() & F.col("song_title").isNotNull())
    return kept.select("row_index", *tables.SONG_COLUMNS, "artist_name", "song_title")


def run_enrichment(spark: SparkSession, folder: str, out: str | None = None,
                   state_dir: str | None = None) -> dict:
    """Whole enrichment job with its outputs.

    Writes the enriched songs (Parquet), a JSON summary and the first 20
    enriched rows as JSON records under ``out``; new lookup-state rows go to
    ``state_dir``.  Returns the paths and the per-wave report.
    """
    out = (out or work_dir(spark, "enrichment")).rstrip("/")
    songs = tables.songs(spark, folder)
    result = en.enrich_in_waves(songs, read_table(spark, folder, "lookup_state"),
                                lambda pending: en.fetch_from_catalog(pending, _catalog(spark, folder)),
                                state_dir or f"{out}/state")
    enriched_path = commit_write(spark, f"{out}/songs_enriched",
                                 lambda p: result.songs.write.mode("errorifexists").parquet(p))
    enriched = spark.read.parquet(enriched_path)
    summary = en.enrichment_summary(enriched, result.rate_limited)
    return {
        "songs": enriched_path,
        "summary": sink_json_report(summary, f"{out}/summary"),
        "head": sink_json_records(ex.head_rows(enriched, 20, "id"), f"{out}/head"),
        "waves": result.waves,
    }


def run_service_lookup(spark: SparkSession, folder: str, ask, log_path: str, out: str | None = None) -> dict:
    """One enrichment run against a remote name service, resuming from the names in ``log_path``.

    ``ask`` is described at ``lookup_run``.  Writes the songs with every name known so far and a
    JSON summary; ``retry_after`` is the wait the service asked for, or None when the run was complete.
    """
    out = (out or work_dir(spark, "service-lookup")).rstrip("/")
    songs, state = tables.songs(spark, folder), read_table(spark, folder, "lookup_state")
    retry_after = en.lookup_run(songs, state, ask, log_path)
    names = en.saved_name_cache(en.saved_with_log(state, log_path)).select("entity", "source_id", "name")
    path = commit_write(spark, f"{out}/songs_enriched", lambda p: en.apply_names(songs, names).write.parquet(p))
    summary = en.enrichment_summary(spark.read.parquet(path), retry_after is not None)
    return {"songs": path, "summary": sink_json_report(summary, f"{out}/summary"), "retry_after": retry_after}


def run_cleaning(spark: SparkSession, folder: str, out: str | None = None) -> dict:
    """Cleaning job: null profile before filtering, then the named songs as headed CSV."""
    out = (out or work_dir(spark, "cleaning")).rstrip("/")
    named = tables.named_songs(spark, folder)
    profile_path = sink_json_records(ex.column_null_profile(named), f"{out}/null_profile")
    return {"null_profile": profile_path,
            "csv": sink_csv(clean_named_songs(spark, folder), f"{out}/clean_csv")}
