"""Metadata enrichment: resolve artist and track ids to names, resumably.

Names come from a lookup service.  When the service is available as a table
(a catalog export) a lookup is a join; when it is a remote API the caller
passes a ``fetch`` function, which runs batched on executors inside
``mapInPandas``.  Either way the state of earlier runs is a table of saved
names (entity, source_id, name, fetched_at, run_id); each run looks up only
the distinct ids that have no saved name yet and appends what it resolved.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from itertools import count

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import seeded_hash
from ..sources.files import path_exists
from .common import non_matching_key, require_columns, row_index, safe_percent

# (entity, id column of songs, name column it fills)
ENTITIES = [
    ("artist", "spotify_artist_id", "artist_name"),
    ("track", "spotify_song_id", "song_title"),
]

STATE_SCHEMA = T.StructType([
    T.StructField("entity", T.StringType()),
    T.StructField("source_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("run_id", T.IntegerType()),
])

FETCH_SCHEMA = T.StructType([
    T.StructField("entity", T.StringType()),
    T.StructField("source_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("retry_after", T.IntegerType()),
])


# ---------------------------------------------------------------------------
# Catalog lookups as joins
# ---------------------------------------------------------------------------

def catalog_cache(artist_catalog: DataFrame, track_catalog: DataFrame) -> DataFrame:
    """The catalogs as one (entity, source_id, name) table of non-null names."""
    a = artist_catalog.select(F.lit("artist").alias("entity"), F.col("artist_id").alias("source_id"), "name")
    t = track_catalog.select(F.lit("track").alias("entity"), F.col("track_id").alias("source_id"), "name")
    return a.unionByName(t).where(F.col("name").isNotNull())


def apply_names(songs: DataFrame, cache: DataFrame, row_id: str = "id") -> DataFrame:
    """Left lookup that overwrites ``artist_name`` and ``song_title`` from an id-to-name table.

    ``cache`` has (entity, source_id, name) with at most one row per
    (entity, source_id).  A null, absent or nameless id gives a null name,
    even if the song had one.  Null ids are spread over the shuffle instead
    of hashing to a single partition; AQE broadcasts the name side when its
    measured size allows and splits skewed id partitions otherwise.
    """
    require_columns(songs, [row_id] + [c for _, c, _ in ENTITIES], "songs")
    out = songs.drop(*[n for _, _, n in ENTITIES if n in songs.columns])
    for entity, id_col, name_col in ENTITIES:
        side = (cache.where(F.col("entity") == entity)
                .select(F.col("source_id").alias(f"__k_{entity}"), F.col("name").alias(name_col)))
        out = (out.withColumn(f"__k_{entity}", non_matching_key(F.col(id_col), F.col(row_id), entity))
               .join(side, f"__k_{entity}", "left")
               .drop(f"__k_{entity}"))
    return out


def with_catalog_names(songs: DataFrame, artist_catalog: DataFrame, track_catalog: DataFrame) -> DataFrame:
    """Songs with ``artist_name`` and ``song_title`` looked up in the catalogs."""
    out = songs.drop(*[n for _, _, n in ENTITIES if n in songs.columns])
    a = artist_catalog.where(F.col("name").isNotNull()).select(
        F.col("artist_id").alias("__ka"), F.col("name").alias("artist_name"))
    t = track_catalog.where(F.col("name").isNotNull()).select(
        F.col("track_id").alias("__kt"), F.col("name").alias("song_title"))
    out = (out.withColumn("__ka", non_matching_key(F.col("spotify_artist_id"), F.col("id"), "a"))
           .join(a, "__ka", "left").drop("__ka"))
    out = (out.withColumn("__kt", non_matching_key(F.col("spotify_song_id"), F.col("id"), "t"))
           .join(t, "__kt", "left").drop("__kt"))
    return out


def fill_missing_names(songs: DataFrame, catalog: DataFrame, row_id: str = "id") -> DataFrame:
    """Songs with both name columns, keeping given names and filling only the gaps.

    An absent name column is added.  A missing name becomes the name that the song
    with the largest ``row_id`` gives the same artist or track id, else the one in
    ``catalog`` (entity, source_id, name).  Ids with a given name are not looked up.
    """
    require_columns(songs, [row_id] + [c for _, c, _ in ENTITIES], "songs")
    out = songs
    for entity, id_col, name_col in ENTITIES:
        if name_col not in out.columns:
            out = out.withColumn(name_col, F.lit(None).cast("string"))
        source = F.when(F.col(id_col) != "", F.col(id_col))
        rows = out.select(source.alias("__id"), F.col(name_col).alias("__name"), F.col(row_id).alias("__row")).where(
            F.col("__id").isNotNull())
        given = rows.where(F.col("__name").isNotNull()).groupBy("__id").agg(F.max_by("__name", "__row").alias("__name"))
        wanted = (rows.where(F.col("__name").isNull()).select("__id").distinct()
                  .join(given.select("__id"), "__id", "left_anti"))
        looked_up = (catalog.where(F.col("entity") == entity)
                     .select(F.col("source_id").alias("__id"), F.col("name").alias("__name")).join(wanted, "__id"))
        out = (out.withColumn("__id", non_matching_key(source, F.col(row_id), entity))
               .join(given.unionByName(looked_up.select("__id", "__name")), "__id", "left")
               .withColumn(name_col, F.coalesce(name_col, "__name")).drop("__id", "__name"))
    return out


# ---------------------------------------------------------------------------
# Saved state
# ---------------------------------------------------------------------------

def saved_name_cache(state: DataFrame) -> DataFrame:
    """Latest saved name per (entity, source_id): the row with the largest fetched_at.

    Rows tied on (entity, source_id, fetched_at) are copies, so any of them
    may win.  ``max_by`` is a plain hash aggregate with map-side combine.
    """
    latest = F.max_by(F.struct("name", "fetched_at", "run_id"), "fetched_at")
    return (state.groupBy("entity", "source_id").agg(latest.alias("s"))
            .select("entity", "source_id", "s.name", "s.fetched_at", "s.run_id"))


def ids_in_songs(songs: DataFrame) -> DataFrame:
    """(entity, source_id, songs): every non-empty id of rows that have no name for it, with their number."""
    parts = [(songs.where(F.col(name).isNull()) if name in songs.columns else songs)
             .select(F.lit(entity).alias("entity"), F.col(column).alias("source_id")) for entity, column, name in ENTITIES]
    ids = parts[0].unionByName(parts[1])
    return (ids.where(F.col("source_id").isNotNull() & (F.col("source_id") != ""))
            .groupBy("entity", "source_id").agg(F.count(F.lit(1)).alias("songs")))


def pending_ids(songs: DataFrame, saved: DataFrame) -> DataFrame:
    """Distinct ids that songs carry and that have no saved name: the ids to look up.

    Raw songs have no names yet, so every carried id counts as nameless.  Where songs
    carry artist names or titles, only rows that lack the one in question count.
    """
    return ids_in_songs(songs).join(saved.select("entity", "source_id").distinct(), ["entity", "source_id"], "left_anti")


def lookup_batches(pending: DataFrame, batch_size: int = 50, seed: int = 0) -> DataFrame:
    """Assign pending ids to batches of at most ``batch_size`` ids, artists before tracks.

    Ids are spread by a seeded hash over ``ceil(n / batch_size)`` buckets per
    entity; a bucket that overflows is cut into several batches.  Numbers are
    deterministic for the same input and every artist batch comes before
    every track batch.  Numbering needs no global window: each batch number
    is the entity's offset plus ``bucket x width + sub``, where the per-entity
    offset and width come from a two-row aggregate.
    """
    entity_order = F.when(F.col("entity") == "artist", 0).otherwise(1)
    counts = pending.groupBy("entity").agg(F.count(F.lit(1)).alias("n"))
    ids = (pending.select("entity", "source_id").join(F.broadcast(counts), "entity")
           .withColumn("bucket", F.pmod(seeded_hash(seed, F.col("entity"), F.col("source_id")),
                                        F.ceil(F.col("n") / F.lit(batch_size)).cast("long"))))
    # Position inside a bucket; a bucket holds about batch_size ids.
    w = Window.partitionBy("entity", "bucket").orderBy("source_id")
    ids = ids.withColumn("sub", F.floor((F.row_number().over(w) - 1) / F.lit(batch_size)).cast("long"))
    per_entity = ids.groupBy("entity").agg(
        (F.max("sub") + 1).alias("width"),
        ((F.max("bucket") + 1) * (F.max("sub") + 1)).alias("span"))
    # Two rows at most (one per entity): the offsets are a running sum.
    ow = Window.orderBy(entity_order).rowsBetween(Window.unboundedPreceding, -1)
    per_entity = per_entity.withColumn("offset", F.coalesce(F.sum("span").over(ow), F.lit(0)).cast("long"))
    return (ids.join(F.broadcast(per_entity.select("entity", "width", "offset")), "entity")
            .select("entity", "source_id",
                    (F.col("offset") + F.col("bucket") * F.col("width") + F.col("sub")).cast("long").alias("batch_no")))


def fetch_from_catalog(pending: DataFrame, catalog: DataFrame) -> DataFrame:
    """Resolve pending ids against a catalog table: (entity, source_id, name) for non-null names."""
    return (pending.select("entity", "source_id")
            .join(catalog, ["entity", "source_id"], "inner")
            .select("entity", "source_id", "name"))


def merge_name_cache(saved: DataFrame, fetched: DataFrame) -> DataFrame:
    """Upsert fetched names into the saved cache; fetched names win."""
    f = fetched.select("entity", "source_id", "name", F.lit("fetched").alias("source"), F.lit(1).alias("__g"))
    s = saved.select("entity", "source_id", "name", F.lit("saved").alias("source"), F.lit(0).alias("__g"))
    best = F.max_by(F.struct("name", "source"), "__g")
    return (f.unionByName(s).groupBy("entity", "source_id").agg(best.alias("b"))
            .select("entity", "source_id", "b.name", "b.source"))


def state_rows(fetched: DataFrame, run_id: int, fetched_at=None) -> DataFrame:
    """Fetched names in the lookup-state layout, ready to append."""
    ts = F.current_timestamp() if fetched_at is None else F.lit(fetched_at).cast("timestamp")
    return fetched.select("entity", "source_id", "name", ts.alias("fetched_at"),
                          F.lit(run_id).cast("int").alias("run_id"))


def resolved_names(songs: DataFrame, state: DataFrame, catalog: DataFrame) -> DataFrame:
    """(entity, source_id, name): saved names, plus catalog names of ids never saved.

    Saved names win over the catalog even when they differ; ids without a
    saved name and without a non-null catalog name stay unresolved.
    """
    saved = saved_name_cache(state).select("entity", "source_id", "name")
    fetched = fetch_from_catalog(pending_ids(songs, state), catalog)
    return saved.unionByName(fetched)


class WaveResult:
    """Outcome of ``enrich_in_waves``: enriched songs, state location, per-wave report."""

    def __init__(self, songs, state_path, waves, rate_limited, retry_after):
        self.songs = songs
        self.state_path = state_path
        self.waves = waves
        self.rate_limited = rate_limited
        self.retry_after = retry_after


def enrich_in_waves(songs: DataFrame, state: DataFrame, fetch, state_path: str,
                    max_waves: int | None = None, run_id: int | None = None) -> WaveResult:
    """Look up pending ids in waves until a wave resolves nothing, saving state after each.

    ``fetch(pending) -> DataFrame`` returns (entity, source_id, name) and may
    add ``status`` / ``retry_after`` columns (remote lookups); a
    'rate_limited' status stops the waves early.  Each wave's resolved names
    are appended to the Parquet folder ``state_path`` exactly once (the wave
    is written, then read back, so a retried task never repeats a lookup),
    and the next wave computes pending ids against the saved rows plus
    everything appended so far.  Rows that an earlier run left in
    ``state_path`` count as saved, so a rerun fetches only what is missing.
    The loop on the driver only sequences waves; every wave is a distributed job.
    """
    spark = songs.sparkSession
    appended = spark.read.parquet(state_path) if path_exists(spark, state_path) else None
    base_run = run_id
    if base_run is None:
        known = state.select("run_id") if appended is None else state.select("run_id").union(appended.select("run_id"))
        base_run = (known.agg(F.coalesce(F.max("run_id"), F.lit(0))).first()[0] or 0) + 1
    waves, limited, retry = [], False, None
    for wave in count() if max_waves is None else range(max_waves):
        current = state if appended is None else state.unionByName(appended)
        pending = pending_ids(songs, current)
        fetched = fetch(pending)
        if "status" in fetched.columns:
            fetched = fetched.checkpoint(eager=True)
            lim = fetched.where(F.col("status") == "rate_limited").agg(
                F.count(F.lit(1)), F.max("retry_after")).first()
            if lim[0]:
                limited, retry = True, int(lim[1] or 30)
            fetched = fetched.where(F.col("name").isNotNull()).select("entity", "source_id", "name")
        rows = state_rows(fetched, base_run + wave)
        rows.write.mode("append").parquet(state_path)
        appended = spark.read.parquet(state_path)
        n = appended.where(F.col("run_id") == base_run + wave).count()
        waves.append({"wave": wave + 1, "resolved": int(n)})
        if n == 0 or limited:
            break
    current = state if appended is None else state.unionByName(appended)
    names = saved_name_cache(current).select("entity", "source_id", "name")
    return WaveResult(apply_names(songs, names), state_path, waves, limited, retry)


# ---------------------------------------------------------------------------
# Remote lookups on executors
# ---------------------------------------------------------------------------

def fetch_remote(batches: DataFrame, fetch: Callable[[str, list[str]], dict],
                 pause_s: float = 0.2, long_pause_s: float = 0.5, long_after: int = 1000) -> DataFrame:
    """Call ``fetch(entity, ids) -> {id: name or None}`` once per batch, on executors.

    ``batches`` has (entity, source_id, batch_no).  Each partition handles
    whole batches (repartitioned by batch_no) and pauses between calls,
    longer once it has sent ``long_after`` ids.  A fetch raising
    ``RateLimited`` stops that partition: its remaining ids come back with
    status 'rate_limited' and the advised retry_after, so the caller saves
    what was fetched and stops the phase.  Other errors skip one batch
    (status 'error').  Results should be written once and read back, so
    that task retries do not repeat remote calls.
    """
    def run(frames):
        sent = 0
        limited = None
        for pdf in frames:
            for (entity, _), group in pdf.groupby(["entity", "batch_no"], sort=True):
                ids = group["source_id"].tolist()
                if limited is not None:
                    yield pd.DataFrame({"entity": entity, "source_id": ids, "name": None,
                                        "status": "rate_limited", "retry_after": limited})
                    continue
                try:
                    names = fetch(entity, ids) or {}
                    status = "ok"
                except RateLimited as e:
                    limited = int(e.retry_after)
                    yield pd.DataFrame({"entity": entity, "source_id": ids, "name": None,
                                        "status": "rate_limited", "retry_after": limited})
                    continue
                except Exception:
                    names, status = {}, "error"
                yield pd.DataFrame({"entity": entity, "source_id": ids,
                                    "name": [names.get(i) for i in ids],
                                    "status": [status if names.get(i) is not None or status != "ok"
                                               else "not_found" for i in ids],
                                    "retry_after": None})
                sent += len(ids)
                time.sleep(long_pause_s if sent > long_after else pause_s)

    return (batches.repartition("batch_no").sortWithinPartitions("batch_no")
            .mapInPandas(run, FETCH_SCHEMA))


def saved_with_log(state: DataFrame, log_path: str) -> DataFrame:
    """The saved names plus those that ``lookup_run`` fetched into ``log_path``."""
    spark = state.sparkSession
    saved = state.select(*STATE_SCHEMA.names)
    if not path_exists(spark, log_path):
        return saved
    return saved.unionByName(spark.read.parquet(log_path).where(F.col("name").isNotNull()).select(*STATE_SCHEMA.names))


def lookup_run(songs: DataFrame, state: DataFrame, ask: Callable[[DataFrame], DataFrame], log_path: str,
               run_id: int | None = None, batch_size: int = 50) -> int | None:
    """One run against a name service that may refuse requests: artists first, then tracks.

    Ids without a saved name go out in ascending order, ``batch_size`` to a request.
    ``ask`` takes (entity, source_id, batch_no) and returns the columns of ``FETCH_SCHEMA``;
    for a remote client it is ``lambda requests: fetch_remote(requests, client)``.  All answers
    of an entity are appended to the Parquet folder ``log_path`` in one write before the next
    entity starts, so a later run asks for no name again.  A refused request ends the run
    after its entity.  Returns the advised seconds to wait, or None if nothing was refused.
    """
    spark = songs.sparkSession
    if run_id is None:
        run_id = (saved_with_log(state, log_path).agg(F.max("run_id")).first()[0] or 0) + 1
    for entity, _, _ in ENTITIES:
        waiting = pending_ids(songs, saved_with_log(state, log_path)).where(F.col("entity") == entity)
        requests = row_index(waiting.select("entity", "source_id"), ["source_id"], "place").select(
            "entity", "source_id", F.floor(F.col("place") / batch_size).cast("long").alias("batch_no"))
        (ask(requests).select(*FETCH_SCHEMA.names)
         .withColumns({"fetched_at": F.current_timestamp(), "run_id": F.lit(run_id).cast("int")})
         .write.mode("append").parquet(log_path))
        refused = spark.read.parquet(log_path).where(
            (F.col("run_id") == run_id) & (F.col("entity") == entity) & (F.col("status") == "rate_limited"))
        count_refused, wait = refused.agg(F.count(F.lit(1)), F.max("retry_after")).first()
        if count_refused:
            return int(wait or 30)
    return None


def lookup_report(pending: DataFrame, log: DataFrame) -> DataFrame:
    """Per pending id: the name found, the run that fetched it, and how many answered requests held the id."""
    seen = (log.where(F.col("status").isin("ok", "not_found")).groupBy("entity", "source_id")
            .agg(F.max("name").alias("name"), F.min(F.when(F.col("name").isNotNull(), F.col("run_id"))).alias("run_no"),
                 F.count(F.lit(1)).alias("lookups")))
    return (pending.select("entity", "source_id").join(seen, ["entity", "source_id"], "left")
            .withColumn("lookups", F.coalesce("lookups", F.lit(0).cast("long"))))


class RateLimited(Exception):
    """Raised by a fetch function when the service asks the caller to wait."""

    def __init__(self, retry_after: int = 30):
        super().__init__(f"rate limited; retry after {retry_after}s")
        self.retry_after = retry_after


# ---------------------------------------------------------------------------
# Reports
# ---------------------------------------------------------------------------

def enrichment_summary(enriched: DataFrame, rate_limited: bool = False) -> DataFrame:
    """Completeness report of enriched songs; counts are rows, not ids."""
    a_id, s_id = F.col("spotify_artist_id"), F.col("spotify_song_id")
    a_nm, s_nm = F.col("artist_name"), F.col("song_title")
    agg = enriched.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count(a_id).alias("records_with_artist_id"),
        F.count(s_id).alias("records_with_song_id"),
        F.count(a_nm).alias("artists_enriched"),
        F.count(s_nm).alias("songs_enriched"),
        F.count_if(a_id.isNotNull() & a_nm.isNull()).alias("artists_remaining"),
        F.count_if(s_id.isNotNull() & s_nm.isNull()).alias("songs_remaining"),
        F.count_distinct(a_nm).alias("unique_artists"),
        F.count_distinct(s_nm).alias("unique_songs"),
    )
    return agg.select(
        *[F.col(c).cast("long").alias(c) for c in agg.columns],
        safe_percent(F.col("artists_enriched") + F.col("songs_enriched"),
                     F.col("records_with_artist_id") + F.col("records_with_song_id"), 2)
        .alias("completion_percentage"),
        F.lit(bool(rate_limited)).alias("rate_limited"),
    )
