"""Enrichment waves, row numbering and CSV round trips."""

from pyspark.sql import functions as F

from cadenza.operators import enrich as en
from cadenza.operators.common import row_index
from cadenza.plans import enrich, io, tables
from cadenza.session import work_dir


def test_waves_resume_and_laws(spark, odd):
    songs = tables.songs(spark, odd)
    state = spark.read.parquet(f"{odd}/lookup_state.parquet")
    catalog = en.catalog_cache(spark.read.parquet(f"{odd}/artist_catalog.parquet"),
                               spark.read.parquet(f"{odd}/track_catalog.parquet"))
    looked_up = []

    def fetch(pending):
        looked_up.append(pending.select("entity", "source_id").collect())
        return en.fetch_from_catalog(pending, catalog)

    path = f"{work_dir(spark, 'test-state')}/state"
    result = en.enrich_in_waves(songs, state, fetch, path)
    assert result.waves[-1]["resolved"] == 0
    once = enrich.enrich_songs_resume(spark, odd)
    assert result.songs.exceptAll(once.select(*result.songs.columns)).count() == 0
    assert once.exceptAll(result.songs.select(*once.columns)).count() == 0
    new_rows = spark.read.parquet(path)
    assert new_rows.count() == new_rows.select("entity", "source_id").distinct().count()
    saved_ids = state.select("entity", "source_id").distinct()
    assert new_rows.join(saved_ids, ["entity", "source_id"], "left_semi").count() == 0
    resolved_first = {(r[0], r[1]) for r in new_rows.where(F.col("run_id") == new_rows.agg(F.min("run_id")).first()[0])
                      .select("entity", "source_id").collect()}
    later = {(r[0], r[1]) for batch in looked_up[1:] for r in batch}
    assert not (resolved_first & later)
    again = en.enrich_in_waves(songs, state.unionByName(new_rows), fetch, f"{path}-again")
    assert again.waves == [{"wave": 1, "resolved": 0}]


def test_lookup_batches_law(spark, odd):
    rows = enrich.lookup_batches(spark, odd).collect()
    pending = enrich.pending_lookup_ids(spark, odd).count()
    assert len(rows) == pending
    by_batch = {}
    for r in rows:
        by_batch.setdefault(r["batch_no"], []).append(r["entity"])
    assert all(len(v) <= 50 and len(set(v)) == 1 for v in by_batch.values())
    artist = [b for b, v in by_batch.items() if v[0] == "artist"]
    track = [b for b, v in by_batch.items() if v[0] == "track"]
    assert not artist or not track or max(artist) < min(track)
    again = {(r["entity"], r["source_id"]): r["batch_no"] for r in enrich.lookup_batches(spark, odd).collect()}
    assert again == {(r["entity"], r["source_id"]): r["batch_no"] for r in rows}


def test_row_index_matches_sorted_order(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5003).alias("id")).repartition(7)
    got = {r["id"]: r["row_index"] for r in row_index(df, ["id"], partitions=5).collect()}
    assert got == {v: i for i, v in enumerate(sorted(got))}


MARKERS = {"", "NA", "N/A", "NULL", "null", "NaN", "nan", "None", "n/a", "#N/A", "<NA>", "-NaN", "-nan", "#NA",
           "1.#IND", "1.#QNAN", "-1.#IND", "-1.#QNAN", "#N/A N/A"}


def _expected(v):
    return None if isinstance(v, str) and v in MARKERS else v


def test_lyrics_csv_roundtrip(spark, odd):
    original = {r["row_no"]: r for r in spark.read.parquet(f"{odd}/lyrics.parquet").collect()}
    back = io.lyrics_csv_roundtrip(spark, odd)
    assert back.dtypes == spark.read.parquet(f"{odd}/lyrics.parquet").dtypes
    rows = back.collect()
    assert len(rows) == len(original)
    for r in rows:
        o = original[r["row_no"]]
        assert tuple(r) == tuple(_expected(v) for v in o), r["row_no"]


def test_songs_csv_roundtrip(spark, odd):
    original = {r["id"]: r for r in spark.read.parquet(f"{odd}/songs.parquet").collect()}
    for r in io.songs_csv_roundtrip(spark, odd).collect():
        assert tuple(r) == tuple(_expected(v) for v in original[r["id"]]), r["id"]


def test_roles_fail_before_reading(spark):
    import pytest
    df = spark.createDataFrame([(1, "a")], "row_no long, artist string")
    with pytest.raises(ValueError):
        io.files.bind_roles(df)
    df = spark.createDataFrame([(1, "a", "t", "l", "en")], "row_no long, Performer string, SONG string, "
                                                            "Text string, lang string")
    assert io.files.bind_roles(df, keep=["row_no"]).columns == ["row_no", "artist", "title", "lyrics", "language"]
