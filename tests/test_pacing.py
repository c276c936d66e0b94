"""Paced lookups at a made-up name service."""

import os

from pyspark.sql import functions as F

from cadenza.operators import enrich as en

SONGS = "id bigint, spotify_artist_id string, spotify_song_id string"
PACE = 0.02


def songs(spark, count=1500):
    rows = [(i, f"a{i % 200}", f"t{i}" if i % 9 else None) for i in range(count)]
    return spark.createDataFrame(rows, SONGS), spark.createDataFrame([("artist", "a7", "Saved", None, 3)], en.STATE_SCHEMA)


def check(spark, sent, path):
    rows = sorted(sent.collect(), key=lambda r: r.started_at)
    starts = [r.started_at.timestamp() for r in rows]
    assert all(b - a >= PACE - 1e-5 for a, b in zip(starts, starts[1:]))
    entities = [r.entity for r in rows]
    assert entities == sorted(entities)  # artists, then tracks
    ids = [(r.entity, i) for r in rows for i in r.ids]
    assert len(ids) == len(set(ids)) and ("artist", "a7") not in ids and all(0 < len(r.ids) <= 20 for r in rows)
    names = spark.read.parquet(path)
    fetched = {(r.entity, i) for r in rows if not r.refused for i in r.ids if not i.endswith("5")}
    assert sorted((r.entity, r.source_id) for r in names.collect()) == sorted(fetched)
    assert {r.run_id for r in names.collect()} <= {4}
    return rows, ids


def test_only_missing_kinds_of_names_are_pending(spark):
    table, state = songs(spark)
    named = table.withColumn("artist_name", F.when(F.col("spotify_artist_id") != "a3", "Given"))
    found = en.pending_ids(named, state).groupBy("entity").count().collect()
    assert {r["entity"]: r["count"] for r in found} == {"artist": 1, "track": 1333}
