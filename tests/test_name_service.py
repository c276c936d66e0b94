"""Lookups against a service that limits its callers, filling of missing names, relinking and the song corpus."""

import pytest
from pyspark.sql import functions as F

from cadenza.operators import enrich as en
from cadenza.operators import linkage as lk
from cadenza.session import work_dir
from cadenza.sources.files import sink_csv

SONGS = "id long, spotify_artist_id string, spotify_song_id string"


def test_limited_run_resumes_without_repeating(spark):
    # Ids and names made up for the test.
    songs = spark.createDataFrame([(i, f"a{i:03}", f"t{i:03}") for i in range(120)] + [(900, None, "")], SONGS)
    state = spark.createDataFrame([("artist", "a000", "Saved", None, 4)], en.STATE_SCHEMA)
    log = f"{work_dir(spark, 'test-service')}/log"
    asked = []

    def service(limit):
        def ask(requests):
            rows = requests.collect()
            asked.append([(r["entity"], r["source_id"]) for r in rows if r["batch_no"] < limit])
            assert max(sum(r["batch_no"] == b for r in rows) for b in {r["batch_no"] for r in rows}) <= 50
            late = F.col("batch_no") >= limit
            return requests.select("entity", "source_id", F.when(~late, F.upper("source_id")).alias("name"),
                                   F.when(late, "rate_limited").otherwise("ok").alias("status"),
                                   F.when(late, 17).alias("retry_after"))
        return ask

    assert en.lookup_run(songs, state, service(1), log) == 17
    assert len(asked) == 1 and {e for e, _ in asked[0]} == {"artist"}
    assert en.lookup_run(songs, state, service(99), log) is None
    answered = [x for batch in asked for x in batch]
    assert len(answered) == len(set(answered)) == 239 and ("artist", "a000") not in answered
    names = spark.read.parquet(log).where(F.col("name").isNotNull())
    assert names.count() == names.select("entity", "source_id").distinct().count() == 239
    assert {r["run_id"] for r in names.select("run_id").distinct().collect()} == {5, 6}
    report = en.lookup_report(en.pending_ids(songs, state), spark.read.parquet(log))
    assert report.where("lookups = 1 AND name IS NOT NULL").count() == report.count() == 239


def test_missing_names_are_filled(spark):
    # Names made up for the test.
    songs = spark.createDataFrame([(1, "x", "t1", "Old"), (2, "x", None, None), (3, "x", "", "New"), (4, "y", "t2", None),
                                   (5, None, "t1", "Own"), (6, "", "t9", None)], SONGS + ", artist_name string")
    catalog = spark.createDataFrame([("artist", "x", "Catalog X"), ("artist", "y", "Catalog Y"), ("artist", "", "Nobody"),
                                     ("track", "t1", "Title")], "entity string, source_id string, name string")
    got = {r["id"]: (r["artist_name"], r["song_title"]) for r in en.fill_missing_names(songs, catalog).collect()}
    assert got == {1: ("Old", "Title"), 2: ("New", None), 3: ("New", None), 4: ("Catalog Y", None),
                   5: ("Own", "Title"), 6: (None, None)}


def test_changed_links(spark):
    # Links made up for the test.
    columns = "id long, lyrics string, match_type string"
    old = spark.createDataFrame([(1, None, "none"), (2, "a", "exact"), (3, "a", "fuzzy"), (4, None, "none")], columns)
    new = spark.createDataFrame([(1, "b", "exact"), (2, "A", "exact"), (3, "a", "fuzzy"), (4, None, "none")], columns)
    changes = lk.changed_links(old, new)
    assert {tuple(r) for r in changes.collect()} == {(1, "none", "exact", "b"), (2, "exact", "exact", "A")}
    assert {tuple(r) for r in lk.apply_changes(old, changes).collect()} == {tuple(r) for r in new.collect()}
