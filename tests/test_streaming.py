"""Streaming versions of the stateless jobs against their batch versions."""

import os
import tempfile

from pyspark.sql import functions as F

from cadenza.operators import harmony as hm
from cadenza.plans import harmony
from cadenza.streaming import jobs


def _bag(df):
    return sorted(tuple(r) for r in df.collect())


def test_stream_normalize_chords_equals_batch_on_a_single_file(spark, sf001):
    got = jobs.stream_normalize_chords(spark, sf001)
    want = harmony.normalize_chords(spark, sf001)
    assert got.columns == want.columns
    assert _bag(got) == _bag(want)


def test_stream_reads_a_folder_of_parts_and_restarts_exactly_once(spark, sf001):
    folder = tempfile.mkdtemp(prefix="cadenza-stream-in-")
    songs = spark.read.parquet(f"{sf001}/songs.parquet")
    songs.repartition(4).write.parquet(os.path.join(folder, "songs.parquet"))
    got = jobs.stream_chords_by_section(spark, folder)
    assert got.count() == songs.count() and got.select("id").distinct().count() == songs.count()

    out = tempfile.mkdtemp(prefix="cadenza-stream-out-")
    stream = jobs.table_stream(spark, folder, "songs").select("id", hm.mu.key_tokens("chords").alias("t"))
    sink, ckpt = os.path.join(out, "sink"), os.path.join(out, "ckpt")
    jobs.run_to_sink(stream, sink, ckpt)
    jobs.run_to_sink(jobs.table_stream(spark, folder, "songs").select("id", hm.mu.key_tokens("chords").alias("t")),
                     sink, ckpt)
    written = spark.read.parquet(sink)
    assert written.count() == songs.count()
    assert written.groupBy("id").count().where(F.col("count") > 1).count() == 0


def test_stream_lyrics_match_keys_equals_batch(spark, sf001):
    from cadenza.plans import linkage
    got = jobs.stream_lyrics_match_keys(spark, sf001)
    want = linkage.lyrics_match_keys(spark, sf001)
    assert got.columns == want.columns and _bag(got) == _bag(want)
