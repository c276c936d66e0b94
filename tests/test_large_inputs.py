"""Jobs that must not stop, trim or repeat work as their input grows."""

from pyspark.sql import functions as F

from cadenza.operators import enrich, linkage


def test_lyrics_without_language_column_are_kept(spark):
    lyrics = spark.createDataFrame([(1, "A", "B", "text"), (2, "C", "D", "text")],
                                   "row_no bigint, artist string, title string, lyrics string")
    assert linkage.prepare_lyrics(lyrics, ["en"]).count() == 2


def test_second_run_fetches_nothing_again(spark, tmp_path):
    songs = spark.createDataFrame([(1, "a1", "t1")], "id bigint, spotify_artist_id string, spotify_song_id string")
    state = spark.createDataFrame([], "entity string, source_id string, name string, fetched_at timestamp, run_id int")
    asked = []

    def fetch(pending):
        asked.append(pending.count())
        return pending.select("entity", "source_id", F.lit("name").alias("name"))

    for _ in range(2):
        enrich.enrich_in_waves(songs, state, fetch, f"{tmp_path}/state")
    assert asked == [2, 0, 0]
    assert spark.read.parquet(f"{tmp_path}/state").count() == 2
