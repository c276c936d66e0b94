"""Jobs on empty tables: they return empty results or zero counts instead of failing."""

from cadenza.operators import explore as ex
from cadenza.operators import harmony as hm
from cadenza.operators import linkage as lk
from cadenza.operators.common import running_max_before

SONGS = ("id long, chords string, release_date string, decade double, genres string, main_genre string, "
         "song_key string, spotify_artist_id string, spotify_song_id string, artist_name string, song_title string")
LYRICS = ("row_no long, title string, artist string, lyrics string, language_cld3 string, language_ft string, "
          "year long, views long, scraped_at timestamp")


def test_empty_tables(spark):
    songs = spark.createDataFrame([], SONGS)
    lyrics = spark.createDataFrame([], LYRICS)
    report = {(r["section"], r["item"]): r["value"] for r in ex.explore_report(songs).collect()}
    assert report[("shape", "rows")] == 0 and report[("chords", "total_chord_instances")] == 0
    assert hm.normalize_chords(songs).count() == 0
    assert hm.key_agreement(songs).count() == 0
    assert lk.link_lyrics(songs, lyrics).linked.count() == 0
    assert lk.link_rate_by_language(songs, lyrics).count() == 0
    assert lk.late_scrapes(lyrics).count() == 0
    assert running_max_before(lyrics.select("row_no", "scraped_at"), "row_no", "scraped_at").count() == 0


def test_songs_without_lyrics_all_unmatched(spark, sf001):
    from cadenza.plans import tables
    named = tables.named_songs(spark, sf001)
    lyrics = spark.createDataFrame([], LYRICS)
    linked = lk.link_lyrics(named, lyrics).linked
    assert linked.count() == named.count()
    assert linked.where("match_type != 'none' OR lyrics IS NOT NULL").count() == 0
