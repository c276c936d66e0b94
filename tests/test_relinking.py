"""Relinking after new lyrics: only songs that new rows can affect, with the same changes as linking all songs twice."""

import pytest
from pyspark.sql import functions as F

from cadenza.operators import linkage as lk
from cadenza.plans import linkage, tables
from cadenza.session import work_dir


@pytest.mark.parametrize("name", ["odd", "sf01"])
def test_changes_equal_two_whole_linkages(spark, request, name):
    folder = request.getfixturevalue(name)
    named = tables.named_songs(spark, folder).select("id", "artist_name", "song_title")
    lyrics = tables.lyrics(spark, folder)
    before = F.col("scraped_at") < "2025-01-01"
    old, new = (lk.link_lyrics(named, rows).linked for rows in (lyrics.where(before), lyrics))
    want = sorted(map(tuple, lk.changed_links(old, new).collect()))
    assert want and sorted(map(tuple, linkage.relink_after_scrape(spark, folder).collect())) == want

    assert 0 < lk.affected_songs(named, lyrics.where("row_no = 3")).count() < 0.2 * named.count()
    path = f"{work_dir(spark, 'test-links')}/links"
    old.select("id", "lyrics", "match_type").write.parquet(path)
    changes = linkage.run_relink(spark, path, named, lyrics, lyrics.where(~before))
    assert sorted(map(tuple, changes.collect())) == want
    assert linkage.run_relink(spark, path, named, lyrics, lyrics.where(~before)).isEmpty()
