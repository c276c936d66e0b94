"""Song versions and paired sections against plain Python; songs and lyrics are made up for the tests."""

import random

from cadenza.operators.sections import pair_sections
from cadenza.operators.versions import group_versions

SONGS = "id bigint, spotify_song_id string, artist_name string, song_title string"


def test_versions_over_any_number_of_links(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice([None, "", f"t{rng.randint(0, 60)}"]), rng.choice([None, "", "?", "Ána", "ana!", "Bo"]),
             rng.choice([None, "...", f"Song {rng.randint(0, 40)}"])) for i in range(150)]
    chain = [(1000 - i, f"c{i // 2}", "Chain", f"Part {(i + 1) // 2}") for i in range(60)]  # each links to the next one
    rows += chain
    keys = {}
    for i, track, artist, title in rows:
        artist, title = (artist or "").strip("?!").lower().replace("á", "a"), (title or "").strip(".").lower()
        for key in ([("t", track)] if track else []) + ([(artist, title)] if artist and title else []):
            keys.setdefault(key, set()).add(i)
    works = {r[0]: {r[0]} for r in rows}
    for group in keys.values():
        merged = set().union(*(works[i] for i in group))
        for i in merged:
            works[i] = merged
    found = group_versions(spark.createDataFrame(rows, SONGS).repartition(4)).collect()
    assert {r.id: (r.work_id, r.versions) for r in found} == {i: (min(w), len(w)) for i, w in works.items()}
    assert len(found) == len(rows) and len({r.work_id for r in found if r.id > 900}) == 1


def test_names_are_folded_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    rows = [(i, f"t{i // 2}", f"Artist {i}", "Song") for i in range(40)]
    found = group_versions(spark.createDataFrame(rows, SONGS).mapInPandas(counted, SONGS)).collect()
    assert len(found) == 40
    assert read.value <= 2 * 40  # once for the names, once for the ids of the result


def test_sections_meet_by_kind_and_place(spark):
    lyrics = "before\n [Verse 1: Ann] \nfirst\n\n line two \r\n[Chorus]\nla la\n[VERSE 3]\nsecond\n[Bridge]\n[Outro]\n \n[chorus]\nonce more"
    chords = "C <verse_1> C G <chorus_1> Am F <verse_2> N.C. F <bridge> C <chorus> <outro_1> C <chorus_3> G"
    rows = [(1, chords, lyrics), (2, chords, None), (3, None, lyrics), (4, "C G", "[Verse]\nla"), (5, "<verse> C", "no header")]
    found = pair_sections(spark.createDataFrame(rows, "id bigint, chords string, lyrics string")).orderBy("kind", "number").collect()
    assert [tuple(r)[:5] for r in found] == [
        (1, "chorus", 1, "la la", ["Am", "F"]), (1, "verse", 1, "first\n\n line two", ["C", "G"]),
        (1, "verse", 2, "second", ["N.C.", "F"])]
    assert [r.numerals for r in found] == [["vi", "IV"], ["I", "V"], ["N.C.", "IV"]]


def test_sections_are_paired_without_moving_texts(spark):
    # Songs made up for the test.
    songs = spark.createDataFrame([
        (1, "A <verse_1> A C <chorus_1> D <verse_2> <verse_3> E", "x\n[Verse 1: A]\nla la\nlo\n[Chorus]\nhey\n[verse 2]\noh\n[Verse]\n yes \n"),
        (2, None, "[Verse]\nla"), (3, "<verse_1> A", None), (4, "<verse_1> A", "no header")], "id long, chords string, lyrics string")
    pairs = pair_sections(songs)
    assert "Exchange" not in pairs._jdf.queryExecution().executedPlan().toString()
    assert {(r["id"], r["kind"], r["number"], r["words"], *r["chords"]) for r in pairs.collect()} == {
        (1, "verse", 1, "la la\nlo", "A", "C"), (1, "chorus", 1, "hey", "D"), (1, "verse", 3, "yes", "E")}
