"""Sections, sharps, match keys and clean text, with the worked examples of their definitions."""

import unicodedata
import re

from pyspark.sql import functions as F

from cadenza.functions.matchkeys import clean_text, match_key
from cadenza.functions.tokens import respell_sharps, sections
from cadenza.plans import explore, linkage


def test_section_example(spark):
    df = spark.createDataFrame([(1, "D <a> C <b> <c> E <a> G"), (2, None), (3, "C G"), (4, "<> C <a>x D")],
                               "id long, chords string")
    got = {r["id"]: [(s["section"], list(s["chords"])) for s in r["s"]]
           for r in df.select("id", sections("chords").alias("s")).collect()}
    assert got[1] == [("a", ["G"]), ("c", ["E"])]
    assert got[2] == [] and got[3] == []
    assert got[4] == [("a", ["D"])]


def test_respell_examples(spark):
    df = spark.createDataFrame([("Cs Gs7 D/Fs Cssus4",), ("Asus4 Fs/As IVs",), (None,)], "c string")
    assert [r[0] for r in df.select(respell_sharps("c")).collect()] == [
        "C# G#7 D/F# C#sus4", "A#us4 F#/As IVs", None]


def _py_key(text):
    s = "" if text is None else str(text)
    s = unicodedata.normalize("NFKD", s).encode("ascii", "ignore").decode("ascii")
    return re.sub(r"[^\w\s]", "", s).strip().lower()


def test_match_key_examples(spark):
    texts = ["Beyoncé!", "AC/DC", "Straße", "ﬁre", "Кино", "Salt & Stone", None, "  A\tB  ", "x²™"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(match_key("t")).collect()]
    assert got[:6] == ["beyonce", "acdc", "strae", "fire", "", "salt  stone"]
    assert got == [_py_key(t) for t in texts]


def test_lyrics_keys_match_python(spark, odd):
    got = {r["row_no"]: (r["artist_key"], r["title_key"]) for r in linkage.lyrics_match_keys(spark, odd).collect()}
    for r in spark.read.parquet(f"{odd}/lyrics.parquet").collect():
        assert got[r["row_no"]] == (_py_key(r["artist"]), _py_key(r["title"]))


def test_clean_text_has_single_spaces(spark, odd):
    for r in linkage.lyrics_clean_text(spark, odd).collect():
        s = r["clean_lyrics"]
        assert s == s.strip() and "  " not in s and re.fullmatch(r"[a-z0-9_ ]*", s)


def test_chord_tokens_positions(spark):
    df = spark.createDataFrame([(1, "<v> C G  <>  Am "), (2, None)], "id long, chords string")
    from cadenza.operators.explore import chord_token_rows
    got = [(r["pos"], r["chord"]) for r in chord_token_rows(df).orderBy("pos").collect()]
    assert got == [(1, "C"), (2, "G"), (4, "Am")]


def test_previews(spark):
    df = spark.createDataFrame([(1, "D <intro_1> C G <verse_1> F", "A", None), (2, None, None, "T")],
                               "id long, chords string, artist_name string, song_title string")
    from cadenza.operators.explore import song_previews
    got = {r["id"]: tuple(r)[1:] for r in song_previews(df).collect()}
    assert got[1] == ("A", "Unknown", "C G") and got[2] == ("Unknown", "T", None)


def _py_key(text):
    s = "" if text is None else str(text)
    s = unicodedata.normalize("NFKD", s).encode("ascii", "ignore").decode("ascii")
    return re.sub(r"[^\w\s]", "", s).strip().lower()


def test_lyrics_index_stats_equals_python(spark, data_root):
    for name in ("sf0.01", "odd"):
        folder = f"{data_root}/{name}"
        rows = spark.read.parquet(f"{folder}/lyrics.parquet").select("artist", "title").collect()
        keys = [(_py_key(r["artist"]), _py_key(r["title"])) for r in rows]
        keys = [k for k in keys if k[0] and k[1]]
        got = linkage.lyrics_index_stats(spark, folder).first()
        assert (got["pairs"], got["artists"]) == (len(set(keys)), len({a for a, _ in keys}))


def test_approx_metadata_coverage_within_five_percent(spark, data_root):
    folder = f"{data_root}/sf0.1"
    approx = {r["main_genre"]: r for r in explore.approx_metadata_coverage(spark, folder).collect()}
    from cadenza.plans import tables
    exact = {r["main_genre"]: r for r in tables.named_songs(spark, folder).groupBy("main_genre").agg(
        F.count(F.lit(1)).alias("songs"), F.count_distinct("artist_name").alias("artists"),
        F.count_distinct("song_title").alias("titles"), F.count_distinct("chords").alias("progressions")).collect()}
    assert approx.keys() == exact.keys()
    for genre, a in approx.items():
        e = exact[genre]
        assert a["songs"] == e["songs"]
        for col in ("artists", "titles", "progressions"):
            est, true = a[f"approx_{col}"], e[col]
            assert 0 <= est <= a["songs"]
            assert abs(est - true) <= 0.05 * true, (genre, col, est, true)
