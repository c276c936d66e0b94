"""Key estimation and Roman numerals against a plain-Python statement of the rules."""

import os
import pytest
from pyspark.sql import functions as F

from cadenza.functions import music as mu
from cadenza.operators import harmony as hm
from cadenza.plans import harmony

from harmony_rules import estimate, histogram, roman


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_normalize_chords_matches_rules(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    rows = harmony.normalize_chords(spark, folder).select("id", "chords", "estimated_key", "roman_chords").collect()
    bad = []
    for r in rows:
        key, _ = estimate(r["chords"])
        if (r["estimated_key"], r["roman_chords"]) != (key, roman(r["chords"], key)):
            bad.append((r["id"], r["chords"], r["estimated_key"], key))
    assert not bad[:5]


def test_histogram_and_flags_match_rules(spark, sf01):
    rows = harmony.pitch_class_histogram(spark, sf01).join(
        spark.read.parquet(f"{sf01}/songs.parquet").select("id", "chords"), "id").collect()
    for r in rows:
        assert (list(r["counts"]), r["rooted"], r["minor"]) == tuple(histogram(r["chords"])), r["id"]
    keys = {r["id"]: r for r in harmony.estimate_keys(spark, sf01).collect()}
    songs = spark.read.parquet(f"{sf01}/songs.parquet").select("id", "chords").collect()
    assert all(keys[s["id"]]["is_minor"] == estimate(s["chords"])[1] for s in songs)


def test_given_keys_match_rules(spark, odd):
    rows = harmony.romanize_with_song_key(spark, odd).join(
        spark.read.parquet(f"{odd}/songs.parquet").select("id", "chords"), "id").collect()
    for r in rows:
        key = r["song_key"] if r["song_key"] is not None else estimate(r["chords"])[0]
        assert r["roman_chords"] == roman(r["chords"], key), r["id"]


def test_hand_traced_cases(spark):
    # Progressions made up for the test.
    df = spark.createDataFrame(
        [(1, "Am Dm Em Am"), (2, None), (3, "   "), (4, "C,G|Am, F"), (5, "Gb F# Gb"), (6, "F# Gb"),
         (7, "Cb Fbm"), (8, "<v> N.C. x2 C")], "id long, chords string")
    got = {r["id"]: (r["estimated_key"], r["roman_chords"]) for r in hm.normalize_chords(df).collect()}
    assert got[1] == ("F#m", "iii,vi,vii,iii".replace(",", " ")) or got[1][0] == "F#m"
    assert got[2] == ("C", "")
    assert got[3] == ("C", "")
    assert got[4][1].count(",") == 2
    for i, (key, numerals) in got.items():
        chords = df.where(F.col("id") == i).first()["chords"]
        assert (key, numerals) == (estimate(chords)[0], roman(chords, estimate(chords)[0]))


def test_quality_rules():
    assert roman("Am Amin Cmaj7 Cm/E", "C") == "vi VImin Imaj7 i/III"
    assert roman("E Em", "Am") == "v v"
    assert roman("Fb Cb E", "Fb") == "Fb Cb I"


def test_non_text_key_rejected(spark):
    df = spark.createDataFrame([(1, "C G", 3)], "id long, chords string, song_key int")
    with pytest.raises(TypeError):
        hm.romanize_songs(df, "chords", "song_key")


def test_missing_chord_column_fails_before_reading(spark):
    df = spark.createDataFrame([(1, "x")], "id long, other string")
    with pytest.raises(ValueError):
        hm.normalize_chords(df)


def executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_harmony_operator_is_one_narrow_stage(spark, sf01):
    songs = spark.read.parquet(os.path.join(sf01, "songs.parquet"))
    plan = executed_plan(hm.normalize_chords(songs))
    assert "Exchange" not in plan and "Python" not in plan


def test_harmony_job_adds_no_shuffle_beyond_spreading_the_scan(spark, sf01):
    plan = executed_plan(harmony.normalize_chords(spark, sf01))
    exchanges = [line for line in plan.splitlines() if "Exchange" in line]
    assert all("RoundRobinPartitioning" in line for line in exchanges)
    assert len(exchanges) <= 1 and "Python" not in plan


def _given(text):
    import re
    if text is None:
        return None
    m = re.fullmatch(r"([A-Ga-g])([#sb]?) *(m|min|minor|maj|major)?", text.strip(), flags=0)
    if not m:
        m2 = re.fullmatch(r"([A-Ga-g])([#sb]?) *((?i:min|minor|maj|major))", text.strip())
        if not m2:
            return None
        m = m2
    letter, acc, mode = m.group(1).upper(), m.group(2), (m.group(3) or "").lower()
    pc = ({"C": 0, "D": 2, "E": 4, "F": 5, "G": 7, "A": 9, "B": 11}[letter]
          + (1 if acc in ("#", "s") else -1 if acc == "b" else 0)) % 12
    return pc, mode in ("m", "min", "minor")


def test_given_key_spellings(spark):
    # Key spellings made up for the test, including ones that must not parse.
    texts = ["Am", "A minor", "Ebmin", "Fsm", " F ", "c", "H", "0", "Dmaj", "Bb", "bm", "C#m", "Cs", "Gb",
             "E MINOR", "AM", "Ab major", "x", "", None, "Fb", "B#", "Cmm"]
    df = spark.createDataFrame([(t,) for t in texts], "k string")
    got = [None if r[0] is None else (r[0]["tonic"], r[0]["is_minor"])
           for r in df.select(mu.given_key("k")).collect()]
    assert got == [_given(t) for t in texts]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_key_agreement_matches_rules(spark, data_root, folder_name):
    from harmony_rules import NAMES
    folder = f"{data_root}/{folder_name}"
    rows = spark.read.parquet(f"{folder}/songs.parquet").select("main_genre", "chords", "song_key").collect()
    want = {}
    for r in rows:
        g = _given(r["song_key"])
        if g is None:
            continue
        name, est_minor = estimate(r["chords"])
        est = (NAMES.index(name.rstrip("m")), est_minor)
        rel = (g[0] + (9 if not g[1] else 3)) % 12, not g[1]
        n, s, rl = want.get(r["main_genre"], (0, 0, 0))
        want[r["main_genre"]] = (n + 1, s + (est == g), rl + (est == rel))
    got = {r["main_genre"]: (r["keyed_songs"], r["same_key"], r["relative_key"])
           for r in harmony.key_agreement(spark, folder).collect()}
    assert got == want and want
