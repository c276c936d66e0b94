"""Harmony with corrected readings, chord runs and words of minor-key songs against plain Python."""

import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F
from cadenza.operators import harmony as hm
from cadenza.plans import harmony

from harmony_rules import roman


def respelled(chords):
    return None if chords is None else re.sub(r"([A-G])s(?!us)", r"\1#", chords)


def split(text):
    sep = "," if "," in text else "|" if "|" in text else " "
    return [t.strip() for t in text.split(sep) if t.strip()]


def test_corrected_readings(spark):
    # Progressions made up for the test.
    texts = {1: "Cs Fs Gs", 2: "C# F# G#", 3: None, 4: " ", 5: "Cmaj7 Fmaj7 G", 6: "Gb B Db Gb F#", 7: "F# B Db F# Gb",
             8: "Csus4 Cssus4 Fs/As"}
    df = spark.createDataFrame(list(texts.items()), "id long, chords string")
    got = {r["id"]: (r["estimated_key"], r["roman_chords"]) for r in hm.corrected_harmony(df).collect()}
    assert got[1] == got[2] == ("C#", "I IV V")
    assert got[3] == got[4] == ("C", "")
    assert got[5][0] == "C"
    assert got[6] == got[7]
    assert all(numerals == roman(respelled(texts[i]), key) for i, (key, numerals) in got.items())
    kept = hm.romanize_songs(df, estimate_keys=True, corrected=True)
    assert kept.columns == ["id", "chords", "estimated_key", "roman_chords"]
    assert {r["id"]: r["chords"] for r in kept.collect()} == texts


def test_chord_runs_match_plain_count(spark, sf001):
    numerals = {r["id"]: r["roman_chords"] for r in harmony.corrected_harmony(spark, sf001).collect()}
    counts = defaultdict(Counter)
    for r in spark.read.parquet(f"{sf001}/songs.parquet").select("id", "main_genre", "chords").collect():
        tokens = split(respelled(r["chords"] or ""))
        romans = split(numerals[r["id"]])
        assert len(tokens) == len(romans)
        runs = {tuple(romans[i:i + 4]) for i in range(len(tokens) - 3) if all(t[0] in "ABCDEFG" for t in tokens[i:i + 4])}
        counts[r["main_genre"]].update(runs)
    want = {(genre, rank, run, n) for genre, found in counts.items()
            for rank, (run, n) in enumerate(sorted(found.items(), key=lambda x: (-x[1], x[0]))[:10], 1)}
    got = {(r["main_genre"], r["rank"], tuple(r["numerals"]), r["songs"])
           for r in harmony.top_chord_runs(spark, sf001).collect()}
    assert got == want and want


def test_words_of_minor_songs(spark):
    # Songs and lyrics made up for the test.
    df = spark.createDataFrame([("Am Dm Em Am", "Night, night falls"), ("C F G C", "night!  sun"), ("N.C.", "night"),
                                (None, "night"), ("C", None), ("C G", "")], "chords string, lyrics string")
    got = {r["word"]: (r["songs"], r["minor_songs"], r["minor_share"]) for r in hm.minor_key_words(df).collect()}
    assert got == {"night": (2, 1, 0.5), "falls": (1, 1, 1.0), "sun": (1, 0, 0.0)}


def test_harmony_job_reads_csv(spark, sf001, tmp_path):
    from cadenza.sources.files import scan_csv, sink_csv
    songs = spark.read.parquet(f"{sf001}/songs.parquet").select("id", "chords")
    source = sink_csv(songs, f"{tmp_path}/songs-csv")
    out = scan_csv(spark, harmony.run_normalize_chords(spark, source, f"{tmp_path}/out"))
    want = hm.normalize_chords(songs)
    assert out.count() == want.count()
    named = out.where(F.col("chords").isNotNull()).select(F.col("id").cast("long"), "estimated_key")
    assert named.exceptAll(want.select("id", "estimated_key")).isEmpty()
