"""The linkage cascade against a brute-force Python version that compares every pair."""

import re
import unicodedata

import pytest
from pyspark.sql import functions as F

from cadenza.operators import linkage as lk
from cadenza.operators.similarity import best_match, lcs_length
from cadenza.plans import linkage, tables


def _key(text):
    s = "" if text is None else str(text)
    s = unicodedata.normalize("NFKD", s).encode("ascii", "ignore").decode("ascii")
    return re.sub(r"[^\w\s]", "", s).strip().lower()


def _form(key):
    return " ".join(sorted(w for w in re.split(r"[^a-z0-9]+", key.lower()) if w))


def _score(a, b):
    a, b = _form(a), _form(b)
    if not a and not b:
        return 0.0
    return 200.0 * lcs_length(a, b) / (len(a) + len(b))


def _lcs_slow(a, b):
    m = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i in range(len(a)):
        for j in range(len(b)):
            m[i + 1][j + 1] = m[i][j] + 1 if a[i] == b[j] else max(m[i][j + 1], m[i + 1][j])
    return m[-1][-1]


def test_bit_parallel_lcs():
    import random
    rnd = random.Random(7)
    for _ in range(500):
        a = "".join(rnd.choice("abc ") for _ in range(rnd.randint(0, 30)))
        b = "".join(rnd.choice("abc ") for _ in range(rnd.randint(0, 30)))
        assert lcs_length(a, b) == _lcs_slow(a, b)
    assert abs(_score("abcdefgh", "abcdefhg") - 87.5) < 1e-9


def brute_force_link(songs, lyrics, t_artist=85, t_title=85):
    """Every song against every lyrics key, exactly as the rules state."""
    best = {}
    first = {}
    for r in sorted(lyrics, key=lambda r: r["row_no"]):
        a, t = _key(r["artist"]), _key(r["title"])
        if not a or not t:
            continue
        best[(a, t)] = r["lyrics"]
        first.setdefault((a, t), r["row_no"])
    artists = sorted({a for a, _ in best})
    titles = {}
    for (a, t), fr in sorted(first.items(), key=lambda kv: kv[1]):
        titles.setdefault(a, []).append(t)
    out = {}
    for s in songs:
        a, t = _key(s["artist_name"]), _key(s["song_title"])
        if (a, t) in best:
            out[s["id"]] = (best[(a, t)], "exact", None, None)
            continue
        if not a or not _form(a):
            out[s["id"]] = (None, "none", None, None)
            continue
        sc = [(_score(a, c), c) for c in artists]
        top = max(sc, key=lambda x: (x[0], [-ord(ch) for ch in x[1]]), default=(0, None))
        cands = [c for s_, c in sc if s_ == top[0]]
        if top[0] < t_artist:
            out[s["id"]] = (None, "none", None, None)
            continue
        ba = min(cands)
        if not t or not _form(t):
            out[s["id"]] = (None, "none", top[0], None)
            continue
        ts = [(_score(t, c), i, c) for i, c in enumerate(titles[ba])]
        bs = max(x[0] for x in ts)
        if bs < t_title:
            out[s["id"]] = (None, "none", top[0], None)
            continue
        bt = min((i, c) for s_, i, c in ts if s_ == bs)[1]
        out[s["id"]] = (best[(ba, bt)], "fuzzy", top[0], bs)
    return out


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_link_lyrics_equals_brute_force(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    named = tables.named_songs(spark, folder).select("id", "artist_name", "song_title").collect()
    lyr = spark.read.parquet(f"{folder}/lyrics.parquet").collect()
    want = brute_force_link(named, lyr)
    got = {r["id"]: (r["lyrics"], r["match_type"],
                     None if r["artist_score"] is None else round(r["artist_score"], 9),
                     None if r["title_score"] is None else round(r["title_score"], 9))
           for r in linkage.link_lyrics(spark, folder).collect()}
    want = {k: (v[0], v[1], None if v[2] is None else round(v[2], 9), None if v[3] is None else round(v[3], 9))
            for k, v in want.items()}
    assert len(got) == len(named)
    diff = [(k, got[k], want[k]) for k in want if got[k] != want[k]]
    assert not diff[:5]


def test_fuzzy_join_equals_brute_force_on_planted_names(spark):
    # Names made up for the test: near misses, swapped words, short keys and ties.
    import random
    rnd = random.Random(3)
    words = ["ash", "lumen", "harbor", "ko", "nel", "vo", "drador", "sa", "quara", "x"]
    cands = sorted({" ".join(rnd.sample(words, rnd.randint(1, 3))) for _ in range(60)})
    queries = set()
    for c in cands[:40]:
        s = list(c)
        if len(s) > 3:
            i = rnd.randrange(len(s))
            s[i] = rnd.choice("aeiouz")
        queries.add("".join(s))
        queries.add(" ".join(reversed(c.split())))
    queries = sorted(queries | {"a", "ab", "zzzz"})
    for t in (85, 70, 95, 60):
        q = spark.createDataFrame([(x,) for x in queries], "artist_key string").withColumn(
            "qtext", lk.token_sort_form("artist_key"))
        c = (spark.createDataFrame([(x,) for x in cands], "best_artist string")
             .withColumn("ctext", lk.token_sort_form("best_artist")).withColumn("__tie", F.col("best_artist")))
        got = {r[0]: (r[1], round(r[2], 9)) for r in best_match(q, c, t, ["artist_key"], "best_artist", "__tie").collect()}
        want = {}
        for x in queries:
            if not _form(x):
                continue
            sc = sorted(((-_score(x, y), y) for y in cands))
            if -sc[0][0] >= t:
                want[x] = (sc[0][1], round(-sc[0][0], 9))
        assert got == want, t


def _mutate(rnd, text):
    s = list(text)
    for _ in range(rnd.randint(0, 4)):
        op = rnd.randrange(3)
        pos = rnd.randrange(len(s) + 1)
        if op == 0:
            s.insert(pos, rnd.choice("abcdeo "))
        elif op == 1 and pos < len(s):
            del s[pos]
        elif pos < len(s):
            s[pos] = rnd.choice("abcdeo ")
    return "".join(s)


@pytest.mark.parametrize("t,long_text,max_len", [(62, 128, 40), (75, 128, 40), (80, 128, 40), (85, 128, 40),
                                                (90, 128, 40), (97, 128, 40), (70, 10, 40), (85, 10, 40),
                                                (100, 10, 40), (85, 128, 220), (95, 128, 220)])
def test_blocked_fuzzy_join_equals_brute_force_on_random_edits(spark, monkeypatch, t, long_text, max_len):
    # Random strings made up for the test: each query is a candidate of its own
    # block with up to four random edits, so scores fall on both sides of t.
    # A small long-text bound sends most pairs through the length-band join.
    import random
    from cadenza.operators import similarity
    monkeypatch.setattr(similarity, "LONG_TEXT", long_text)
    rnd = random.Random(t * 1000 + long_text + max_len)
    cands, queries = [], []
    for blk in ["b1", "b2", "b3"]:
        texts = {"".join(rnd.choice("abcdeo ") for _ in range(rnd.randint(1, max_len))) for _ in range(25)}
        for i, x in enumerate(sorted(texts)):
            cands.append((blk, x, i))
            queries.append((blk, _mutate(rnd, x)))
    queries = sorted(set(queries))
    q = spark.createDataFrame(queries, "blk string, key string").withColumn("qtext", lk.token_sort_form("key"))
    c = spark.createDataFrame(cands, "blk string, cand string, tie int").withColumn(
        "ctext", lk.token_sort_form("cand"))
    got = {(r["key"], r["blk"]): (r["cand"], round(r["score"], 9))
           for r in best_match(q, c, t, ["key", "blk"], "cand", "tie", block=["blk"]).collect()}
    want = {}
    for blk, x in queries:
        if not _form(x):
            continue
        scored = sorted((-_score(x, y), tie, y) for b, y, tie in cands if b == blk and _form(y))
        if scored and -scored[0][0] >= t:
            want[(x, blk)] = (scored[0][2], round(-scored[0][0], 9))
    assert got == want


def test_fuzzy_join_deals_names_in_parts_of_bounded_size(spark, monkeypatch):
    # Names made up for the test: one large block, many small ones, and a long text in place of a title.
    import random
    from cadenza.operators import similarity
    monkeypatch.setattr(similarity, "PART", 100)
    rnd = random.Random(5)
    names = sorted({"".join(rnd.choice("abcdeo ") for _ in range(rnd.randint(4, 12))).strip() for _ in range(400)})
    cands = [("large" if i % 4 else f"b{i}", x, i) for i, x in enumerate(names)] + [("large", "abc " * 5000, 999)]
    queries = sorted({(b, _mutate(rnd, x)) for b, x, i in cands if i != 999})
    q = spark.createDataFrame(queries, "blk string, key string").withColumn("qtext", lk.token_sort_form("key"))
    c = spark.createDataFrame(cands, "blk string, cand string, tie int").withColumn("ctext", lk.token_sort_form("cand"))
    sides = similarity.dealt_in_parts(*(x.select(F.col("blk").alias("block"), text) for x, text in ((q, "key"), (c, "cand"))))
    for side, rows in zip(sides, (len(queries), len(cands))):
        assert side.count() <= 4 * rows  # copies for the parts of the other side, none for pieces of a name
        assert side.groupBy("part").count().agg(F.max("count")).first()[0] <= 150
    got = {(r["key"], r["blk"]): (r["cand"], round(r["score"], 9))
           for r in best_match(q, c, 80, ["key", "blk"], "cand", "tie", block=["blk"]).collect()}
    want = {}
    for blk, x in queries:
        scored = sorted((-_score(x, y), tie, y) for b, y, tie in cands if b == blk and tie != 999 and _form(x) and _form(y))
        if scored and -scored[0][0] >= 80:
            want[(x, blk)] = (scored[0][2], round(-scored[0][0], 9))
    assert got == want


def test_names_of_one_large_block_are_shared_out_over_tasks(spark, monkeypatch):
    from cadenza.operators import similarity
    monkeypatch.setattr(similarity, "WORTH", 10_000)
    monkeypatch.setattr(similarity, "PART", 1_000)
    names = spark.range(900).select(F.lit("one").alias("block"), F.col("id").cast("string").alias("text"))
    q, c = (x.groupBy("part").count().withColumnRenamed("count", n) for x, n in zip(
        similarity.dealt_in_parts(names, names.limit(300)), "qc"))
    tasks = q.join(c, "part").select(F.col("q") * F.col("c")).collect()
    assert sum(x[0] for x in tasks) == 900 * 300  # each pair in one task
    assert max(x[0] for x in tasks) < 900 * 300 / 8
    # Pieces of full size: rows are copied less than for tasks of equal work.
    assert similarity.cuts(3_000, 2_000, 10 ** 9) == (3, 2)


def test_rates_by_language_compare_artists_and_titles_once(spark, sf001):
    plan = linkage.link_rate_by_language(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("FlatMapCoGroupsInArrow") == 1  # the titles; the artists are saved before


def test_dedup_and_index(spark, odd):
    lyr = spark.read.parquet(f"{odd}/lyrics.parquet").collect()
    last, first = {}, {}
    for r in sorted(lyr, key=lambda r: r["row_no"]):
        k = (_key(r["artist"]), _key(r["title"]))
        if k[0] and k[1]:
            last[k] = (r["row_no"], r["lyrics"])
            first.setdefault(k, r["row_no"])
    got = {(r["artist_key"], r["title_key"]): (r["row_no"], r["first_row_no"], r["lyrics"])
           for r in linkage.lyrics_dedup(spark, odd).collect()}
    assert got == {k: (v[0], first[k], v[1]) for k, v in last.items()}
    idx = {r["artist_key"]: list(r["titles"]) for r in linkage.artist_title_index(spark, odd).collect()}
    want = {}
    for k, fr in sorted(first.items(), key=lambda kv: kv[1]):
        want.setdefault(k[0], []).append(k[1])
    assert idx == want


def test_match_stats_add_up(spark, sf001):
    rows = {r["category"]: r for r in linkage.match_stats(spark, sf001).collect()}
    assert rows["exact"]["songs"] + rows["fuzzy"]["songs"] == rows["matched"]["songs"]
    assert rows["matched"]["songs"] + rows["none"]["songs"] == rows["total"]["songs"]
    assert rows["total"]["percent"] == 100.0


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_link_rate_by_language_equals_one_linkage_per_language(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    named = tables.named_songs(spark, folder).select("id", "artist_name", "song_title")
    lyr = spark.read.parquet(f"{folder}/lyrics.parquet")
    langs = sorted(r[0] for r in lyr.select("language_cld3").distinct().collect() if r[0] is not None)
    want = {}
    for lang in langs:
        linked = lk.link_lyrics(named, lyr, 85, 85, [lang]).linked.collect()
        exact = sum(r["match_type"] == "exact" for r in linked)
        fuzzy = sum(r["match_type"] == "fuzzy" for r in linked)
        want[lang] = (exact, fuzzy, round(100.0 * (exact + fuzzy) / len(linked), 9) if linked else 0.0)
    got = {r["language"]: (r["exact"], r["fuzzy"], round(r["matched_percent"], 9))
           for r in linkage.link_rate_by_language(spark, folder).collect()}
    assert got == want
    assert any(v[1] > 0 for v in want.values()) or folder_name == "odd"


@pytest.mark.parametrize("partitions", [1, 3, 16])
def test_running_max_before_equals_a_scan(spark, partitions):
    # Values made up for the test: shuffled keys, repeated values and nulls.
    import random
    from cadenza.operators.common import running_max_before
    rnd = random.Random(partitions)
    keys = rnd.sample(range(10_000), 500)
    rows = [(k, None if rnd.random() < 0.1 else rnd.randint(0, 50)) for k in keys]
    df = spark.createDataFrame(rows, "k long, v int")
    got = {r["k"]: r["m"] for r in running_max_before(df, "k", "v", "m", partitions).collect()}
    want, best = {}, None
    for k, v in sorted(rows):
        want[k] = best
        if v is not None:
            best = v if best is None else max(best, v)
    assert got == want


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_late_scrapes_equals_a_scan(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    rows = sorted(spark.read.parquet(f"{folder}/lyrics.parquet").select("row_no", "scraped_at").collect())
    want, best = {}, None
    for r in rows:
        day = r["scraped_at"].date()
        n, late, lag = want.get(day, (0, 0, None))
        if best is not None and r["scraped_at"] < best:
            late += 1
            d = (best - r["scraped_at"]).total_seconds()
            lag = d if lag is None else max(lag, d)
        want[day] = (n + 1, late, lag)
        best = r["scraped_at"] if best is None else max(best, r["scraped_at"])
    got = {r["day"]: (r["rows"], r["late_rows"], r["max_lag_seconds"])
           for r in linkage.late_scrapes(spark, folder).collect()}
    assert got.keys() == want.keys()
    for day, (n, late, lag) in want.items():
        assert got[day][:2] == (n, late)
        assert (lag is None and got[day][2] is None) or abs(got[day][2] - lag) < 1e-6
    assert sum(v[1] for v in want.values()) > 0


def test_threshold_sweep_equals_one_linkage_per_threshold(spark, sf001):
    named = tables.named_songs(spark, sf001)
    lyr = spark.read.parquet(f"{sf001}/lyrics.parquet")
    got = {r["threshold"]: (r["exact"], r["fuzzy"], r["unmatched"])
           for r in lk.threshold_sweep(named, lyr, (70, 80, 85, 95)).collect()}
    for t in (70, 80, 85, 95):
        rows = lk.link_lyrics(named, lyr, t, t).linked.select("match_type").collect()
        want = tuple(sum(r[0] == m for r in rows) for m in ("exact", "fuzzy", "none"))
        assert got[float(t)] == want, t
    assert got[70.0][1] >= got[95.0][1]
