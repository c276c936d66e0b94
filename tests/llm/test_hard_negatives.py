"""Hard negatives against a search through all rows."""

import math
import random

from pyspark.sql import functions as F

from cadenza.llm import hard_negatives
from cadenza.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id bigint, embedding array<float>, label int, score string, anchor_id int"


def vectors(count=400, size=6, seed=3):
    """Made-up vectors around five directions, with ties, copies and rows that can't take part."""
    rng = random.Random(seed)
    middles = [[rng.gauss(0, 1) for _ in range(size)] for _ in range(5)]
    rows = [(i, [m + rng.gauss(0, 0.4) for m in middles[i % 5]], rng.choice([i % 5, i % 3]), "x", i) for i in range(count)]
    rows += [(1000 + i, [0.5] * size, i % 2, None, None) for i in range(60)]  # one frequent vector
    rows += [(2000, [0.0] * size, 1, None, 1), (2010, [1.0, 2.0], 1, None, 1), (2020, [], 2, None, 1)]
    odd = [(3000, None, 1, None, 1), (3010, [0.1] * size, None, None, 1), (3020, [0.1, None, 0.2], 1, None, 1),
           (3030, [math.nan] * size, 1, None, 1), (3040, [math.inf] * size, 1, None, 1), (None, [0.1] * size, 1, None, 1)]
    return rows, odd


def plain(rows, is_anchor, positives=5, negatives=3):
    whole = {i: ([math.floor(256 * x) for x in v], label) for i, v, label, *_ in rows}
    found = set()
    for a in filter(is_anchor, whole):
        scores = [(-sum(x * y for x, y in zip(whole[a][0], v)), i, label) for i, (v, label) in whole.items() if i != a]
        scores.sort()
        for p, positive, _ in [s for s in scores if s[2] == whole[a][1]][:positives]:
            hard = [s for s in scores if s[2] != whole[a][1] and -50 * p <= -100 * s[0] <= -95 * p][:negatives]
            found |= {(a, positive, rank, i, -p, -n) for rank, (n, i, _) in enumerate(hard, 1)}
    return found


def check(spark, rows, odd):
    df = spark.createDataFrame(rows + odd + rows[:7], SCHEMA).repartition(5)
    rows = [(r.vec_id, r.embedding, r.label) for r in df.where(F.col("vec_id") < 3000).collect()]  # as the table holds them
    got = mine_hard_negatives(df, F.col("id") % 10 == 0).collect()
    assert len(got) == len(set(map(tuple, got)))
    assert set(map(tuple, got)) == plain(rows, lambda i: i % 10 == 0)
    assert got


def test_same_as_a_search_through_all_rows(spark):
    check(spark, *vectors())


def test_many_waves_small_clusters_and_short_steps(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "WAVE_VALUES", 100)
    rows, odd = vectors(150)
    check(spark, rows, odd)


def test_walks_end_early():
    """Members of a tight cluster must not score rows that point elsewhere."""
    import numpy as np
    rng = np.random.default_rng(1)
    near, away = (np.round(256 * (rng.normal(0, 0.01, (n, 8)) + side)) for n, side in ((600, 1), (5000, [1, -1] * 4)))
    cluster = hard_negatives.Cluster(np.arange(4), np.zeros(4, int), near[:4], np.full((4, 1), hard_negatives.NONE + 1),
                                     np.full((4, 1), np.iinfo(np.int64).max))
    cluster.start(3)
    taken = []
    cluster.take = lambda active, part, scores, ids, take=cluster.take: (taken.append(scores.shape), take(active, part, scores, ids))
    cluster.walk(hard_negatives.Rows(np.arange(5600), np.zeros(5600, int), np.concatenate([near, away])), True)
    assert len(taken) <= 2


def test_nothing_to_mine(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert mine_hard_negatives(empty, F.lit(True)).collect() == []
    alone = spark.createDataFrame([(10, [1.0], 1, None, None)], SCHEMA)
    assert mine_hard_negatives(alone, F.lit(True)).collect() == []
