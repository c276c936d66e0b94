"""Hard negatives: rows of another label that score almost as high against an anchor as its positives.

Training pairs for an embedding model need negatives that are hard, yet not
so close that they are probably positives with a wrong label.  Scores are
exact integer inner products of the quantised vectors.

Anchors are clustered by direction.  No member of a cluster whose widest angle
to the centre is ``w`` scores more than ``|anchor| |row| cos(max(0, a - w))``
against a row at the angle ``a`` to the centre (Abuzaid, Sethi, Bailis and
Zaharia, "To Index or Not to Index: Optimizing Exact Maximum Inner Product
Search").  So each cluster sorts the rows by that bound once, and every member
walks the same list until no later row can enter its result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.common import spread
from .common import Scratch

WAVE_VALUES = 1 << 21  # vector components of the anchors that every task holds at a time
MEMBERS = 128          # anchors of a cluster, on average
STEP = 512             # rows of a list that are scored at a time
NONE = np.iinfo(np.int64).min


@dataclass
class Cluster:
    """Anchors that share one sorted list, and the best rows that each has found so far.

    An anchor has one or more ranges of scores; ``best`` and ``found`` hold the
    scores and ids of the best rows of each anchor and range.
    """
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    low: np.ndarray   # (anchors, ranges)
    high: np.ndarray

    def __post_init__(self):
        self.lengths = np.linalg.norm(self.vectors, axis=1)
        units = unit(self.vectors, self.lengths)
        self.centre = units.sum(axis=0)
        self.centre /= np.linalg.norm(self.centre) or 1.0
        angles = np.arccos(np.clip(units @ self.centre, -1, 1))
        self.width = angles[self.lengths > 0].max(initial=0.0)

    def start(self, keep: int) -> None:
        self.best = np.full((*self.low.shape, keep), NONE)
        self.found = np.full((*self.low.shape, keep), NONE)

    def walk(self, rows: Rows, same_label: bool) -> None:
        """Take in the rows that belong to the best ones of any member."""
        away = np.arccos(np.clip(unit(rows.vectors, rows.lengths) @ self.centre, -1, 1))
        bound = rows.lengths * (np.cos(np.maximum(0.0, away - self.width)) + 1e-7)  # the excess covers rounding
        listed = np.argsort(-bound)
        for at in range(0, len(listed), STEP):
            some = listed[at:at + STEP]
            least = np.maximum(self.best[:, :, -1], self.low)
            active = np.flatnonzero((least <= (self.lengths * bound[some[0]])[:, None] + 1e-6).any(axis=1))
            if not len(active):
                break
            fits = (self.labels[active][:, None] == rows.labels[some]) == same_label
            fits &= self.ids[active][:, None] != rows.ids[some]
            scores = np.where(fits, inner_products(self.vectors[active], rows.vectors[some]), NONE)
            for part in range(self.low.shape[1]):
                self.take(active, part, scores, rows.ids[some])

    def take(self, active: np.ndarray, part: int, scores: np.ndarray, ids: np.ndarray) -> None:
        """Merge new scores into the best of one range; equal scores go by the smaller id, a repeated row counts once."""
        keep = self.best.shape[2]
        least = np.maximum(self.best[active, part, -1], self.low[active, part])
        scores = np.where((scores >= least[:, None]) & (scores <= self.high[active, part][:, None]), scores, NONE)
        fits = scores != NONE
        if keep < scores.shape[1]:
            fits &= scores >= np.partition(scores, -keep, axis=1)[:, -keep, None]
        who, which = np.nonzero(fits)
        if not len(who):
            return
        changed = np.unique(who)
        who = np.concatenate([who, np.repeat(changed, keep)])
        score = np.concatenate([scores[fits], self.best[active[changed], part].ravel()])
        found = np.concatenate([ids[which], self.found[active[changed], part].ravel()])
        order = np.lexsort((found, ~score, who))
        who, score, found = who[order], score[order], found[order]
        again = (np.diff(who, prepend=-1) == 0) & (np.diff(found, prepend=0) == 0) & (np.diff(score, prepend=0) == 0)
        again &= score != NONE
        who, score, found = who[~again], score[~again], found[~again]
        place = np.arange(len(who)) - np.searchsorted(who, who)
        first = place < keep
        self.best[active[changed], part] = NONE
        self.best[active[who[first]], part, place[first]] = score[first]
        self.found[active[who[first]], part, place[first]] = found[first]


@dataclass
class Rows:
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray

    def __post_init__(self):
        self.lengths = np.linalg.norm(self.vectors, axis=1)


def unit(vectors: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return vectors / np.where(lengths > 0, lengths, 1.0)[:, None]


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers, in floating point where that is exact."""
    if abs(a).max(initial=0) * abs(b).max(initial=0) * a.shape[1] < 1 << 53:
        return (a @ b.T).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64).T


def read_rows(batch: pa.RecordBatch | pa.Table, size: int | None = None) -> Rows:
    """Ids, labels and quantised vectors; vectors are cut or filled up with zeros to ``size`` components."""
    lists = batch.column("vector")
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    size = int(sizes.max(initial=0)) if size is None else size
    place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    vectors = np.zeros((len(sizes), size))
    inside = place < size
    vectors[np.repeat(np.arange(len(sizes)), sizes)[inside], place[inside]] = lists.flatten().to_numpy()[inside]
    ids, labels = (batch.column(c).to_numpy() for c in ("id", "label"))
    if len(np.unique(ids)) < len(ids):
        once = np.unique(np.column_stack([ids, labels, vectors]), axis=0, return_index=True)[1]
        ids, labels, vectors = ids[once], labels[once], vectors[once]
    return Rows(ids, labels, vectors)


def clustered(vectors: np.ndarray, rounds: int = 4) -> list[np.ndarray]:
    """Positions of the vectors, grouped by direction (spherical k-means from evenly spread starting points)."""
    units = unit(vectors, np.linalg.norm(vectors, axis=1))
    centres = units[::MEMBERS].copy()
    for _ in range(rounds):
        nearest = np.argmax(units @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, units)
        lengths = np.linalg.norm(sums, axis=1)
        centres = np.where(lengths[:, None] > 0, unit(sums, lengths), centres)
    nearest = np.argmax(units @ centres.T, axis=1)
    return [np.flatnonzero(nearest == c) for c in np.unique(nearest)]


def best_rows(rows: DataFrame, clusters: list[Cluster], keep: int, same_label: bool) -> DataFrame:
    """(anchor_id, part, place, id, score): the best ``keep`` rows of each anchor and range, over all tasks."""
    sent = rows.sparkSession.sparkContext.broadcast(clusters)
    size = clusters[0].vectors.shape[1]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = sent.value
        for cluster in own:
            cluster.start(keep)
        for batch in batches:
            if batch.num_rows:
                block = read_rows(batch, size)
                for cluster in own:
                    cluster.walk(block, same_label)
        for cluster in own:
            who, part, place = np.nonzero(cluster.best != NONE)
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (cluster.ids[who], part, cluster.found[who, part, place],
                                       cluster.best[who, part, place])], ["anchor_id", "part", "id", "score"])

    found = rows.mapInArrow(search, "anchor_id bigint, part bigint, id bigint, score bigint").distinct()
    best_first = Window.partitionBy("anchor_id", "part").orderBy(F.desc("score"), "id")
    return found.withColumn("place", F.row_number().over(best_first)).where(F.col("place") <= keep)


def quantised(vectors: DataFrame, vec_id: str, vector: str, label: str, scale: int) -> DataFrame:
    """Usable rows as (id, label, vector of whole numbers in floating point)."""
    def usable(x: Column) -> Column:
        return F.coalesce(F.abs(x) < float("inf"), F.lit(False))  # not a number counts as larger than all numbers

    values = F.col(f"`{vector}`").cast("array<double>")
    return (vectors.select(F.col(f"`{vec_id}`").cast("long").alias("id"), F.col(f"`{label}`").cast("long").alias("label"),
                           values.alias("vector"))
            .where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.forall("vector", usable))
            .withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale).cast("double"))))


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, vec_id: str = "vec_id", vector: str = "embedding",
                        label: str = "label", positives: int = 5, negatives: int = 3,
                        percent: tuple[int, int] = (50, 95), scale: int = 256) -> DataFrame:
    """The hardest usable negatives of each anchor and positive.

    ``is_anchor`` is a condition on the id, under the name ``id``.  An anchor's
    positives are the ``positives`` other rows of its label with the highest
    scores.  For each of them the result has the ``negatives`` best rows of
    other labels whose score is between the two ``percent`` of the positive's.
    Equal scores go by the smaller id.

    Returns anchor_id, positive_id, rank, negative_id, positive_score and
    negative_score.  Pairs without such a negative have no row, so an empty table
    gives an empty result.  Rows with a null id, label, vector or component, or a
    component that is not finite, take no part.  A shorter vector counts as
    ended by zeros.  Ids are expected once: a row never meets its own id, copies
    of a row count once, and of anchors with one id that with the smallest label
    and vector is searched for.  Other columns play no part.  Scores must fit into a long.

    Anchors are taken in waves of bounded size.  Every wave reads all rows twice,
    once for the positives and once for the negatives.
    """
    spark = vectors.sparkSession
    scratch = Scratch(spark, "hard-negatives")
    rows = quantised(vectors, vec_id, vector, label, scale)
    anchors = rows.where(is_anchor).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row"))
    anchors = scratch.save(anchors.select("id", "row.*"), "anchors")
    values = anchors.agg(F.sum(F.greatest(F.size("vector"), F.lit(1)))).first()[0] or 0
    waves = -(-values // WAVE_VALUES)
    rows = spread(rows)
    tables = []
    for wave in range(waves):
        some = read_rows(anchors.where(F.pmod(F.xxhash64("id"), F.lit(waves)) == wave).toArrow())
        if not len(some.ids):
            continue
        groups = clustered(some.vectors)

        def searched(low: np.ndarray, high: np.ndarray, keep: int, same_label: bool) -> DataFrame:
            clusters = [Cluster(some.ids[g], some.labels[g], some.vectors[g], low[g], high[g]) for g in groups]
            return best_rows(rows, clusters, keep, same_label)

        whole = np.full((len(some.ids), 1), NONE + 1)
        near = scratch.save(searched(whole, -whole, positives, True).select(
            "anchor_id", F.col("place").alias("part"), F.col("id").alias("positive_id"),
            F.col("score").alias("positive_score")), f"positives-{wave}")
        hits = near.select("anchor_id", F.col("part") - 1, "positive_score").toArrow()
        who, part, score = (column.to_numpy() for column in hits.columns)
        order = np.argsort(some.ids)
        who = order[np.searchsorted(some.ids, who, sorter=order)]
        low, high = (np.full((len(some.ids), positives), x) for x in (1, 0))  # an empty range where a positive is missing
        low[who, part], high[who, part] = -(-percent[0] * score // 100), percent[1] * score // 100
        hard = searched(low, high, negatives, False).withColumn("part", F.col("part") + 1)
        tables.append(scratch.save(near.join(hard, ["anchor_id", "part"]).select(
            "anchor_id", "positive_id", F.col("place").cast("int").alias("rank"), F.col("id").alias("negative_id"),
            "positive_score", F.col("score").alias("negative_score")), f"negatives-{wave}"))
    if not tables:
        return spark.createDataFrame([], "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, "
                                         "positive_score bigint, negative_score bigint")
    return reduce(DataFrame.unionByName, tables)
