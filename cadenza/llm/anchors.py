"""Finding repeated passages without comparing every position.

Of the windows inside each passage of the wanted length, the one with the smallest
hash is its anchor.  Equal passages have equal anchors, so only anchors that occur
more than once can lie in a repeated passage, and only a fraction of all positions
are anchors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import as_bytes

DOCS = 1024
LAST_ID = (1 << 63) - 1
PLACES = "doc_id bigint, places binary"
DECIDED = "bucket int, ids binary, places binary"


def anchor_of_each(hashes: np.ndarray, span: int) -> np.ndarray:
    """For every run of ``span`` hashes the position of the smallest, the leftmost on ties."""
    if len(hashes) < span:
        return np.empty(0, np.int64)
    low = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
    reach = 1
    while reach < span:
        step = min(reach, span - reach)
        low = np.minimum(low[:-step], low[step:])
        reach += step
    return (low & np.uint64(0xFFFFFFFF)).astype(np.int64)


def ordered_rows(texts: DataFrame) -> DataFrame:
    """A null id sorts after all others."""
    return texts.withColumn("doc_id", F.coalesce("doc_id", F.lit(LAST_ID)))


def by_bucket(target: np.ndarray, *columns: np.ndarray) -> Iterator[tuple[int, list[bytes]]]:
    """The columns' values as bytes, per bucket that gets any."""
    order = np.argsort(target, kind="stable")
    columns = [c[order] for c in columns]
    found, at = np.unique(target[order], return_index=True)
    for bucket, start, end in zip(found, at, [*at[1:], len(order)][:len(at)], strict=True):
        yield int(bucket), [c[start:end].tobytes() for c in columns]


def to_documents(ids: np.ndarray, places: np.ndarray, buckets: int) -> pa.RecordBatch:
    """Places and their documents, one row per bucket of documents."""
    rows = list(by_bucket(ids % buckets, ids, places.astype(np.uint32)))
    return pa.RecordBatch.from_pydict({"bucket": pa.array([b for b, _ in rows], pa.int32()),
                                       "ids": pa.array([c[0] for _, c in rows], pa.binary()),
                                       "places": pa.array([c[1] for _, c in rows], pa.binary())})


def per_document(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document of a bucket, with all its places as 32-bit numbers."""
    held = [(np.frombuffer(i, np.int64), np.frombuffer(p, np.uint32)) for b in batches
            for i, p in zip(b.column("ids").to_pylist(), b.column("places").to_pylist(), strict=True)]
    if held:
        rows = list(by_bucket(*(np.concatenate([x[i] for x in held]) for i in (0, 0, 1))))
        yield pa.RecordBatch.from_pydict({"doc_id": pa.array([i for i, _ in rows], pa.int64()),
                                          "places": pa.array([c[1] for _, c in rows], pa.binary())})


def gathered(places: DataFrame, buckets: int) -> DataFrame:
    """(doc_id, places), one row per document, from rows of ``to_documents``."""
    return places.repartitionById(buckets, F.col("bucket")).mapInArrow(per_document, PLACES)


def several(keys: np.ndarray, ids: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order by key; which rows stand for their key; which rows share it with another."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    again = np.zeros(len(keys), bool)
    again[1:] = keys[1:] == keys[:-1]
    return order, ~again, again | np.append(again[1:], np.zeros(min(1, len(keys)), bool))


def sent(found: list[tuple[np.ndarray, ...]], part: pa.RecordBatch, buckets: int, choose: Callable) -> pa.RecordBatch:
    """What some documents send on: per bucket the rows still to be compared, and the places already decided.

    ``found`` holds (keys, places, targets) of each document.  ``choose`` orders
    rows and says which to compare further and which are decided, so that
    a key common to all documents leaves as one row.
    """
    keys, places, targets = (np.concatenate(x) for x in zip(*found, strict=True))
    ids, places = np.repeat(part.column(0).to_numpy(), [len(k) for k, *_ in found]), places.astype(np.uint32)
    order, further, decided = choose(keys, ids, places)
    further, decided = order[further], order[decided]
    target = (targets[further] >> np.uint64(32)).astype(np.int64) % buckets
    rows = [(b, False, *c) for b, c in by_bucket(target, keys[further], ids[further], places[further])]
    rows.append((int(part.column(0)[0].as_py() % buckets), True, b"", ids[decided].tobytes(),
                 places[decided].tobytes()))
    kinds = pa.int32(), pa.bool_(), pa.binary(), pa.binary(), pa.binary()
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)],
                                      ["bucket", "known", "keys", "ids", "places"])


def decided_places(rows: DataFrame, emit: Callable, buckets: int, choose: Callable) -> DataFrame:
    """(doc_id, places) that ``choose`` decides on, among the documents of a batch and then in each bucket."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, done = [], []
        for batch in batches:
            for known, keys, ids, places in zip(*(c.to_pylist() for c in batch.columns[1:]), strict=True):
                ids, places = np.frombuffer(ids, np.int64), np.frombuffer(places, np.uint32)
                if known:
                    done.append((ids, places))
                else:
                    held.append((np.frombuffer(keys, np.uint64), ids, places))
        if held:
            keys, ids, places = (np.concatenate(x) for x in zip(*held, strict=True))
            held = None
            order, _, decided = choose(keys, ids, places)
            done.append((ids[order[decided]], places[order[decided]]))
        if done:
            yield to_documents(*(np.concatenate(x) for x in zip(*done, strict=True)), buckets)

    compared = (rows.mapInArrow(emit, "bucket int, known boolean, keys binary, ids binary, places binary")
                .repartitionById(buckets, F.col("bucket")).mapInArrow(compare, DECIDED))
    return gathered(compared, buckets)


def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches of at most ``DOCS`` documents."""
    for batch in batches:
        for i in range(0, batch.num_rows, DOCS):
            yield batch.slice(i, DOCS)


def repeated_anchors(texts: DataFrame, find: Callable[[bytes], tuple[np.ndarray, np.ndarray]],
                     buckets: int) -> DataFrame:
    """(doc_id, places): the anchors whose content occurs more than once in all texts.

    ``find`` gives the hash and place of each anchor of a text.
    """
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches):
            found = [find(t) for t in as_bytes(part.column(1))]
            yield sent([(k, p, k) for k, p in found], part, buckets, several)

    return decided_places(texts, emit, buckets, several)


def with_places(texts: DataFrame, places: DataFrame, how: str) -> DataFrame:
    """Each text with its places; the texts are streamed, not sorted."""
    return texts.join(places.hint("shuffle_hash"), "doc_id", how).select("doc_id", "text", "places")


def as_places(places: bytes | None) -> np.ndarray:
    """Sorted distinct places of one document."""
    return np.unique(np.frombuffer(places or b"", np.uint32)).astype(np.int64)


def covered(size: int, starts: np.ndarray, length: int) -> np.ndarray:
    """Which of ``size`` places lie in a window of ``length`` at one of ``starts``."""
    edges = np.zeros(size + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + length, -1)
    return np.cumsum(edges[:-1]) > 0
