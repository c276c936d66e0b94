"""Removing byte strings that occur earlier in the corpus, by suffix sorting in key ranges."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .anchors import (DECIDED, LAST_ID, anchor_of_each, as_places, covered, gathered, ordered_rows, parts,
                      repeated_anchors, to_documents, with_places)
from .common import Scratch, as_bytes, partitions_for, text_rows
from .shingles import FACTOR, mix

BUCKET_BYTES = 24 << 20
LEAD = 16
SLICE_BYTES = 1 << 20
SEGMENT = f"{DECIDED}, doc_id bigint, start int, at int, body binary"
BYTE_VALUES = np.random.default_rng(11).integers(0, 1 << 63, 256, np.uint64)
INVERSE = np.uint64(pow(int(FACTOR), -1, 1 << 64))


def byte_grams(text: bytes, length: int) -> np.ndarray:
    """A hash of each run of ``length`` bytes, from running sums."""
    n = len(text) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    powers = np.full(len(text), FACTOR, np.uint64)
    powers[0] = 1
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(
        BYTE_VALUES[np.frombuffer(text, np.uint8)] * np.cumprod(powers), dtype=np.uint64)])
    back = np.full(n, INVERSE, np.uint64)
    back[0] = 1
    return mix((sums[length:] - sums[:n]) * np.cumprod(back))


def equal_suffixes(buffer: bytes, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``starts`` by their first ``length`` bytes; return those that tie, with group numbers.

    Multikey quicksort with eight bytes as one character: each pass sorts by
    the next character inside the groups that still tie and drops suffixes that
    have become unique.
    """
    characters = np.ndarray((len(buffer) - 7,), ">u8", buffer, strides=(1,))
    order, group = np.arange(len(starts)), np.zeros(len(starts), np.int64)
    for depth in [*range(0, length - 8, 8), length - 8]:
        key = characters[starts[order] + depth].astype(np.uint64)
        by = np.lexsort((key, group))
        order, group, key = order[by], group[by], key[by]
        new = np.ones(len(order) + 1, bool)
        new[1:-1] = (group[1:] != group[:-1]) | (key[1:] != key[:-1])
        tied = ~(new[:-1] & new[1:])
        order, group = order[tied], np.cumsum(new[:-1])[tied]
    return order, group


class Segments:
    """Stretches of text around anchors; of equal ones only the earliest is kept.

    A later copy of a whole segment repeats every window in it, so its windows are
    decided at once.
    """

    def __init__(self, length: int):
        self.length = length
        self.first: dict[tuple[int, bytes], tuple[int, int]] = {}
        self.repeats: list[tuple[int, int, int]] = []

    def add(self, doc_id: int, start: int, at: int, body: bytes) -> None:
        here, count = (doc_id, start), len(body) - self.length + 1
        known = self.first.setdefault((at, body), here)
        if known > here:
            self.first[at, body] = here
            known, here = here, known
        if known != here:
            self.repeats.append((*here, count))

    def decided(self) -> tuple[np.ndarray, np.ndarray]:
        """Documents and starts of the windows in later copies."""
        ids, starts, counts = np.array(self.repeats, np.int64).reshape(-1, 3).T
        offsets = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        return np.repeat(ids, counts), np.repeat(starts, counts) + offsets


def cut_segments(length: int, gram: int, buckets: int):
    """The stretches of each text whose windows share a repeated anchor."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches):
            found = Segments(length)
            for doc_id, text, lists in zip(part.column(0).to_pylist(), as_bytes(part.column(1)),
                                           part.column(2).to_pylist(), strict=True):
                anchor = anchor_of_each(byte_grams(text, gram), length - gram + 1)
                starts = np.flatnonzero(np.isin(anchor, as_places(lists)))
                edges = np.flatnonzero(np.diff(anchor[starts], prepend=-1, append=-1)) if len(starts) else starts
                for i, j in zip(edges[:-1], edges[1:], strict=True):
                    low, high = int(starts[i]), int(starts[j - 1])
                    found.add(doc_id, low, int(anchor[low]) - low, text[low:high + length])
            rows = [(None, None, None, i, start, at, body) for (at, body), (i, start) in found.first.items()]
            done = to_documents(*found.decided(), buckets)
            rows += [(*r, None, None, None, None) for r in zip(*(c.to_pylist() for c in done.columns), strict=True)]
            if rows:
                kinds = pa.int32(), pa.binary(), pa.binary(), pa.int64(), pa.int32(), pa.int32(), pa.binary()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)],
                    ["bucket", "ids", "places", "doc_id", "start", "at", "body"])
    return cut


def later_copies(segments: list[tuple[bytes, tuple[int, int]]], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents and starts of the windows that occur earlier in these segments, too."""
    counts = np.array([len(body) - length + 1 for body, _ in segments])
    sizes = np.array([len(body) for body, _ in segments])
    inside = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    ids, starts = (np.repeat(np.array(x), counts) for x in zip(*(here for _, here in segments), strict=True))
    starts = starts + inside
    order, group = equal_suffixes(b"".join(body for body, _ in segments),
                                  np.repeat(np.cumsum(sizes) - sizes, counts) + inside, length)
    by = np.lexsort((starts[order], ids[order], group))
    order, group = order[by], group[by]
    later = np.zeros(len(order), bool)
    later[1:] = group[1:] == group[:-1]
    return ids[order[later]], starts[order[later]]


def sort_range(length: int, gram: int, buckets: int):
    """Decides the windows of all segments in one key range."""
    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Segments(length)
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "start", "at", "body")), strict=True):
                found.add(*row)
        yield to_documents(*found.decided(), buckets)
        alike: dict[bytes, list] = {}
        for (at, body), here in found.first.items():
            alike.setdefault(body[at:at + gram], []).append((body, here))
        rest, size = [], 0
        for several in alike.values():  # equal strings have the same anchor, so slices may end between anchors
            if len(several) > 1:
                rest += several
                size += sum(len(body) for body, _ in several)
            if size >= SLICE_BYTES:
                yield to_documents(*later_copies(rest, length), buckets)
                rest, size = [], 0
        if rest:
            yield to_documents(*later_copies(rest, length), buckets)
    return sort


def without_repeated_strings(docs: DataFrame, length: int = 100, doc_id: str = "doc_id",
                             text: str = "text") -> DataFrame:
    """Each document without the bytes that lie in a string of ``length`` bytes occurring earlier.

    Earlier means in a document with a smaller id, or at an earlier start in the
    same one; strings never cross documents and are judged on the input.
    Returns doc_id, n_bytes, n_removed, n_spans (runs of removed bytes) and
    content, the bytes left (a cut may split a character).  A null text is empty;
    null ids come last; rows that share an id lose bytes at the same places.

    Only stretches around repeated anchors are sorted.  They are partitioned
    into ranges of their leading bytes, with splitters sampled by Spark.
    A splitter never separates equal leading bytes, so equal strings meet in one
    range, and a passage with very many copies arrives there once per batch.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "suffixes")
    gram = length // 3
    texts = ordered_rows(text_rows(docs, doc_id, text))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = partitions_for(spark, size, BUCKET_BYTES)

    def anchors_of(value: bytes) -> tuple[np.ndarray, np.ndarray]:
        grams = byte_grams(value, gram)
        places = np.unique(anchor_of_each(grams, length - gram + 1))
        return grams[places], places

    anchors = scratch.save(repeated_anchors(texts, anchors_of, ranges), "anchors")
    segments = scratch.save(with_places(texts, anchors, "inner")
                            .mapInArrow(cut_segments(length, gram, ranges), SEGMENT), "segments", codec="zstd")
    scratch.drop("anchors")
    leading = F.substring("body", F.col("at") + 1, F.lit(LEAD))
    ranged = segments.where("body IS NOT NULL").select("doc_id", "start", "at", "body").repartitionByRange(ranges, leading)
    sorted_out = scratch.save(ranged.mapInArrow(sort_range(length, gram, ranges), DECIDED), "sorted")
    decided = segments.where("body IS NULL").select("bucket", "ids", "places").unionByName(sorted_out)
    repeats = scratch.save(gathered(decided, ranges), "repeats")
    scratch.drop("segments", "sorted")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = {"n_bytes": [], "n_removed": [], "n_spans": [], "content": []}
            for value, lists in zip(as_bytes(batch.column(1)), batch.column(2).to_pylist(), strict=True):
                gone = covered(len(value), as_places(lists), length)
                rows["n_bytes"].append(len(value))
                rows["n_removed"].append(int(gone.sum()))
                rows["n_spans"].append(int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1)))
                rows["content"].append(np.frombuffer(value, np.uint8)[~gone].tobytes() if gone.any() else value)
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column(0)} | {
                k: pa.array(v, pa.binary() if k == "content" else pa.int64()) for k, v in rows.items()})

    return (with_places(texts, repeats, "left")
            .mapInArrow(cut, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, content binary")
            .withColumn("doc_id", F.nullif("doc_id", F.lit(LAST_ID))))
