"""Removing passages of words that occur earlier in the corpus, level by level: only windows that
repeat at one length are extended to twice that length."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .anchors import (LAST_ID, anchor_of_each, as_places, covered, decided_places, ordered_rows, parts,
                      repeated_anchors, sent, with_places)
from .common import Scratch, as_bytes, partitions_for, text_rows
from .shingles import windows, word_hashes

BUCKET_BYTES = 24 << 20


def later_than_first(keys: np.ndarray, ids: np.ndarray,
                     places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order by key, id and place; which rows come first with their key; which come later."""
    order = np.lexsort((places, ids, keys))
    keys, ids, places = keys[order], ids[order], places[order]
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    first = np.maximum.accumulate(np.where(new, np.arange(len(keys)), 0))
    later = (ids != ids[first]) | (places != places[first])
    return order, ~later, later


def repeated_windows(texts: DataFrame, scratch: Scratch, length: int, buckets: int) -> DataFrame:
    """(doc_id, places): starts of the windows of ``length`` words that also start earlier.

    The first level compares windows of half the length, one of each passage;
    the second extends those that repeat to the full length.
    """
    half = length // 2

    def halves(text: bytes) -> tuple[np.ndarray, np.ndarray]:
        short = windows(word_hashes(text), half)
        places = np.unique(anchor_of_each(short, length - half + 1))
        return short[places], places

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches):
            found = []
            for text, lists in zip(as_bytes(part.column(1)), part.column(2).to_pylist(), strict=True):
                words = word_hashes(text)
                short = windows(words, half)
                anchor = anchor_of_each(short, length - half + 1)
                starts = np.flatnonzero(np.isin(anchor, as_places(lists)))
                found.append((windows(words, length)[starts], starts, short[anchor[starts]]))
            yield sent(found, part, buckets, later_than_first)

    anchors = scratch.save(repeated_anchors(texts, halves, buckets), "anchors")
    candidates = with_places(texts, anchors, "inner")
    repeats = scratch.save(decided_places(candidates, extend, buckets, later_than_first), "repeats")
    scratch.drop("anchors")
    return repeats


def without_repeated_passages(docs: DataFrame, length: int = 20, doc_id: str = "doc_id",
                              text: str = "text") -> DataFrame:
    """Each document without the words that lie in a repeated window of ``length`` words.

    A window is repeated when the same words also start earlier: in a document
    with a smaller id, or earlier in the same one.  Returns doc_id, n_words,
    n_removed and text, the words left joined by single spaces.  Words are
    runs of anything but ASCII white space; null, empty and blank texts have none.
    Null ids come last.  Rows that share an id lose words at the same places.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "passages")
    texts = ordered_rows(text_rows(docs, doc_id, text))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    repeats = repeated_windows(texts, scratch, length, partitions_for(spark, size, BUCKET_BYTES))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = {"n_words": [], "n_removed": [], "text": []}
            for value, lists in zip(as_bytes(batch.column(1)), batch.column(2).to_pylist(), strict=True):
                words = value.split()
                gone = covered(len(words), as_places(lists), length)
                rows["n_words"].append(len(words))
                rows["n_removed"].append(int(gone.sum()))
                left = words if not gone.any() else [words[i] for i in np.flatnonzero(~gone)]
                rows["text"].append(b" ".join(left).decode())
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column(0)} | {
                k: pa.array(v, pa.string() if k == "text" else pa.int64()) for k, v in rows.items()})

    return (with_places(texts, repeats, "left")
            .mapInArrow(cut, "doc_id bigint, n_words bigint, n_removed bigint, text string")
            .withColumn("doc_id", F.nullif("doc_id", F.lit(LAST_ID))))
