"""Exact deduplication: two passes with a counting Bloom filter, so that only rows which may
repeat are shuffled."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import Scratch, free_name, join_group_facts

PROBES = 4
SLICE = 1 << 20


def normalised(text: Column) -> Column:
    """Runs of ASCII white space as one space; null as empty."""
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def slots(hashes: np.ndarray, size: int) -> np.ndarray:
    """The filter slots of each 64-bit hash, one row per probe; ``size`` is a power of two."""
    h = hashes.astype(np.int64).view(np.uint64)
    step = (h >> np.uint64(32)) | np.uint64(1)
    return np.stack([(h + np.uint64(i) * step) & np.uint64(size - 1) for i in range(PROBES)]).astype(np.int64)


def count_partition(size: int):
    """Counts, up to two, how often each slot of the filter is hit by the rows of one partition."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, np.uint8)
        for batch in batches:
            for hit in slots(batch.column(0).to_numpy(zero_copy_only=False), size):
                found, times = np.unique(hit, return_counts=True)
                counts[found] = np.minimum(counts[found] + np.minimum(times, 2), 2)
        for i in range(0, size, SLICE):
            part = counts[i:i + SLICE]
            if part.any():
                yield pa.RecordBatch.from_pydict({"slice": pa.array([i // SLICE], pa.int32()),
                                                  "counts": pa.array([part.tobytes()], pa.binary())})
    return count


def merge_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds up the counts of each slice and keeps one bit per slot: hit at least twice."""
    merged: dict[int, np.ndarray] = {}
    for batch in batches:
        for i, raw in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            part = np.frombuffer(raw, np.uint8)
            merged[i] = np.minimum(merged[i] + part, 2) if i in merged else part
    for i, part in merged.items():
        yield pa.RecordBatch.from_pydict({"slice": pa.array([i], pa.int32()),
                                          "bits": pa.array([np.packbits(part >= 2).tobytes()], pa.binary())})


def repeat_filter(hashes: DataFrame, rows: int, max_slots: int = 1 << 26):
    """First pass: a function on a hash column that is true for every hash occurring twice or more.

    ``hashes`` has one column of 64-bit hashes.  The filter takes 16 slots a
    row, at most ``max_slots`` (broadcast as one bit each, 8 MB by default).
    Beyond that size more single hashes test true, which costs shuffled rows,
    never a wrong result.
    """
    spark = hashes.sparkSession
    size = min(1 << max(int(16 * rows).bit_length(), 10), max_slots)
    workers = max(1, spark.sparkContext.defaultParallelism)
    partial = hashes.coalesce(workers).mapInArrow(count_partition(size), "slice int, counts binary")
    merged = (partial.repartitionById(max(1, size // SLICE), F.col("slice"))
              .mapInArrow(merge_slices, "slice int, bits binary"))
    bits = np.zeros(-(-size // 8), np.uint8)
    for r in merged.collect():  # max_slots bits at most
        part = np.frombuffer(r["bits"], np.uint8)
        bits[r["slice"] * SLICE // 8:][:len(part)] = part
    shared = spark.sparkContext.broadcast(bits)

    @F.pandas_udf("boolean")
    def may_repeat(h: pd.Series) -> pd.Series:
        known, found = shared.value, np.ones(len(h), bool)
        for at in slots(h.to_numpy(), size):
            found &= (known[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1 == 1
        return pd.Series(found)

    return may_repeat


def duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when they are identical after white-space runs become
    one space; a null text counts as empty.  The row with the smallest
    doc_id of equal texts is kept (null ids last; of rows that repeat with the
    same id, one).  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "exact-dedup")
    rows = scratch.save(docs.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"),
                                    F.unhex(F.sha2(normalised(F.col(f"`{text}`")), 256)).alias("sha"),
                                    F.monotonically_increasing_id().alias("row")), "hashes")
    rows = rows.withColumn("hash", F.xxhash64("sha"))
    total = rows.count()
    may_repeat = repeat_filter(rows.select("hash"), total)
    rows = rows.withColumn("again", may_repeat("hash"))
    order = F.struct(F.col("doc_id").isNull().alias("null_id"), "doc_id", "row")
    again = rows.where("again").select("doc_id", "sha", "row")
    groups = scratch.save(again.groupBy("sha").agg(F.min(order).alias("first"), F.count("*").alias("group_size")),
                          "groups")
    shown = ["doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("sha")).alias("text_sha256")]
    alone = rows.where(~F.col("again")).select(
        "doc_id", "sha", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"))
    grouped = join_group_facts(again, groups, "sha", "group_size", total).select(
        "doc_id", "sha", F.col("first.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("first.row")).alias("kept"))
    return alone.select(shown).unionByName(grouped.select(shown))


def without_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts: the smallest doc_id.

    Rows whose hash can't repeat pass straight through; the others meet the
    decisions by id and hash.  Of rows that repeat entirely, one stays.
    """
    sha, flag = free_name(docs, "text_sha"), free_name(docs, "may_repeat")
    hashed = docs.withColumn(sha, F.unhex(F.sha2(normalised(F.col(f"`{text}`")), 256)))
    scratch = Scratch(docs.sparkSession, "exact-dedup")
    hashes = scratch.save(hashed.select(F.col(f"`{doc_id}`").alias("id"), F.col(sha).alias("sha")), "hashes")
    may_repeat = repeat_filter(hashes.select(F.xxhash64("sha")), hashes.count())
    first = scratch.save(hashes.where(may_repeat(F.xxhash64("sha"))).groupBy("sha").agg(F.min("id").alias("id")), "first")
    flagged = hashed.withColumn(flag, may_repeat(F.xxhash64(sha)))
    again = flagged.where(F.col(flag)).alias("rows")
    stay = again.join(first.alias("first"), F.col(f"rows.{doc_id}").eqNullSafe(F.col("first.id"))
                      & (F.col(f"rows.{sha}") == F.col("first.sha")), "left_semi").dropDuplicates([doc_id, sha])
    return flagged.where(~F.col(flag)).unionByName(stay).drop(sha, flag)
