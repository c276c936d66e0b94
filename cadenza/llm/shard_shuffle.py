"""Sharding in random order: a two-pass external shuffle into shards of equal row counts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .common import Scratch, free_name, partitions_for

ROWS_OUT = 1024


def write_shards(docs: DataFrame, shards: int, seed: int = 0, doc_id: str = "doc_id", text: str = "text",
                 bucket_bytes: int = 24 << 20) -> tuple[DataFrame, str, str]:
    """Shuffle all rows of ``docs`` and write them as ``shards`` folders of Parquet files.

    Pass one scatters the rows uniformly over buckets of about
    ``bucket_bytes`` by a seeded hash of id and text.  Pass two shuffles
    each bucket in memory (Fisher-Yates) and writes it.  Buckets laid end to
    end are a uniform random order of all rows; each shard is an equal piece
    of it, so row counts differ by one at most.  The order depends on seed and
    rows only, so a task that runs again gives the same rows.

    Returns the written table and the names of its two added columns, shard
    (from 0) and slot (place in the shard, gapless from 0).  They are named
    ``shard`` and ``slot``, with underscores appended where ``docs`` has such a
    column.  All columns and nulls are kept; an empty table gives no shard.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "shards")
    shard, slot = free_name(docs, "shard"), free_name(docs, "slot")
    key, bucket = free_name(docs, "shuffle_key"), free_name(docs, "bucket")
    keyed = docs.withColumn(key, F.xxhash64(F.lit(seed), F.col(f"`{doc_id}`"), F.col(f"`{text}`")))
    size = docs.agg(F.coalesce(F.sum(F.octet_length(F.col(f"`{text}`"))), F.lit(0)) + 64 * F.count("*")).first()[0]
    n = partitions_for(spark, size, bucket_bytes)
    bucketed = keyed.withColumn(bucket, F.pmod(F.col(key), F.lit(n)).cast("int"))
    counts = np.zeros(n + 1, np.int64)
    for r in bucketed.groupBy(bucket).count().collect():  # one number a bucket
        counts[r[0] + 1] = r[1]
    starts = np.cumsum(counts)
    schema = T.StructType([*docs.schema.fields, T.StructField(shard, T.IntegerType()),
                           T.StructField(slot, T.LongType())])
    shuffled = (bucketed.repartitionById(n, F.col(bucket))
                .mapInArrow(shuffle_bucket(starts, shards, seed, key, bucket, shard, slot), schema))
    return scratch.save(shuffled, "table", [shard]), shard, slot


def shuffle_bucket(starts: np.ndarray, shards: int, seed: int, key: str, bucket: str, shard: str, slot: str):
    """Shuffles the rows of one bucket and numbers them in the order of the whole table."""
    total = int(starts[-1])

    def shuffle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        table = pa.Table.from_batches(held)
        number = table.column(bucket)[0].as_py()
        order = np.argsort(table.column(key).to_numpy(), kind="stable")  # as rows arrive in any order
        np.random.default_rng([seed, number]).shuffle(order)
        table = table.drop_columns([key, bucket])
        places = starts[number] + np.arange(len(order))
        shard_of = places * shards // total
        first = -(-shard_of * total // shards)
        for i in range(0, len(order), ROWS_OUT):
            part = table.take(pa.array(order[i:i + ROWS_OUT]))
            part = part.append_column(shard, pa.array(shard_of[i:i + ROWS_OUT].astype(np.int32)))
            part = part.append_column(slot, pa.array((places - first)[i:i + ROWS_OUT]))
            yield from part.combine_chunks().to_batches()
    return shuffle
