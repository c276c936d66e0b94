"""What the corpus operators share: document rows, intermediate tables and skew-safe joins."""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ensure_package_shipped, work_dir
from ..sources.files import _fs_and_path

CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_rows(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Only the id and the text, under fixed names; a null text becomes an empty one."""
    return docs.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"),
                       F.coalesce(F.col(f"`{text}`").cast("string"), F.lit("")).alias("text"))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores appended while ``df`` already has such a column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


class Scratch:
    """Intermediate Parquet tables of one run, under the shared checkpoint folder.

    Written tables cut the lineage and outlive lost executors.  The shuffle
    files behind a table are released as soon as it is written.  ``drop``
    removes a table that this run wrote and no longer needs; what a returned
    DataFrame still reads stays until the checkpoint folder is cleared.
    """

    def __init__(self, spark: SparkSession, job: str):
        ensure_package_shipped(spark)
        self.spark, self.root = spark, work_dir(spark, job)
        self.written: set[str] = set()

    def save(self, df: DataFrame, name: str, partition_by: Iterable[str] = (), codec: str = "snappy") -> DataFrame:
        path = f"{self.root}/{name}"
        before = self.spark.conf.get(CLEANUP, "false")
        self.spark.conf.set(CLEANUP, "true")
        try:
            df.write.partitionBy(*partition_by).parquet(path, compression=codec)
        finally:
            self.spark.conf.set(CLEANUP, before)
        self.written.add(name)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        for name in self.written.intersection(names):
            fs, path = _fs_and_path(self.spark, f"{self.root}/{name}")
            fs.delete(path, True)
            self.written.discard(name)


def join_group_facts(rows: DataFrame, groups: DataFrame, key: str, size: str, total: int,
                     share: int = 1000) -> DataFrame:
    """Inner join of ``rows`` with one row of facts per ``key``, safe when one key holds most rows.

    Groups with more than ``total / share`` of all rows number fewer than
    ``share``, whatever the data, so they are broadcast and their rows stay
    where they are.  All other rows are joined by a shuffle of small groups.
    """
    limit = total // share
    hot = F.broadcast(groups.where(F.col(size) > limit))
    rest = rows.join(F.broadcast(groups.where(F.col(size) > limit).select(key)), key, "left_anti")
    return rows.join(hot, key).unionByName(rest.join(groups.where(F.col(size) <= limit), key))


def partitions_for(spark: SparkSession, size: int, target: int) -> int:
    """How many partitions of about ``target`` bytes (or rows) ``size`` needs; at least one per core."""
    return max(-(-int(size) // target), spark.sparkContext.defaultParallelism)


def as_bytes(column: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Texts of an Arrow string column as UTF-8 bytes."""
    return column.cast(pa.large_binary()).to_pylist()
