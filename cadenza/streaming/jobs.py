"""Stateless jobs run as Structured Streaming queries.

Key estimation with Roman numerals, lyrics match keys and section lists
depend on one row each, so they run unchanged on a stream: rows are read as
files arrive, transformed, and appended to a Parquet sink.  The sink and its
checkpoint give exactly-once output, so a query restarted from its
checkpoint writes every row once.  ``run_to_sink`` processes whatever is
available and stops (``availableNow``); a long-running deployment would use
a processing-time trigger with the same plan.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ..functions.tokens import sections
from ..operators import harmony as hm
from ..operators import linkage as lk
from ..session import ensure_package_shipped, work_dir
from ..sources.files import is_directory


def read_stream(spark: SparkSession, folder: str, pattern: str = "*.parquet",
                max_files_per_trigger: int = 1000) -> DataFrame:
    """A streaming read of the Parquet files in ``folder`` whose names match ``pattern``.

    The schema is taken from the files present when the query starts.
    """
    ensure_package_shipped(spark)
    base = folder.rstrip("/")
    schema = spark.read.option("pathGlobFilter", pattern).parquet(base).schema
    return (spark.readStream.schema(schema).option("pathGlobFilter", pattern)
            .option("maxFilesPerTrigger", max_files_per_trigger).parquet(base))


def run_to_sink(stream: DataFrame, sink: str, checkpoint: str, name: str | None = None) -> str:
    """Append the stream to a Parquet sink until the available input is processed."""
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("path", sink).option("checkpointLocation", checkpoint).trigger(availableNow=True))
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return sink


def table_stream(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """``<folder>/<table>.parquet`` as a stream: the folder's files when it is a folder of parts,
    else that single file picked out of ``folder``."""
    path = f"{folder.rstrip('/')}/{table}.parquet"
    if is_directory(spark, path):
        return read_stream(spark, path, "*.parquet")
    return read_stream(spark, folder, f"{table}.parquet")


def _streamed(spark: SparkSession, folder: str, table: str, transform: Callable[[DataFrame], DataFrame],
              job: str) -> DataFrame:
    base = work_dir(spark, job)
    stream = table_stream(spark, folder, table)
    sink = run_to_sink(transform(stream), f"{base}/out", f"{base}/checkpoint")
    return spark.read.parquet(sink)


def stream_normalize_chords(spark: SparkSession, folder: str) -> DataFrame:
    """The harmony job over the song table read as a stream."""
    return _streamed(spark, folder, "songs", hm.normalize_chords, "stream-normalized")


def stream_lyrics_match_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Lyrics match keys computed as lyrics rows arrive."""
    return _streamed(spark, folder, "lyrics", lk.lyrics_match_keys, "stream-match-keys")


def stream_chords_by_section(spark: SparkSession, folder: str) -> DataFrame:
    """Section lists computed as songs arrive."""
    return _streamed(spark, folder, "songs",
                     lambda df: df.select("id", sections("chords").alias("sections")), "stream-sections")
