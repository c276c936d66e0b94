"""Small building blocks shared by the operator modules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def require_columns(df: DataFrame, columns: list[str], what: str = "input") -> None:
    """Fail before any data is read when a needed column is absent."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks columns {missing}; has {df.columns}")


def ranked_top(counts: DataFrame, value: str, count: str, k: int,
               rank_name: str = "rank") -> DataFrame:
    """The k rows with the largest ``count``, ties by ``value`` ascending, ranked from 1.

    ``orderBy(...).limit(k)`` plans as a distributed top-k (each partition
    keeps its own k, one task merges them), so only k rows per partition ever
    move.  The rank window then runs over at most k rows.
    """
    top = counts.orderBy(F.col(count).desc(), F.col(value).asc()).limit(k)
    w = Window.orderBy(F.col(count).desc(), F.col(value).asc())
    return top.select(F.row_number().over(w).cast("int").alias(rank_name), value, count)


def ranked_top_per_group(counts: DataFrame, group: str, value: str, count: str, k: int,
                         rank_name: str = "rank") -> DataFrame:
    """Top k values per group after aggregation: one window per group key."""
    w = Window.partitionBy(group).orderBy(F.col(count).desc(), F.col(value).asc())
    return (counts.select(group, value, count, F.row_number().over(w).cast("int").alias(rank_name))
            .where(F.col(rank_name) <= k)
            .select(group, rank_name, value, count))


def safe_percent(part: Column, whole: Column, digits: int | None = None) -> Column:
    """100 x part / whole as double; 0 when whole is 0."""
    p = F.coalesce(F.try_divide(part.cast("double") * F.lit(100.0), whole.cast("double")), F.lit(0.0))
    return F.bround(p, digits) if digits is not None else p


def non_matching_key(key: Column, row_id: Column, tag: str = "") -> Column:
    """Join key that spreads null keys over partitions instead of piling them on one.

    A null id never matches; replacing it with a per-row value that starts
    with U+0000 (never a real id) keeps the left rows while the shuffle hashes
    them evenly.
    """
    return F.coalesce(key, F.concat(F.lit("\u0000" + tag), row_id.cast("string")))


def range_partitions(df: DataFrame, partitions: int | None = None) -> int:
    """How many key ranges to cut ``df`` into: the explicit count, else at least as many
    as the shuffle setting and as the input already has (so ranges grow with the data)."""
    if partitions:
        return partitions
    spark = df.sparkSession
    return max(int(spark.conf.get("spark.sql.shuffle.partitions", "200")), df.rdd.getNumPartitions())


def row_index(df: DataFrame, order_by: list[str], name: str = "row_index",
              partitions: int | None = None) -> DataFrame:
    """Number rows 0, 1, 2, ... in ascending ``order_by`` order, without a global window.

    Rows are range-partitioned and sorted on the key, then saved with a
    reliable checkpoint (to ``spark.checkpoint.dir``) so that partition
    contents are fixed.  Each row's number is its partition's offset (a
    running sum over one count per partition, a table of ``partitions`` rows
    that is broadcast) plus its place inside the partition.  No single task
    ever holds more than one partition's rows.  ``order_by`` should be unique.
    """
    from ..session import checkpoint_root
    spark = df.sparkSession
    checkpoint_root(spark)
    n = range_partitions(df, partitions)
    ordered = df.repartitionByRange(n, *order_by).sortWithinPartitions(*order_by).checkpoint(eager=True)
    tagged = ordered.withColumns({"__pid": F.spark_partition_id(),
                                  "__mid": F.monotonically_increasing_id()})
    tagged = tagged.withColumn("__local", F.col("__mid") - F.shiftleft(F.col("__pid").cast("long"), 33))
    counts = tagged.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    w = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__pid", F.coalesce(F.sum("__n").over(w), F.lit(0)).alias("__off"))
    return (tagged.join(F.broadcast(offsets), "__pid")
            .withColumn(name, (F.col("__off") + F.col("__local")).cast("long"))
            .drop("__pid", "__mid", "__local", "__off"))


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin a DataFrame over the cluster when its scan has too few partitions.

    A small file written as one row group reads as one partition, which
    would run heavy per-row work (tokenizing, key estimation, Python
    folding) in a single task.  Large inputs already scan into many
    partitions and are returned unchanged, so no shuffle is added at scale.
    Filters and column pruning still reach the scan through the repartition.
    """
    spark = df.sparkSession
    want = min_partitions or spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= want:
        return df
    return df.repartition(want)


def running_max_before(df: DataFrame, order_by: str, value: str, name: str = "max_before",
                       partitions: int | None = None) -> DataFrame:
    """Adds ``name``: the largest ``value`` among all rows strictly before each row in ``order_by`` order.

    Like ``row_index`` it avoids a global window: rows are range-partitioned
    on the (unique) key and checkpointed so partition contents are fixed;
    each partition's maximum goes into a table of at most ``partitions`` rows
    whose prefix maximum is broadcast; a window inside each partition adds
    the local running maximum.  Null when no earlier row has a value.
    """
    from ..session import checkpoint_root
    spark = df.sparkSession
    checkpoint_root(spark)
    n = range_partitions(df, partitions)
    tagged = (df.repartitionByRange(n, order_by).checkpoint(eager=True)
              .withColumn("__pid", F.spark_partition_id()))
    part_max = tagged.groupBy("__pid").agg(F.max(value).alias("__pmax"))
    earlier = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    before = part_max.select("__pid", F.max("__pmax").over(earlier).alias("__prev"))
    local = Window.partitionBy("__pid").orderBy(order_by).rowsBetween(Window.unboundedPreceding, -1)
    return (tagged.join(F.broadcast(before), "__pid")
            .withColumn(name, F.greatest(F.col("__prev"), F.max(value).over(local)))
            .drop("__pid", "__prev"))
