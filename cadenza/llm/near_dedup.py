"""Near-duplicate documents by MinHash with tensored banding: table keys combine pairs from two
small collections of hashes, and links are confirmed on the full shingle sets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import Scratch, as_bytes, join_group_facts, partitions_for, text_rows
from .components import connected_components
from .shingles import mix, shingle_set

HALVES = 12
WIDTH = 3
KEYS_PER_TASK = 1 << 21
SMALL_GROUP = 16
ORDERS = 4
FEW_LINKS = 0.1
SIGNATURE = "doc_id bigint, n_shingles bigint, digest binary, halves binary"


def min_hashes(shingles: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a set."""
    lowest = np.full(len(factors), np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(shingles), 4096):
        lowest = np.minimum(lowest, (shingles[i:i + 4096, None] * factors).min(axis=0))
    return lowest


def signatures(length: int):
    """Per document: set size, a digest of the set, and the keys of both half collections.

    Two collections of ``HALVES`` half keys, each of ``WIDTH`` min-hashes, give
    HALVES squared tables of 2 x WIDTH hashes from 2 x HALVES x WIDTH hash
    functions.  A pair at similarity 0.8 misses all tables with a chance of
    2 x (1 - 0.8^3)^12, under 0.0004.
    """
    factors = np.random.default_rng(7).integers(1, 1 << 63, 2 * HALVES * WIDTH, np.uint64) * np.uint64(2) + np.uint64(1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, halves = [], [], []
            for text in as_bytes(batch.column(1)):
                found = shingle_set(text, length)
                sizes.append(len(found))
                digests.append(xxhash.xxh3_128_digest(found.tobytes()))
                keys = min_hashes(found, factors).reshape(2 * HALVES, WIDTH)
                total = keys[:, 0]
                for i in range(1, WIDTH):
                    total = mix(total) + keys[:, i]
                halves.append(mix(total + np.arange(2 * HALVES, dtype=np.uint64)).tobytes())
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column(0), "n_shingles": pa.array(sizes, pa.int64()),
                                              "digest": pa.array(digests, pa.binary()),
                                              "halves": pa.array(halves, pa.binary())})
    return sign


def repeated(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows sorted by key and id, the first row of each key, and a mask of rows whose key repeats."""
    order = np.lexsort((ids, keys))
    same = keys[order][1:] == keys[order][:-1]
    again = np.concatenate([[False], same]) if len(keys) else np.empty(0, bool)
    return order, ~again, again | np.concatenate([same, [False]]) if len(keys) else again


def table_keys(buckets: int):
    """Every table key of every document, grouped by destination bucket.

    Keys that repeat inside a batch are known to be shared and leave as such;
    only the smallest id of a key goes on, so a hot key reaches its bucket
    once per batch.
    """
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 1024) for i in range(0, batch.num_rows, 1024)):
                halves = np.frombuffer(b"".join(part.column(1).to_pylist()), np.uint64).reshape(-1, 2, HALVES)
                keys = mix(halves[:, 0, :, None] + mix(halves[:, 1, None, :])).reshape(-1)
                ids = np.repeat(part.column(0).to_numpy(), HALVES * HALVES)
                order, first, shared = repeated(keys, ids)
                keys, ids = keys[order], ids[order]
                target = (keys[first] >> np.uint64(32)).astype(np.int64) % buckets
                by = np.argsort(target, kind="stable")
                sent, owners = keys[first][by], ids[first][by]
                at = np.searchsorted(target[by], np.arange(buckets + 1))
                full = np.flatnonzero(np.diff(at))
                yield pa.RecordBatch.from_pydict({
                    "bucket": pa.array([*full, 0], pa.int32()),
                    "known": pa.array([*[False] * len(full), True]),
                    "keys": pa.array([*(sent[at[i]:at[i + 1]].tobytes() for i in full), keys[shared].tobytes()]),
                    "ids": pa.array([*(owners[at[i]:at[i + 1]].tobytes() for i in full), ids[shared].tobytes()])})
    return emit


def shared_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The (key, id) rows of one bucket whose key belongs to several documents."""
    def rows(keys: np.ndarray, ids: np.ndarray) -> Iterator[pa.RecordBatch]:
        for i in range(0, len(keys), 1 << 16):
            yield pa.RecordBatch.from_pydict({"key": pa.array(keys[i:i + (1 << 16)].view(np.int64)),
                                              "id": pa.array(ids[i:i + (1 << 16)])})

    held: list[tuple[np.ndarray, np.ndarray]] = []
    for batch in batches:
        for known, keys, ids in zip(*(c.to_pylist() for c in batch.columns[1:]), strict=True):
            pair = np.frombuffer(keys, np.uint64), np.frombuffer(ids, np.int64)
            if known:
                yield from rows(*pair)
            else:
                held.append(pair)
    if held:
        keys, ids = (np.concatenate(x) for x in zip(*held, strict=True))
        order, _, shared = repeated(keys, ids)
        yield from rows(keys[order][shared], ids[order][shared])


def confirmed(pairs: DataFrame, texts: DataFrame, length: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets have 100 x intersection >= ``percent`` x union."""
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, hub = None, np.empty(0, np.uint64)
        for batch in batches:
            keep = []
            for a, b in zip(as_bytes(batch.column("text_a")), as_bytes(batch.column("text_b")), strict=True):
                if a != last:
                    last, hub = a, shingle_set(a, length)
                other = shingle_set(b, length)
                both = len(np.intersect1d(hub, other, assume_unique=True))
                keep.append(both > 0 and 100 * both >= percent * (len(hub) + len(other) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    both = (pairs.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
            .join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a"))
    return both.select("a", "b", "text_a", "text_b").mapInArrow(confirm, "a bigint, b bigint")


def intersections(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """The size of the intersection of each left with each right set (sorted distinct values)."""
    values = [np.concatenate(sets) for sets in (left, right)]
    common = np.intersect1d(*values)
    places = []
    for sets, held in zip((left, right), values, strict=True):
        at = np.minimum(np.searchsorted(common, held), max(len(common) - 1, 0))
        hit = np.flatnonzero(common[at] == held) if len(common) else np.empty(0, np.int64)
        hit = hit[np.argsort(at[hit], kind="stable")]
        places.append((np.repeat(np.arange(len(sets)), [len(s) for s in sets])[hit], at[hit]))
    sizes = np.zeros((len(left), len(right)), np.int64)
    for i in range(0, len(common), 1024):
        member = []
        for sets, (row, at) in zip((left, right), places, strict=True):
            low, high = np.searchsorted(at, (i, i + 1024))
            member.append(np.zeros((len(sets), 1024), np.float32))
            member[-1][row[low:high], at[low:high] - i] = 1
        sizes += (member[0] @ member[1].T).astype(np.int64)
    return sizes


def linked_components(percent: int):
    """Which components of two blocks of documents have a similar pair between them."""
    def link(table: pa.Table) -> pa.Table:
        block, component = table["block"].to_numpy(), table["component"].to_numpy()
        sets = [np.frombuffer(s, np.uint64) for s in table["shingles"].to_pylist()]
        sizes, found = np.array([len(s) for s in sets]), [np.empty((0, 2), np.int64)]
        first, second = (np.flatnonzero(block == table[c][0].as_py()) for c in ("low", "high"))
        for a in (first[i:i + 512] for i in range(0, len(first), 512)):
            for b in (second[i:i + 512] for i in range(0, len(second), 512)):
                both = intersections([sets[i] for i in a], [sets[i] for i in b])
                near = (both > 0) & (100 * both >= percent * (sizes[a][:, None] + sizes[b] - both))
                x, y = np.nonzero(near & (component[a][:, None] != component[b]))
                found.append(np.unique(np.stack([component[a][x], component[b][y]], axis=1), axis=0))
        pairs = np.unique(np.concatenate(found), axis=0)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})
    return link


def open_keys(rows: DataFrame, order: Column) -> DataFrame:
    """The rows (key, id, n, component) whose key still spans several components.

    Each also gets what its key has: the smallest component, the number of
    members, and as hub the member that comes first in ``order``.
    """
    facts = rows.groupBy("key").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("members"),
        F.min_by(F.struct("id", "n", "component"), order).alias("hub"))
    return rows.join(facts.where("low < high").drop("high"), "key")


def links_in_large_keys(rows: DataFrame, texts: DataFrame, length: int, percent: int, scratch: Scratch) -> DataFrame:
    """Links (a, b) between the components of documents that share a table key, from all their pairs.

    ``rows`` has id, n, component, and low, the smallest component of the row's key.  Components
    connected by keys form a region.  Each document meets all others of its region block by block,
    except that those of the region's most frequent component don't meet each other.  Blocks grow
    with the root of the region's size, so a region of any size is spread over many tasks.
    """
    regions = connected_components(rows.select(F.col("component").alias("a"), F.col("low").alias("b")),
                                   scratch, "regions")
    placed = (rows.select("id", "n", "component").distinct()
              .join(regions.select(F.col("node").alias("component"), F.col("component").alias("region")), "component",
                    "left").withColumn("region", F.coalesce("region", "component")))
    placed = placed.join(placed.groupBy("region").agg(F.mode("component", True).alias("main")), "region")
    apart, weight = F.col("component") != F.col("main"), F.col("n") + 50
    count = [F.ceil(F.sqrt(F.sum(F.when(side, weight).otherwise(0))) / 64).alias(name)
             for side, name in ((apart, "n_apart"), (~apart, "n_main"))]
    placed = placed.join(placed.groupBy("region").agg(*count), "region")
    spread = F.xxhash64("id")
    placed = placed.select("id", "region", "component", "n_apart", "n_main", F.when(
        apart, F.pmod(spread, "n_apart")).otherwise(-1 - F.pmod(spread, "n_main")).alias("block"))

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text, length).tobytes() for text in as_bytes(batch.column("text"))]
            yield batch.drop_columns(["text"]).append_column("shingles", pa.array(sets, pa.binary()))

    signed = (placed.join(texts.withColumnRenamed("doc_id", "id"), "id").select(*placed.columns, "text")
              .mapInArrow(shingles, "id bigint, region bigint, component bigint, n_apart bigint, n_main bigint, "
                                    "block bigint, shingles binary"))
    others = F.sequence(F.when(F.col("block") < 0, F.lit(0)).otherwise(-F.col("n_main")), F.col("n_apart") - 1)
    dealt = signed.withColumn("other", F.explode(others)).select(
        "region", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block",
        "component", "shingles")
    return dealt.groupBy("region", "low", "high").applyInArrow(linked_components(percent), "a bigint, b bigint")


def near_duplicates(docs: DataFrame, length: int = 5, percent: int = 80, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept.

    Documents are linked when the Jaccard similarity of their sets of
    ``length``-word shingles is at least ``percent`` percent; component_id is the
    smallest doc_id reachable over links, and that document is kept.  Texts
    without words (null, empty, blank) are linked with nothing.  Rows that share
    an id count as one document with either text; rows with a null id stay alone.

    Equal sets are one node.  The documents of a table key are compared with
    one of them: first with the smallest id, then, where they are still in different
    components, with random ones, until a round links few of those documents.  Keys of few
    documents have all their pairs compared.  What larger keys still hold in different
    components is then compared in full, so no link depends on the choice of hubs.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "near-dedup")
    texts = text_rows(docs, doc_id, text)
    signed = scratch.save(texts.mapInArrow(signatures(length), SIGNATURE), "signatures")
    total = signed.count()
    full = signed.where("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = scratch.save(full.groupBy("digest").agg(
        F.min("doc_id").alias("node"), F.count("*").alias("size"), F.first("n_shingles").alias("n"),
        F.first("halves").alias("halves")), "classes")
    buckets = partitions_for(spark, total * HALVES * HALVES, KEYS_PER_TASK)
    shared = scratch.save(
        classes.select("node", "halves")
        .mapInArrow(table_keys(buckets), "bucket int, known boolean, keys binary, ids binary")
        .withColumn("bucket", F.when(F.col("known"), F.pmod(F.hash("keys"), F.lit(buckets))).otherwise(F.col("bucket")))
        .repartitionById(buckets, F.col("bucket")).mapInArrow(shared_keys, "key bigint, id bigint"), "shared")
    rows = (shared.distinct().join(classes.select(F.col("node").alias("id"), "n"), "id")
            .select("key", "id", "n", F.col("id").alias("component")))

    components, turn, last = classes.select("node", F.col("node").alias("component")).limit(0), 0, False
    while not last:
        order = F.xxhash64("id", F.pmod("key", F.lit(ORDERS)), F.lit(turn)) if turn else F.col("id")
        known = scratch.save(open_keys(rows, order), f"open-{turn}")
        large = known.where(F.col("members") > SMALL_GROUP)
        if turn > 1:
            known = large
        documents = known.agg(F.count_distinct("id")).first()[0]
        if not documents:
            break
        met = known.select("id", "n", "component", "hub")
        if turn == 1:
            small = known.where(F.col("members") <= SMALL_GROUP)
            met = met.unionByName(small.select("key", "id", "n", "component").join(
                small.select("key", F.struct("id", "n", "component").alias("hub")), "key").drop("key"))
        pairs = met.where((F.col("hub.component") != F.col("component"))
                          & (F.lit(100) * F.least("n", "hub.n") >= F.lit(percent) * F.greatest("n", "hub.n")))
        pairs = pairs.select(F.least("id", "hub.id").alias("a"), F.greatest("id", "hub.id").alias("b")).distinct()
        found = scratch.save(confirmed(scratch.save(pairs, f"pairs-{turn}"), texts, length, percent), f"links-{turn}")
        last = turn > 0 and found.count() <= FEW_LINKS * documents
        if last:
            found = found.unionByName(links_in_large_keys(large, texts, length, percent, scratch))
        links = found.unionByName(components.select(F.col("node").alias("a"), F.col("component").alias("b")))
        components = connected_components(links, scratch, f"components-{turn}")
        rows = (known.select("key", "id", "n").join(components, F.col("id") == F.col("node"), "left")
                .select("key", "id", "n", F.coalesce("component", "id").alias("component")))
        turn += 1
    nodes = (classes.join(components, "node", "left")
             .select("digest", "size", F.coalesce("component", "node").alias("component_id")))
    linked = join_group_facts(full, nodes, "digest", "size", total).select("doc_id", "n_shingles", "component_id")
    alone = (signed.where("n_shingles = 0 OR doc_id IS NULL")
             .select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))
    return linked.unionByName(alone).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
