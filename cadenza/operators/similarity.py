"""Exact top-1 similarity join by token-sort ratio.

The score of two processed strings a and b is ``200 x LCS(a, b) / (|a| + |b|)``
(LCS: longest common subsequence).  A pair that reaches threshold t has an LCS of
at least ``L = ceil(t (|a| + |b|) / 200)`` characters, so at most
``D = |a| + |b| - 2 L`` characters are left out.

Both sides are cut into parts of bounded size, and each task compares one part of the queries
with one part of the candidates of the same blocks.  Rows are copied once per part of the other side, never
once per pair or per piece of a name, so what is shuffled stays close to the size of the names.
Inside a task, candidates are sorted by block and length.  A query looks only at the lengths
that can reach the threshold, and there at bit maps of the characters and of their pairs: those of similar strings
differ in at most D and 3 D bits.  What is left, and can be the query's best match, is verified with an
exact bit-parallel LCS of many pairs at a time.  No pair that can reach the threshold is lost.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, StructField, StructType

# The LCS of longer texts (lyrics pasted into a name field) is found one pair at a time.
LONG_TEXT = 64
# Most rows of each side that a task compares, unless its blocks are cut by chance a little larger.
PART = 200_000
# Pairs that are worth a task of their own.
WORTH = 20_000_000
# Pairs that are looked at together.
PAIRS = 1 << 20
# Most masks of characters that are held for the queries of such pairs.
MASKS = 1 << 23
# From so many candidates on, a query is compared with all of them in one step.
WIDE = 256


def lcs_length(a: str, b: str) -> int:
    """Length of the longest common subsequence, bit-parallel over ``a``."""
    if not a or not b:
        return 0
    masks: dict[str, int] = {}
    for i, ch in enumerate(a):
        masks[ch] = masks.get(ch, 0) | (1 << i)
    full = (1 << len(a)) - 1
    v = full
    for ch in b:
        u = v & masks.get(ch, 0)
        v = ((v + u) | (v - u)) & full
    return len(a) - bin(v).count("1")


def ratio_score(a: str, b: str) -> float:
    """The score of two processed strings (0 when both are empty)."""
    if not a and not b:
        return 0.0
    return 200.0 * lcs_length(a, b) / (len(a) + len(b))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def characters(sides: list[np.ndarray], lengths: list[np.ndarray], long_text: int) -> tuple[list[np.ndarray], int]:
    """For each side a row of characters for each text, numbered from 1, with 0 after its end; and how many numbers there are.

    Long texts have none.
    """
    width = max([1, *(int(n[n <= long_text].max(initial=0)) for n in lengths)])
    codes = [np.array([x if len(x) <= width else "" for x in texts], f"<U{width}").view(np.uint32).reshape(-1, width) for texts in sides]
    numbers = np.zeros(0x110000, np.int32)
    for x in codes:
        numbers[x] = 1
    numbers = numbers.cumsum(dtype=np.int32)
    numbers = numbers.astype(np.min_scalar_type(alphabet := int(numbers[-1]) + 1))
    return [np.where(np.arange(width) < n[:, None], numbers[x], numbers.dtype.type(0)) for x, n in zip(codes, lengths)], alphabet


def bit_maps(texts: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Three bit maps of each text: one of its characters, numbered among their equals, and two of its character pairs."""
    maps, ends, start = np.zeros((3, len(texts)), np.uint64), np.cumsum(n + 1), 0
    while start < len(texts):
        read = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, read + PAIRS, "right")))
        # All texts in one row, each with a 0 at its end.
        codes = np.frombuffer("\0".join([*texts[start:stop], ""]).encode("utf-32-le"), np.uint32).astype(np.uint64)
        firsts, places = ends[start:stop] - n[start:stop] - 1 - read, np.arange(len(codes))
        own = np.repeat(np.arange(stop - start, dtype=np.uint64), n[start:stop] + 1) << np.uint64(32) | codes
        order = np.argsort(own, kind="stable")
        opens = np.ones(len(codes), bool)
        opens[1:] = own[order][1:] != own[order][:-1]
        number = np.empty(len(codes), np.uint64)
        number[order] = places - np.maximum.accumulate(np.where(opens, places, 0))
        bit = mixed(codes << np.uint64(32) | number) & np.uint64(63)
        maps[0, start:stop] = np.bitwise_xor.reduceat(np.uint64(1) << bit, firsts)
        before = np.concatenate([np.zeros(1, np.uint64), codes[:-1]])
        bit = mixed(before << np.uint64(32) | codes) & np.uint64(127)
        for k in (0, 1):
            turned = (bit >> np.uint64(6) == k).astype(np.uint64) << (bit & np.uint64(63))
            maps[1 + k, start:stop] = np.bitwise_xor.reduceat(turned, firsts)
        start = stop
    return maps


def common_lengths(x: np.ndarray, n: np.ndarray, own: np.ndarray, y: np.ndarray, alphabet: int) -> np.ndarray:
    """LCS lengths of the texts x[own[i]] and y[i], given as characters; bit-parallel over x, whose lengths n are from 1 to 64."""
    rows, n = np.arange(len(x)), n.astype(np.uint64)
    masks = np.zeros((len(x), alphabet), np.uint64)
    for i in range(int(n.max())):
        masks[rows, x[:, i]] |= np.uint64(1 << i)
    masks[:, 0] = 0
    full = (np.uint64(2 ** 64 - 1) >> (np.uint64(64) - n))[own]
    v, masks = full, masks.ravel()
    for places in np.ascontiguousarray((y + (own * alphabet)[:, None]).T):
        u = v & masks[places]
        v = (v + u) | (v - u)
    return n.astype(np.int64)[own] - np.bitwise_count(v & full)


def left_out(total: np.ndarray, t: float) -> np.ndarray:
    """How many characters two texts of ``total`` characters may leave out of their LCS at threshold t."""
    return (total - 2 * np.ceil(total * (t / 200) - 1e-9)).astype(np.int64)


def near_pairs(q_block: np.ndarray, q_n: np.ndarray, q_map: np.ndarray, c_block: np.ndarray, c_n: np.ndarray,
               c_map: np.ndarray, t: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places (query, candidate) of pairs of a block whose lengths and characters can reach the threshold.

    Candidates are sorted by block and length.
    """
    at = (c_block << 32) | c_n
    least = np.maximum(1, np.ceil(q_n * t / (200 - t) - 1e-9)).astype(np.int64)
    most = np.minimum(2 ** 31, np.floor(q_n * (200 - t) / t + 1e-9) if t > 0 else 2.0 ** 31).astype(np.int64)
    low, high = np.searchsorted(at, (q_block << 32) | least), np.searchsorted(at, (q_block << 32) | most, "right")
    width = np.maximum(high - low, 0)

    narrow = np.flatnonzero((width > 0) & (width < WIDE))
    for some in (narrow[i:i + PAIRS // WIDE] for i in range(0, len(narrow), PAIRS // WIDE)):
        q = np.repeat(some, width[some])
        c = np.arange(len(q)) + np.repeat(low[some] - np.cumsum(width[some]) + width[some], width[some])
        near = np.bitwise_count(q_map[q] ^ c_map[c]) <= left_out(q_n[q] + c_n[c], t)
        yield q[near], c[near]

    found, held, last = [], 0, None
    wide = np.flatnonzero(width >= WIDE)
    for i in wide[np.lexsort((q_n[wide], low[wide]))]:
        if last != (low[i], q_n[i]):  # the next queries of this length share these
            last, maps = (low[i], q_n[i]), c_map[low[i]:high[i]]
            apart = np.minimum(left_out(q_n[i] + c_n[low[i]:high[i]], t), 64).astype(np.uint8)
        c = np.flatnonzero(np.bitwise_count(maps ^ q_map[i]) <= apart) + low[i]
        found.append((np.full(len(c), i), c))
        held += len(c)
        if held >= PAIRS:
            yield tuple(map(np.concatenate, zip(*found)))
            found, held = [], 0
    if found:
        yield tuple(map(np.concatenate, zip(*found)))


def best_of_part(queries: pa.Table, candidates: pa.Table, t: float, long_text: int, tie: str, per: list[str]) -> pa.Table:
    """The best candidates among these for each query (and value of ``per``): the query's and candidate's columns, and score.

    A query may come more than once, with candidates of different scores.
    """
    def codes(*columns: pa.ChunkedArray) -> np.ndarray:
        return pa.chunked_array([x for c in columns for x in c.chunks], columns[0].type).combine_chunks().dictionary_encode().indices.to_numpy()

    block = codes(queries["block"], candidates["block"]).astype(np.int64)
    q_block, c_block = block[:len(queries)], block[len(queries):]
    q_text, c_text = (x["text"].to_numpy().astype(object) for x in (queries, candidates))
    q_n, c_n = (np.fromiter(map(len, x), np.int64, len(x)) for x in (q_text, c_text))
    order = np.lexsort((c_n, c_block))
    candidates, c_block, c_text, c_n = candidates.take(order), c_block[order], c_text[order], c_n[order]
    q_maps, c_maps = bit_maps(q_text, q_n), bit_maps(c_text, c_n)
    group, tie_rank = np.zeros(len(candidates), np.int64), np.empty(len(candidates), np.int64)
    for column in per:
        own = codes(candidates[column])
        group = np.unique(group * (own.max() + 1) + own, return_inverse=True)[1]
    tie_rank[pc.sort_indices(candidates[tie]).to_numpy()] = np.arange(len(candidates))

    (q_codes, c_codes), alphabet = characters([q_text, c_text], [q_n, c_n], long_text)
    at_once = max(64, min(8192, MASKS // alphabet))

    def lcs_lengths(q: np.ndarray, c: np.ndarray) -> np.ndarray:
        long, out = (q_n[q] > long_text) | (c_n[c] > long_text), np.zeros(len(q), np.int64)
        short = np.flatnonzero(~long)
        for some in (short[i:i + at_once] for i in range(0, len(short), at_once)):
            x, y = q[some], c[some]
            new = np.diff(x, prepend=-1) != 0
            out[some] = common_lengths(q_codes[x[new]], q_n[x[new]], np.cumsum(new) - 1, c_codes[y, :c_n[y].max()], alphabet)
        for i in np.flatnonzero(long):
            out[i] = lcs_length(q_text[q[i]], c_text[c[i]])
        return out

    kept = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    for q, c in near_pairs(q_block, q_n, q_maps[0], c_block, c_n, c_maps[0], t):
        total = q_n[q] + c_n[c]
        turned = np.bitwise_count(q_maps[1, q] ^ c_maps[1, c]).astype(np.int64) + np.bitwise_count(q_maps[2, q] ^ c_maps[2, c])
        near = turned <= 3 * left_out(total, t)
        q, c, total, turned = q[near], c[near], total[near], turned[near]
        if len(q) and not per:
            # No score is above this; pairs that can't reach the score of the query's most promising ones are left out.
            apart = np.maximum(np.bitwise_count(q_maps[0, q] ^ c_maps[0, c]), -(-turned // 3))
            limit, starts = 100.0 * (total - apart) / total, np.flatnonzero(np.diff(q, prepend=-1))
            pairs = np.diff(starts, append=len(q))
            first = np.flatnonzero(limit == np.repeat(np.maximum.reduceat(limit, starts), pairs))
            reached = np.zeros(len(q))
            reached[first] = 200.0 * lcs_lengths(q[first], c[first]) / total[first]
            near = limit >= np.repeat(np.maximum.reduceat(reached, starts), pairs) - 1e-9
            q, c = q[near], c[near]
        common, total = lcs_lengths(q, c), q_n[q] + c_n[c]
        good = (200.0 * common >= t * total) & (common > 0)
        q, c, score = q[good], c[good], 200.0 * common[good] / total[good]
        ranked = np.lexsort((tie_rank[c], -score, group[c], q))
        q, c, score = q[ranked], c[ranked], score[ranked]
        first = np.ones(len(q), bool)
        first[1:] = (q[1:] != q[:-1]) | (group[c[1:]] != group[c[:-1]])
        kept.append((q[first], c[first], score[first]))
    q, c, score = map(np.concatenate, zip(*kept))
    left, right = (x.drop_columns(["block", "text", "part"]).take(i) for x, i in ((queries, q), (candidates, c)))
    return pa.table([*left.columns, *right.columns, pa.array(score)], [*left.column_names, *right.column_names, "score"])


def cuts(q: int, c: int, pairs: int) -> tuple[int, int]:
    """Into how many pieces the q queries and c candidates of a block are cut.

    No piece has more than ``PART`` rows, and two pieces make about ``pairs`` pairs at most.  As every piece goes to all
    of the other side, both have similar sizes.
    """
    tasks = math.ceil(q * c / pairs)
    q_cuts = max(1, math.ceil(q / PART), min(tasks, round(math.sqrt(tasks * q / c))))
    return q_cuts, max(math.ceil(c / PART), math.ceil(tasks / q_cuts))


def dealt_in_parts(q: DataFrame, c: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both sides with ``part``: each query meets each candidate of its block in one part, and no part is large.

    Small blocks share parts.  Both sides of a large block are cut, and each piece goes to all pieces of the other side.
    The number of pieces follows the cores until they are full, so that the copies of a row don't grow with the input before.
    """
    spark = q.sparkSession
    one, none = F.lit(1), F.lit(0)
    sizes = (q.select("block", one.alias("q"), none.alias("c")).unionByName(c.select("block", none.alias("q"), one.alias("c")))
             .groupBy("block").agg(F.sum("q").alias("q"), F.sum("c").alias("c")).where("q > 0 and c > 0"))
    pairs = F.col("q").cast("double") * F.col("c")
    large = (F.greatest("q", "c") > PART) | (pairs > WORTH)
    total = sizes.agg(F.sum(F.when(~large, F.col("q") + F.col("c"))).alias("rows"), F.sum(pairs).alias("pairs"),
                      F.collect_list(F.when(large, F.struct("block", "q", "c"))).alias("large")).first()
    cores = spark.sparkContext.defaultParallelism
    shared = max(2 * cores, math.ceil(4 * (total["rows"] or 0) / PART))
    worth = max(WORTH, math.ceil((total["pairs"] or 0) / (4 * cores)))
    large = [(r["block"], *cuts(r["q"], r["c"], worth)) for r in total["large"]]
    parts = shared + sum(a * b for _, a, b in large)
    small = F.pmod(F.xxhash64("block"), F.lit(shared)).cast("int")
    if not large:
        return tuple(x.withColumn("part", small).repartitionById(parts, F.col("part")) for x in (q, c))
    first, known = shared, []
    for block, a, b in large:
        known.append((block, first, a, b))
        first += a * b
    known = F.broadcast(spark.createDataFrame(known, "block string, first int, q_cuts int, c_cuts int"))

    def dealt(side: DataFrame, own: str, other: str, place) -> DataFrame:
        piece = F.pmod(F.xxhash64(*[x for x in side.columns if x != "block"]), F.col(own)).cast("int")
        places: Column = F.transform(F.sequence(F.lit(0), F.col(other) - 1), lambda i: F.col("first") + place(F.col("piece"), i))
        return (side.join(known, "block", "left").withColumn("piece", piece)
                .withColumn("part", F.explode(F.when(F.col("first").isNull(), F.array(small)).otherwise(places)))
                .select(*side.columns, "part").repartitionById(parts, F.col("part")))

    return (dealt(q, "q_cuts", "c_cuts", lambda own, i: own * F.col("c_cuts") + i),
            dealt(c, "c_cuts", "q_cuts", lambda own, i: i * F.col("c_cuts") + own))


def best_match(queries: DataFrame, candidates: DataFrame, threshold: float,
               query_key: list[str], cand_key: str, tie: str, block: list[str] | None = None,
               per: list[str] | None = None) -> DataFrame:
    """Top-1 candidate per query with score >= threshold (inclusive).

    ``queries`` has ``query_key`` columns, the ``block`` columns and ``qtext``
    (processed form); ``candidates`` has ``cand_key``, ``tie``, the ``block``
    columns and ``ctext``.  Empty texts and null blocks never match.  The
    best is the highest score, then the smallest ``tie``.  Returns
    query_key + [cand_key, "score"].

    ``per`` names candidate columns (such as a language) that split the
    candidates into groups: the best candidate is then found for every
    (query, group) pair that has one, in the same join, and the group
    columns are returned after query_key.  No query is repeated per group.
    """
    block, per, t, long_text = list(block or []), list(per or []), float(threshold), min(LONG_TEXT, 64)
    q_cols = list(dict.fromkeys(query_key + block))
    known = F.lit(True)
    for b in block:
        known = known & F.col(b).isNotNull()
    blocks = F.concat_ws("\u0000", *[F.col(b).cast("string") for b in block]).alias("block")
    q = (queries.where((F.length("qtext") > 0) & known).dropDuplicates(q_cols)
         .select(blocks, F.col("qtext").alias("text"), *[F.col(k).alias(f"q{i}") for i, k in enumerate(query_key)]))
    c = candidates.where((F.length("ctext") > 0) & known).select(
        blocks, F.col("ctext").alias("text"), F.col(cand_key).alias("c"), F.col(tie).alias("tie"),
        *[F.col(p).alias(f"p{i}") for i, p in enumerate(per)])
    keys, groups = [f"q{i}" for i in range(len(query_key))], [f"p{i}" for i in range(len(per))]
    schema = StructType([*(q.schema[k] for k in keys), c.schema["c"], c.schema["tie"], *(c.schema[p] for p in groups),
                         StructField("score", DoubleType())])

    result = to_arrow_schema(schema)

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        if not len(left) or not len(right):
            return pa.table({f.name: pa.array([], f.type) for f in result})
        return best_of_part(left, right, t, long_text, "tie", groups)

    left, right = dealt_in_parts(q, c)
    scored = left.groupBy("part").cogroup(right.groupBy("part")).applyInArrow(compare, schema)
    best = F.min_by(F.struct("c", "score"), F.struct((-F.col("score")).alias("ns"), "tie"))
    return (scored.groupBy(*keys, *groups).agg(best.alias("b"))
            .select(*[F.col(a).alias(b) for a, b in zip(keys + groups, query_key + per)],
                    F.col("b.c").alias(cand_key), F.col("b.score").alias("score")))
