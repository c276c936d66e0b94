"""Scoring texts with a hierarchical Pitman-Yor model of words after words, and with word counts."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .anchors import by_bucket, parts
from .common import Scratch, as_bytes, partitions_for
from .shingles import mix, word_hashes

CONTEXT_BITS = 20
CONTEXTS = 1 << CONTEXT_BITS
LOW = np.uint64(CONTEXTS - 1)
DISCOUNT, WORD_DISCOUNT = 0.8, 0.7
STRENGTH = 1.0
SWEEPS, BURN_IN = 5, 2
SAMPLES = SWEEPS - BURN_IN
CHUNK = 1 << 14
BUCKET_BYTES = 14 << 20
FREQUENT = 10_000
END_HASH = np.uint64(0x45BD9E2FE6A6C1D3)


def tokens_of(text: bytes) -> np.ndarray:
    """Hashes of the words of a lower-cased text and of its end, which is a token too."""
    return np.append(word_hashes(text), END_HASH)


def pairs_of(tokens: np.ndarray) -> np.ndarray:
    """Each token with its context: 44 bits of its own hash, then the number of its restaurant.

    The restaurant belongs to the word before, or to the end of a text for a first word.
    Words whose hashes start with the same 20 bits share one.
    """
    before = np.concatenate([[END_HASH], tokens[:-1]])
    return (tokens & ~LOW) | (before >> np.uint64(64 - CONTEXT_BITS))


def seat(customers: np.ndarray, weight: np.ndarray, names: np.ndarray, sweep: int) -> np.ndarray:
    """Seat the customers of every dish anew and return its number of tables.

    ``weight`` is the restaurant's weight for a new table times the parent's
    probability of the dish.  Customers come one by one at first, then in groups of an
    eighth of those seated, which share their chance.  Draws depend on the dish's name and the
    sweep alone, so the same customers are seated alike in every task.
    """
    opened, seated = np.minimum(customers, 1), 1
    more = np.flatnonzero(customers > seated)
    while len(more):
        group = max(1, seated // 8)
        chance = weight[more] / (weight[more] + seated - DISCOUNT * opened[more])
        draw = (mix(names[more] + np.uint64((seated << 8) + sweep)) >> np.uint64(11)) / float(1 << 53)
        opened[more] += np.floor(np.minimum(group, customers[more] - seated) * chance + draw).astype(np.int64)
        seated += group
        more = more[customers[more] > seated]
    return opened


def expected_tables(customers: np.ndarray) -> np.ndarray:
    """How many tables a restaurant opens on average for this many customers."""
    growth = (customers + STRENGTH + (DISCOUNT - 1) / 2) ** DISCOUNT
    return np.maximum(growth * math.gamma(STRENGTH) / math.gamma(STRENGTH + DISCOUNT) - 1, 0) * STRENGTH / DISCOUNT


@dataclass
class Restaurants:
    """What all restaurants share: a fixed number of totals, whatever the corpus.

    ``names`` and ``counts`` are the frequent words; ``sizes`` the customers of each context's
    restaurant; ``tables`` its tables and ``sent`` the customers that frequent words send
    to the parent, both per sample.  ``hot`` are the frequent pairs with their ``hot_logs``.
    """

    total: int
    distinct: int
    names: np.ndarray
    counts: np.ndarray
    sizes: np.ndarray
    tables: np.ndarray | None = None
    sent: np.ndarray | None = None
    hot: np.ndarray = field(default_factory=lambda: np.empty(0, np.uint64))
    hot_logs: np.ndarray = field(default_factory=lambda: np.empty((2, 0)))

    def frequent(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which pairs have a frequent word, and its place among those."""
        return found_in(self.names, pairs & ~LOW)

    def target(self, tokens: np.ndarray, pairs: np.ndarray, buckets: int) -> np.ndarray:
        """The bucket of each token: all of a word meet in one, but those of a frequent word meet by pair."""
        spread = mix(pairs) >> np.uint64(32)
        return (np.where(self.frequent(pairs)[0], spread, tokens & LOW) % np.uint64(buckets)).astype(np.int64)

    def seatings(self, pairs: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per sorted distinct pair: its word's count, and per sample its tables and the parent's customers.

        Gibbs sweeps seat the customers of every pair given the word's probability in
        the parent, then renew that probability from the tables opened.
        """
        often, at = self.frequent(pairs)
        word = np.cumsum(np.append(False, (pairs[1:] ^ pairs[:-1]) > LOW)) if len(pairs) else np.empty(0, np.int64)
        count = np.bincount(word, n)[word].astype(np.int64)
        count[often] = self.counts[at[often]]
        room = expected_tables(self.sizes)
        weight = STRENGTH + DISCOUNT * room[(pairs & LOW).astype(np.int64)]
        chance, above = count / max(self.total, 1), room.sum()
        opened, sent = (np.zeros((SAMPLES, len(pairs)), np.int32) for _ in range(2))
        for sweep in range(SWEEPS):
            tables = seat(n, weight * chance, pairs, sweep)
            customers = np.bincount(word, tables)[word]
            chance = np.where(often, chance, self.of_word(customers, above))
            if sweep >= BURN_IN:
                opened[sweep - BURN_IN], sent[sweep - BURN_IN] = tables, customers
        return count, opened, sent

    def of_word(self, customers: np.ndarray, total: float) -> np.ndarray:
        """A word's probability in the parent, whose own parent is even over all words and one unseen one."""
        new = (STRENGTH + WORD_DISCOUNT * self.distinct) / (self.distinct + 1)
        return (customers - WORD_DISCOUNT * (customers > 0) + new) / (STRENGTH + total)

    def logs(self, pairs: np.ndarray, n: np.ndarray, count: np.ndarray, opened: np.ndarray,
             sent: np.ndarray) -> np.ndarray:
        """Log10 of count + 1, and log10 of the predictive probability averaged over the samples."""
        often, at = self.frequent(pairs)
        context, chance = (pairs & LOW).astype(np.int64), np.zeros(len(pairs))
        for tables, own, customers, all_sent in zip(self.tables, opened, sent, self.sent, strict=True):
            customers = customers.astype(np.int64)
            customers[often] = all_sent[at[often]]
            chance += n - DISCOUNT * own + (STRENGTH + DISCOUNT * tables[context]) * self.of_word(customers, tables.sum())
        return np.array([np.log10(count + 1), np.log10(chance / SAMPLES) - np.log10(STRENGTH + self.sizes[context])])


def found_in(names: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values are among the sorted names, and where."""
    at = np.minimum(np.searchsorted(names, values), max(len(names) - 1, 0))
    return (names[at] == values if len(names) else np.zeros(len(values), bool)), at


def word_counts(texts: DataFrame, buckets: int) -> DataFrame:
    """(word, n): how often each token hash occurs in the texts (one lower-cased column)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, n = np.unique(np.concatenate([tokens_of(t) for t in as_bytes(batch.column(0))]), return_counts=True)
            rows = list(by_bucket((words >> np.uint64(32)).astype(np.int64) % buckets, words, n))
            yield pa.RecordBatch.from_pydict({"bucket": pa.array([b for b, _ in rows], pa.int32()),
                                              "words": pa.array([c[0] for _, c in rows], pa.binary()),
                                              "n": pa.array([c[1] for _, c in rows], pa.binary())})

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [(np.frombuffer(w, np.int64), np.frombuffer(n, np.int64)) for b in batches
                for w, n in zip(b.column("words").to_pylist(), b.column("n").to_pylist(), strict=True)]
        if held:
            words, where = np.unique(np.concatenate([w for w, _ in held]), return_inverse=True)
            n = np.bincount(where, np.concatenate([n for _, n in held])).astype(np.int64)
            yield pa.RecordBatch.from_pydict({"word": pa.array(words), "n": pa.array(n)})

    return (texts.mapInArrow(count, "bucket int, words binary, n binary")
            .repartitionById(buckets, F.col("bucket")).mapInArrow(add_up, "word bigint, n bigint"))


def fit_restaurants(texts: DataFrame, buckets: int, scratch: Scratch) -> Restaurants:
    """Learn the restaurants' totals from whole texts (one lower-cased column).

    Pairs of words are counted per batch, gathered in buckets and seated there.
    Only totals reach the driver: three numbers for each of ``CONTEXTS`` restaurants
    and for the words and pairs with over 1 / FREQUENT of all tokens, fewer than ``FREQUENT`` each.
    """
    counts = scratch.save(word_counts(texts, buckets), "words")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    often = counts.where(F.col("n") * FREQUENT > total).toArrow()
    names = often["word"].to_numpy().view(np.uint64) & ~LOW
    order = np.argsort(names)
    grouped = counts.groupBy(F.shiftrightunsigned("word", 64 - CONTEXT_BITS).alias("context")).agg(F.sum("n").alias("n")).toArrow()
    sizes = np.zeros(CONTEXTS, np.int64)
    sizes[grouped["context"].to_numpy()] = grouped["n"].to_numpy()
    model = Restaurants(total, distinct, names[order], often["n"].to_numpy()[order], sizes)
    shared = texts.sparkSession.sparkContext.broadcast(model)
    slots = -(-(CONTEXTS + len(names)) // CHUNK)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches):
            found = [tokens_of(t) for t in as_bytes(part.column(0))]
            pairs, first, n = np.unique(np.concatenate([pairs_of(t) for t in found]), return_index=True, return_counts=True)
            target = shared.value.target(np.concatenate(found)[first], pairs, buckets)
            rows = list(by_bucket(target, pairs, n.astype(np.int32)))
            yield pa.RecordBatch.from_pydict({"bucket": pa.array([b for b, _ in rows], pa.int32()),
                                              "pairs": pa.array([c[0] for _, c in rows], pa.binary()),
                                              "n": pa.array([c[1] for _, c in rows], pa.binary())})

    def open_tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [(np.frombuffer(p, np.uint64), np.frombuffer(n, np.int32)) for b in batches
                for p, n in zip(b.column("pairs").to_pylist(), b.column("n").to_pylist(), strict=True)]
        if held:
            pairs, where = np.unique(np.concatenate([p for p, _ in held]), return_inverse=True)
            n = np.bincount(where, np.concatenate([n for _, n in held])).astype(np.int64)
            held = where = None
            _, opened, _ = shared.value.seatings(pairs, n)
            often, at = shared.value.frequent(pairs)
            sums = np.array([np.bincount(np.concatenate([(pairs & LOW).astype(np.int64), CONTEXTS + at[often]]),
                                         np.concatenate([t, t[often]]), slots * CHUNK) for t in opened]).astype(np.int32)
            hot = n * FREQUENT > total
            yield pa.RecordBatch.from_pydict({
                "slot": pa.array(range(slots + 1), pa.int32()),
                "totals": pa.array([*(sums[:, i * CHUNK:(i + 1) * CHUNK].tobytes() for i in range(slots)),
                                    np.vstack([pairs[hot].view(np.int64), n[hot], opened[:, hot]]).T.tobytes()])})

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            for slot, totals in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if slot == slots:
                    sums[slot] = np.append(sums.get(slot, np.empty(0, np.int64)), np.frombuffer(totals, np.int64))
                else:
                    sums[slot] = sums.get(slot, 0) + np.frombuffer(totals, np.int32).astype(np.int64)
        yield pa.RecordBatch.from_pydict({"slot": pa.array(sums, pa.int32()),
                                          "totals": pa.array([s.tobytes() for s in sums.values()], pa.binary())})

    fitted = (texts.mapInArrow(count, "bucket int, pairs binary, n binary")
              .repartitionById(buckets, F.col("bucket")).mapInArrow(open_tables, "slot int, totals binary")
              .repartitionById(16, F.col("slot") % 16).mapInArrow(add_up, "slot int, totals binary"))
    sums, hot = np.zeros((SAMPLES, slots * CHUNK), np.int64), np.empty((0, 2 + SAMPLES), np.int64)
    for r in scratch.save(fitted, "totals").toLocalIterator():
        found = np.frombuffer(r["totals"], np.int64)
        if r["slot"] == slots:
            hot = found.reshape(-1, 2 + SAMPLES)
        else:
            sums[:, r["slot"] * CHUNK:(r["slot"] + 1) * CHUNK] = found.reshape(SAMPLES, CHUNK)
    model.tables, model.sent = sums[:, :CONTEXTS], sums[:, CONTEXTS:CONTEXTS + len(names)]
    hot = hot[np.argsort(hot[:, 0].view(np.uint64))]
    model.hot = hot[:, 0].copy().view(np.uint64)
    count_of = model.counts[model.frequent(model.hot)[1]] if len(hot) else np.empty(0, np.int64)
    model.hot_logs = model.logs(model.hot, hot[:, 1], count_of, hot[:, 2:].T, np.zeros((SAMPLES, len(hot)), np.int64))
    return model


def score_texts(docs: DataFrame, training: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every text by models learned from the rows where ``training`` is true.

    Returns doc_id, training, n_tokens, n_known (tokens seen in training), train_tokens,
    base_score (log10 probability by add-one word counts) and score (of the same tokens, each in
    the restaurant of the word before it).  A-Z are lower-cased; null texts are empty
    and have one token, their end.  All words unseen in training are one outcome in both scores.

    Frequent pairs of words are scored where they are read.  All other tokens go to
    buckets of words or pairs, which send back one sum per document, so no word and no document
    gathers in one task.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "language-model")
    plain = F.translate(F.coalesce(F.col(f"`{text}`"), F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                        "abcdefghijklmnopqrstuvwxyz")
    rows = docs.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"), F.coalesce(training, F.lit(False)).alias("training"),
                       F.xxhash64(f"`{doc_id}`", f"`{text}`").alias("row"), plain.alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = partitions_for(spark, size, BUCKET_BYTES)
    model = fit_restaurants(rows.where("training").select("text"), buckets, scratch)
    shared = spark.sparkContext.broadcast(model)
    columns = "bucket int, pairs binary, ids binary, learn binary, sums binary"

    def summed(ids: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distinct ids and the sums of their values, one row each."""
        ids, where = np.unique(ids, return_inverse=True)
        return ids, np.stack([np.bincount(where, v, len(ids)) for v in values], axis=1)

    def to_rows(ids: np.ndarray, sums: np.ndarray) -> list[tuple]:
        return [(b, b"", i, b"", s) for b, (i, s) in by_bucket(ids % buckets, ids, sums)]

    def as_batch(out: list[tuple]) -> pa.RecordBatch:
        kinds = pa.int32(), *[pa.binary()] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out, strict=True), kinds, strict=True)],
                                          ["bucket", "pairs", "ids", "learn", "sums"])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches):
            found = [tokens_of(t) for t in as_bytes(part.column(2))]
            tokens, pairs = np.concatenate(found), np.concatenate([pairs_of(t) for t in found])
            ids, learn = (np.repeat(part.column(i).to_numpy(zero_copy_only=False), [len(t) for t in found]) for i in (0, 1))
            hot, at = found_in(shared.value.hot, pairs)
            logs = np.zeros((2, len(pairs)))
            logs[:, hot] = shared.value.hot_logs[:, at[hot]]
            here, rest = summed(ids, np.array([np.ones(len(ids)), hot, *logs])), ~hot
            target = shared.value.target(tokens[rest], pairs[rest], buckets)
            yield as_batch([(b, *c, b"") for b, c in by_bucket(target, pairs[rest], ids[rest], learn[rest])] + to_rows(*here))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            for bucket, pairs, ids, learn, sums in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if sums:
                    yield as_batch([(bucket, b"", ids, b"", sums)])
                else:
                    held.append((np.frombuffer(pairs, np.uint64), np.frombuffer(ids, np.int64), np.frombuffer(learn, bool)))
        if held:
            pairs, ids, learn = (np.concatenate(x) for x in zip(*held, strict=True))
            held = None
            pairs, where = np.unique(pairs, return_inverse=True)
            n = np.bincount(where, learn).astype(np.int64)
            count, opened, sent = shared.value.seatings(pairs, n)
            logs = shared.value.logs(pairs, n, count, opened, sent)
            values = (v[where] for v in (np.zeros(len(pairs)), count > 0, *logs))
            yield as_batch(to_rows(*summed(ids, values)))

    def per_row(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [(np.frombuffer(i, np.int64), np.frombuffer(s, np.float64).reshape(-1, 4)) for b in batches
                for i, s in zip(b.column("ids").to_pylist(), b.column("sums").to_pylist(), strict=True)]
        if held:
            ids, sums = summed(np.concatenate([i for i, _ in held]), np.concatenate([s for _, s in held]).T)
            yield pa.RecordBatch.from_arrays([pa.array(ids), *(pa.array(c) for c in sums.T.copy())],
                                             ["row", "tokens", "known", "logs", "score"])

    sums = scratch.save(
        rows.select("row", "training", "text").mapInArrow(send, columns)
        .repartitionById(buckets, F.col("bucket")).mapInArrow(look_up, columns)
        .repartitionById(buckets, F.col("bucket"))
        .mapInArrow(per_row, "row bigint, tokens double, known double, logs double, score double"), "sums")
    ids = scratch.save(rows.select("doc_id", "training", "row"), "ids")
    copies = ids.groupBy("row").agg(F.count("*").alias("copies")).where("copies > 1")
    norm = F.lit(float(np.log10(model.total + model.distinct + 1)))
    share = F.coalesce("copies", F.lit(1))
    n_tokens = F.round(F.col("tokens") / share).cast("long")
    return ids.join(sums, "row").join(copies, "row", "left").select(
        "doc_id", "training", n_tokens.alias("n_tokens"), F.round(F.col("known") / share).cast("long").alias("n_known"),
        F.lit(model.total).cast("long").alias("train_tokens"),
        (F.col("logs") / share - n_tokens * norm).alias("base_score"), (F.col("score") / share).alias("score"))
