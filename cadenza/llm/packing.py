"""Packing tokenised documents into sequences of fixed length by harmonic classes."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import Scratch, text_rows

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A single space between two words always starts a new token, so texts may be cut before it.
WORD_GAP = re.compile(r"(?<=\S) (?=\S)")
ENCODE_CHARS = 1 << 16
END_OF_TEXT = "<|endoftext|>"  # where a text has this, it is one token, with the id after all ranks
PIECE = "struct<doc_id: bigint, start: bigint, length: bigint, doc_tokens: bigint, offset: bigint>"
PACKED = f"sequence_id bigint, pieces array<{PIECE}>, ids binary"
SECOND_ROUND = 1 << 30
BATCH = 512


class Classes:
    """Lengths by reciprocal of the capacity: class j holds pieces of up to capacity / j tokens, j to a sequence.

    Up to j = 16 every class exists, then each is about an eighth finer.  A
    length that would waste over 1/32 of its class is cut: the largest full class
    length below it comes off, until the rest fits well or is short.
    """

    def __init__(self, capacity: int):
        self.capacity = capacity
        counts = list(range(1, min(16, capacity) + 1))
        while counts[-1] < capacity:
            counts.append(min(capacity, counts[-1] + max(1, counts[-1] // 8)))
        self.count_of = np.zeros(capacity + 1, np.int64)
        for j in counts:
            self.count_of[1:capacity // j + 1] = j
        self.cuts: list[list[int]] = [[]]
        for n in range(1, capacity + 1):
            room = capacity // self.count_of[n]
            smaller = [capacity // j for j in counts if capacity // j < n]
            fits = n <= capacity // 16 or (room - n) * 32 <= room or not smaller
            self.cuts.append([n] if fits else [smaller[0], *self.cuts[n - smaller[0]]])


def load_ranks(path: str) -> dict[bytes, int]:
    """Byte-pair ranks from a text file with one base64 token and its rank a line."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


def coder_for(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks,
                             special_tokens={END_OF_TEXT: max(ranks.values()) + 1})


def encode(coder: tiktoken.Encoding, text: str) -> np.ndarray:
    """Token ids of a whole text; long texts are encoded between words, with the same ids."""
    parts, at = [], 0
    while len(text) - at > 2 * ENCODE_CHARS and (gap := WORD_GAP.search(text, at + ENCODE_CHARS)):
        parts.append(coder.encode_to_numpy(text[at:gap.start()], allowed_special="all"))
        at = gap.start()
    parts.append(coder.encode_to_numpy(text[at:], allowed_special="all"))
    return np.concatenate(parts).astype("<u4")


class Bins:
    """Open sequences of one worker, one per class, and the finished ones as Arrow batches."""

    def __init__(self, classes: Classes, first_id: int):
        self.classes, self.next_id = classes, first_id
        self.open: dict[int, list] = {}
        self.done: list[tuple[int | None, list]] = []

    def add(self, piece: tuple, ids: np.ndarray) -> None:
        count = int(self.classes.count_of[len(ids)])
        held = self.open.setdefault(count, [])
        held.append((piece, ids))
        if len(held) == count:
            self.close(self.open.pop(count))

    def close(self, held: list) -> None:
        self.done.append((self.next_id, held))
        self.next_id += 1

    def batches(self, at_least: int = 1) -> Iterator[pa.RecordBatch]:
        if len(self.done) < at_least:
            return
        rows = {"sequence_id": [], "pieces": [], "ids": []}
        for number, held in self.done:
            offsets = np.cumsum([0, *(len(ids) for _, ids in held)])
            rows["sequence_id"].append(number)
            rows["pieces"].append([dict(zip(("doc_id", "start", "length", "doc_tokens", "offset"), (*p, int(o)),
                                            strict=True)) for (p, _), o in zip(held, offsets, strict=False)])
            rows["ids"].append(b"".join(ids.tobytes() for _, ids in held))
        self.done = []
        piece = pa.struct([(k, pa.int64()) for k in ("doc_id", "start", "length", "doc_tokens", "offset")])
        yield pa.RecordBatch.from_pydict({"sequence_id": pa.array(rows["sequence_id"], pa.int64()),
                                          "pieces": pa.array(rows["pieces"], pa.list_(piece)),
                                          "ids": pa.array(rows["ids"], pa.binary())})


def pack_documents(docs: DataFrame, ranks_file: str, capacity: int = 1024, separator: int = 0,
                   doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokenise whole texts and pack them into sequences of at most ``capacity`` tokens.

    Each document is followed by ``separator`` (a null or empty text is that id
    alone).  Pieces fall into harmonic classes, and every worker fills the
    sequences of a class with its fixed number of pieces, without knowing of
    other workers.  What is left in open sequences, a few pieces per class and
    worker, is packed once more by fewer workers, which lay their last pieces
    end to end.

    Returns one row a sequence: sequence_id, pieces (doc_id, start in the
    document, length, doc_tokens, offset in the sequence) and ids, the tokens
    as little-endian unsigned 32-bit numbers without padding.
    """
    spark = docs.sparkSession
    ranks = spark.sparkContext.broadcast(load_ranks(ranks_file))  # a vocabulary file
    scratch = Scratch(spark, "packing")

    def first_round(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = coder_for(ranks.value)
        classes, end = Classes(capacity), np.array([separator], "<u4")
        bins = Bins(classes, TaskContext.get().partitionId() << 32)
        for batch in batches:
            for i, value in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = np.concatenate([encode(coder, value.as_py()), end])
                whole = len(ids) // capacity
                at = 0
                for n in [capacity] * whole + classes.cuts[len(ids) - whole * capacity]:
                    bins.add((i, at, n, len(ids)), ids[at:at + n])
                    at += n
                yield from bins.batches(BATCH)
        bins.done += [(None, [one]) for held in bins.open.values() for one in held]
        yield from bins.batches()

    def second_round(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = Bins(Classes(capacity), (SECOND_ROUND + TaskContext.get().partitionId()) << 32)
        for batch in batches:
            for pieces, ids in zip(batch.column("pieces").to_pylist(), batch.column("ids").to_pylist(), strict=True):
                p = pieces[0]
                bins.add((p["doc_id"], p["start"], p["length"], p["doc_tokens"]), np.frombuffer(ids, "<u4"))
            yield from bins.batches(BATCH)
        held, room = [], capacity
        for (i, start, _, total), ids in (one for rest in bins.open.values() for one in rest):
            at = 0
            while at < len(ids):
                part = ids[at:at + room]
                held.append(((i, start + at, len(part), total), part))
                at, room = at + len(part), room - len(part)
                if not room:
                    bins.close(held)
                    held, room = [], capacity
        if held:
            bins.close(held)
        yield from bins.batches()

    packed = scratch.save(text_rows(docs, doc_id, text).mapInArrow(first_round, PACKED), "first", codec="zstd")
    workers = max(1, docs.rdd.getNumPartitions() // 64)
    rest = packed.where(F.col("sequence_id").isNull()).repartition(workers).mapInArrow(second_round, PACKED)
    return packed.where(F.col("sequence_id").isNotNull()).unionByName(scratch.save(rest, "second", codec="zstd"))


def default_ranks() -> str:
    """The rank file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
