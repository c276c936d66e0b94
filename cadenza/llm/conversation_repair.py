"""Repair of the structure of conversations with the fewest edits.

A sound conversation is empty, or has an optional system turn and then pairs of
a user and an assistant turn.  Rows may be kept, given another role or deleted,
and turns without text may be inserted.  What an edit costs depends only on a
row's role and fault, so a conversation is a short text over ten symbols, and
its cheapest repair is a product of one small matrix per symbol: the cheapest
way from each state of the grammar to each other one, with the edits on that way.

Conversations repeat the same stretches over and over.  Frequent neighbours
are replaced by a new symbol until no pair repeats (Larsson and Moffat,
"Offline Dictionary-Based Compression"); a new symbol's matrix is the product
of its two parts.  So each repeated stretch is solved once, for all
conversations that have it.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import cache, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from .common import Scratch

SPACES = " \t\n\x0b\x0c\r"
RETYPE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5  # costs of edits, and of a truncated row that stays
START, SYSTEM, USER, ASSISTANT = range(4)       # states: the role of the last turn
AFTER = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
MUST_GO = "x"                                   # symbol of a blank or repeated row
FIRST_RULE = 0x100                              # symbols from here on stand for two others


class Edits:
    """A row of edits, held as its two parts until its text is needed."""
    __slots__ = ("parts", "text")

    def __init__(self, text: str | None = None, parts: tuple[Edits, Edits] | None = None):
        self.text, self.parts = text, parts

    def __str__(self) -> str:
        if self.text is None:
            found, left = [], [self]
            while left:
                edits = left.pop()
                if edits.text is None:
                    left += reversed(edits.parts)
                else:
                    found.append(edits.text)
            self.text, self.parts = "".join(found), None
        return self.text


Matrix = dict[tuple[int, int], tuple[int, Edits]]


def better(new: tuple[int, Edits], old: tuple[int, Edits] | None) -> bool:
    """Cheaper, or as cheap and first in the order of the edits' letters.

    Of two ways with equal costs none is the beginning of the other, as further
    insertions would cost more.  So the order stays when both are continued.
    """
    return old is None or new[0] < old[0] or new[0] == old[0] and str(new[1]) < str(old[1])


def product(left: Matrix, right: Matrix) -> Matrix:
    """The cheapest ways through both."""
    out: Matrix = {}
    for (a, b), (cost, edits) in left.items():
        for (c, d), (more, then) in right.items():
            if b == c:
                way = cost + more, Edits(parts=(edits, then))
                if better(way, out.get((a, d))):
                    out[a, d] = way
    return out


@cache
def insertions() -> Matrix:
    """Ways that only insert turns; more than two in a row lead to no new state."""
    none = {(state, state): (0, Edits("")) for state in range(4)}
    one = none | {(a, b): (INSERT, Edits("I")) for role in "ua" for a, b in AFTER[role].items()}
    return product(one, one)


@cache
def terminal(symbol: str) -> Matrix:
    """Ways over one row, with any insertions before it.

    Small letters are the first letters of roles, ``o`` stands for other roles;
    a capital marks a truncated row.
    """
    ways: Matrix = {(state, state): (DELETE, Edits("D")) for state in range(4)}
    if symbol != MUST_GO:
        extra = TRUNCATED * symbol.isupper()
        for role, cost, edit in (("u", RETYPE, "R"), ("a", RETYPE, "R"), (symbol.lower(), 0, "K")):
            for between in AFTER.get(role, {}).items():
                way = cost + extra, Edits(edit)
                if better(way, ways.get(between)):
                    ways[between] = way
    return product(insertions(), ways)


class Grammar:
    """Symbols that stand for two others, with their matrices; shared by all texts that a task sees."""

    def __init__(self):
        self.rules: dict[str, str] = {}
        self.matrices: dict[str, Matrix] = {}

    def matrix(self, symbol: str) -> Matrix:
        return self.matrices[symbol] if symbol in self.matrices else terminal(symbol)

    def symbol_of(self, pair: str) -> str:
        if pair not in self.rules:
            self.rules[pair] = new = chr(FIRST_RULE + len(self.rules))
            self.matrices[new] = product(self.matrix(pair[0]), self.matrix(pair[1]))
        return self.rules[pair]

    def compressed(self, texts: Iterable[str]) -> dict[str, str]:
        """Each text with repeated pairs replaced, the most frequent first; pairs without a common symbol at once."""
        texts = list(texts)
        whole = "\n".join(texts)
        while True:
            pairs = Counter(map("".join, zip(whole, whole[1:])))
            taken: set[str] = set("\n")
            for pair, count in sorted(pairs.items(), key=lambda x: (-x[1], x[0])):
                if count > 1 and taken.isdisjoint(pair) and FIRST_RULE + len(self.rules) < 0xD800:
                    taken.update(pair)
                    whole = whole.replace(pair, self.symbol_of(pair))
            if len(taken) == 1:
                return dict(zip(texts, whole.split("\n"), strict=True))

    def repair(self, text: str) -> tuple[int, str]:
        """Cost and edits of the cheapest repair of a compressed text."""
        ways = reduce(product, map(self.matrix, text), {(START, START): (0, Edits(""))})
        ways = product(ways, insertions())
        ends = [ways[START, end] for end in (START, ASSISTANT) if (START, end) in ways]
        cost, edits = min(ends, key=lambda way: (way[0], str(way[1])))
        return cost, str(edits)


def roles_after(edits: str) -> str:
    """The first letter of the role that each edit leaves, ``-`` for a deletion; the length alone decides them."""
    turns = len(edits) - edits.count("D")
    left = iter("s" * (turns % 2) + "ua" * (turns // 2))
    return "".join("-" if edit == "D" else next(left) for edit in edits)


def repairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds cost, audit and roles to rows whose last column is a text of symbols."""
    grammar = Grammar()
    for batch in batches:
        texts = batch.column("symbols").to_pylist()
        if len(grammar.rules) > 20_000:
            grammar = Grammar()
        solved = {text: grammar.repair(short) for text, short in grammar.compressed(sorted(set(texts))).items()}
        costs, audits = zip(*(solved[t] for t in texts)) if texts else ((), ())
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:-1], pa.array(costs, pa.int64()), pa.array(audits, pa.string()),
             pa.array(map(roles_after, audits), pa.string())], [*batch.schema.names[:-1], "cost", "audit", "roles"])


def marked(turns: DataFrame) -> DataFrame:
    """Rows with their place in the conversation, the first fault of each, and the symbol of role and fault."""
    inside = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    same = Window.partitionBy("conv_id", "role", "text").orderBy("place")
    last = F.right(F.rtrim("text", F.lit(SPACES)), F.lit(1))
    rows = turns.withColumn("place", F.row_number().over(inside)).withColumn("initial", F.left("role", F.lit(1)))
    rows = rows.withColumn("before", F.lag("initial").over(inside)).withColumn("copy", F.row_number().over(same) > 1)
    rows = rows.withColumn("fault", F.when(last == "", "blank").when(F.col("copy"), "duplicate")
                           .when(~last.isin(".", "!", "?"), "truncated"))
    symbol = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("o")
    return rows.withColumn("symbol", F.when(F.col("fault").isin("blank", "duplicate"), MUST_GO)
                           .when(F.col("fault") == "truncated", F.upper(symbol)).otherwise(symbol))


def count_of(condition: Column) -> Column:
    return F.count_if(condition).cast("long")


def repair_conversations(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> tuple[DataFrame, DataFrame]:
    """What is wrong with each conversation, and its turns after the cheapest repair.

    The first table has a row per conversation: conv_id, gaps (missing turn
    numbers), blank, duplicate and truncated (rows by their first fault), illegal
    (neighbours whose roles don't follow each other), cost and audit.  The audit has a
    letter per edit: Keep, Rerole, Delete or Insert.  Of equally cheap repairs that
    with the first audit in ASCII order is taken.  The second table has conv_id,
    place (from 1), role and text of the repaired turns.

    Turns go by number, those without one first; turns with one number go by role
    and text.  A null role or text counts as one space, and a conversation without an
    id as one of its own.  A role counts by its first letter.  Blank rows and rows that
    repeat an earlier one are always deleted.  Empty tables give empty results, and
    other columns play no part.

    The result has a letter for every turn of a conversation in one row; texts
    are never gathered.
    """
    scratch = Scratch(turns.sparkSession, "conversations")
    plain = turns.select(F.col(f"`{conv_id}`").alias("conv_id"), F.col(f"`{turn}`").cast("long").alias("turn"),
                         *[F.coalesce(F.col(f"`{c}`").cast("string"), F.lit(" ")).alias(name)
                           for c, name in ((role, "role"), (text, "text"))])
    rows = scratch.save(marked(plain), "rows")
    symbols = F.array_sort(F.collect_list(F.struct("place", "symbol")))
    found = rows.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        *[count_of(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")],
        count_of(~F.concat("before", "initial").isin("su", "ua", "au")).alias("illegal"),
        F.array_join(F.transform(symbols, lambda x: x["symbol"]), "").alias("symbols"))
    kept = ", ".join(f"{name} {kind}" for name, kind in found.dtypes[:-1])
    solved = scratch.save(found.mapInArrow(repairs, f"{kept}, cost bigint, audit string, roles string"), "repairs")

    letters = F.arrays_zip(F.split("audit", "").alias("edit"), F.split("roles", "").alias("to"))
    edits = solved.where(F.col("audit") != "").select("conv_id", F.posexplode(letters).alias("at", "letter"))
    in_order = Window.partitionBy("conv_id").orderBy("at")
    edits = edits.select("conv_id", "letter.*", F.when(F.col("letter.edit") != "I", F.count_if(
        F.col("letter.edit") != "I").over(in_order)).alias("place"), F.count_if(
        F.col("letter.edit") != "D").over(in_order).alias("new_place")).where(F.col("edit") != "D")
    old = rows.select(F.col("conv_id").alias("of"), F.col("place").cast("long").alias("was"), "role", "text")
    new_role = F.when(F.col("edit") == "K", F.col("role")).when(F.col("to") == "u", "user").otherwise("assistant")
    repaired = edits.join(old, F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("place") == F.col("was")), "left")
    return solved.drop("roles"), repaired.select(
        "conv_id", F.col("new_place").alias("place"), new_role.alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """conv_id and sha256 of each conversation's ``role:text`` lines, for the second table of a repair.

    A task reads the turns in order and holds one batch of them at a time,
    however long a conversation is.
    """
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            done = []
            for conv_id, line in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if digest is None or conv_id != current:
                    if digest is not None:
                        done.append((current, digest.hexdigest()))
                    current, digest = conv_id, hashlib.sha256(line.encode())
                else:
                    digest.update(b"\n" + line.encode())
            yield table(done)
        if digest is not None:
            yield table([(current, digest.hexdigest())])

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{"conv_id": a, "sha256": b} for a, b in rows], schema)

    schema = pa.schema([("conv_id", to_arrow_type(turns.schema["conv_id"].dataType)), ("sha256", pa.string())])
    lines = turns.select("conv_id", "place", F.concat("role", F.lit(":"), "text").alias("line"))
    lines = lines.repartition("conv_id").sortWithinPartitions("conv_id", "place").drop("place")
    return lines.mapInArrow(digests, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, sha256 string")
