"""Mixing sources to target weights by iterative proportional fitting, then calibrated sampling.

Everything here is a column expression or a DataFrame operation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import Scratch, free_name

SWEEPS = 4
MAX_BROADCAST_CELLS = 100_000


def token_estimate(text: Column) -> Column:
    """Words of a text, counted by its white space; one for an empty or null text."""
    text = F.coalesce(text, F.lit(""))
    return (F.length(text) - F.length(F.translate(text, " \n\t\r", "")) + 1).cast("double")


def document_kind(text: Column) -> Column:
    """A coarse topic: legal notices, tables or prose."""
    return (F.when(F.lower(text).rlike("licen[sc]e|all rights reserved|copyright"), "legal")
            .when(text.contains(" | "), "tables").otherwise("prose"))


def rake(cells: DataFrame, margins: list[str], scratch: Scratch, power: float, keep: float,
         tolerance: float = 1e-6) -> DataFrame:
    """Fit cell weights, the cells' shares of the tokens kept, to target shares of every margin.

    ``cells`` has one row per combination of ``margins`` with its ``tokens``.  The
    target share of a value is its token share to the ``power``, normalised: 1 keeps the corpus
    as it is, 0 gives every value the same weight.  ``keep`` of all tokens are kept, and no
    cell gives more than it has (its ``room``): a value too small for its target gives all, and
    the others share the rest in proportion to their targets.  Sweeps over the margins repeat
    until the shares of all margins are within ``tolerance`` of their targets, which all
    margins of a full table reach; at most 100 sweeps, as combinations that don't
    occur can make targets contradict each other.
    """
    every = Window.partitionBy(F.lit(1))
    total = F.sum("tokens").over(every)
    fitted = cells.withColumns({"weight": F.col("tokens") / total, "room": F.col("tokens") / (total * keep)})
    for m in margins:
        shares = cells.groupBy(m).agg(F.sum("tokens").alias("tokens"))
        shares = shares.select(m, (F.col("tokens") / (total * keep)).alias("most"),
                               F.pow(F.col("tokens") / total, F.lit(power)).alias("share"))
        scarce = every.orderBy(F.col("most") / F.col("share"), m)
        # If the scarcest values give all they have, the others get this multiple of their share; the highest is the right one.
        multiple = ((1 - F.sum("most").over(scarce.rowsBetween(Window.unboundedPreceding, 0)) + F.col("most"))
                    / F.sum("share").over(scarce.rowsBetween(0, Window.unboundedFollowing)))
        shares = shares.withColumn("multiple", multiple).select(
            m, F.least("most", F.col("share") * F.max("multiple").over(every)).alias(f"target_{m}"))
        fitted = fitted.join(shares, m)
    for turn in range(100 // SWEEPS):
        for _ in range(SWEEPS):
            for m in margins:
                fitted = fitted.withColumn("weight", F.least("room", F.col("weight") * F.col(f"target_{m}")
                                                             / F.sum("weight").over(Window.partitionBy(m))))
        fitted = scratch.save(fitted, f"weights-{turn}")
        off = [F.max(F.abs(F.col(f"now_{m}") - F.col(f"target_{m}"))) for m in margins]
        errors = (fitted.withColumns({f"now_{m}": F.sum("weight").over(Window.partitionBy(m)) for m in margins})
                  .agg(*off).first())
        if max((e or 0.0) for e in errors) <= tolerance:
            break
    return fitted


def mix_sources(docs: DataFrame, margins: dict[str, Column], tokens: Column, power: float = 0.85, seed: int = 0,
                doc_id: str = "doc_id", keep: float = 0.3) -> DataFrame:
    """``docs`` with a struct column ``mix``: the margins' values, tokens, probability and kept.

    ``keep`` is the token budget, as a share of all tokens (over 0, up to 1).  Each document is
    kept with the probability that gives its cell its fitted part of the budget, so the expected
    tokens kept have the target shares.  Cells too small for their part keep all their
    documents, and the others make up for them.  The draw is a
    hash of seed and id: it is the same on every run, and copies of a row share it.
    Null margin values are a value of their own.  The column's name gets underscores
    appended if ``docs`` has it already.
    """
    scratch = Scratch(docs.sparkSession, "mixing")
    mix, names = free_name(docs, "mix"), list(margins)
    values = {m: F.coalesce(c.cast("string"), F.lit("(none)")) for m, c in margins.items()}
    facts = F.struct(*[v.alias(m) for m, v in values.items()], tokens.alias("tokens"))
    cells = scratch.save(docs.select(facts.alias("f")).groupBy(*[F.col(f"f.{m}").alias(m) for m in names])
                         .agg(F.sum("f.tokens").alias("tokens")), "cells")
    fitted = rake(cells, names, scratch, power, keep)
    rates = fitted.select(F.struct(*names).alias("cell_of_mix"), (F.col("weight") / F.col("room")).alias("rate_of_mix"))
    if cells.count() <= MAX_BROADCAST_CELLS:
        rates = F.broadcast(rates)
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col(f"`{doc_id}`")), F.lit(1 << 52)) / F.lit(float(1 << 52))
    found = docs.withColumn(mix, facts)
    found = found.join(rates, F.struct(*[F.col(f"{mix}.{m}").alias(m) for m in names]) == F.col("cell_of_mix"))
    return (found.withColumn(mix, F.struct(f"{mix}.*", F.col("rate_of_mix").alias("probability"),
                                           (draw < F.col("rate_of_mix")).alias("kept")))
            .select(*[F.col(f"`{c}`") for c in docs.columns], mix))
