"""Document fingerprints from spot signatures: the content words that follow common words.

Everything here is a column expression or a DataFrame operation.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import text_rows

# Frequent function words of English, German, French and Spanish.
ANCHORS = """
a an and are as at be by for from in is it of on that the this to was were with
auf das dem den der des die ein eine ist mit nicht und von zu
au aux ce dans du est et il la le les pour que qui sur un une
con del el en es las los para por se una y de
""".split()
CELLS = 1 << 14
BUCKET_BYTES = 12 << 20


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed a single time, however often ``use`` refers to it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def signatures(text: Column) -> Column:
    """Sorted distinct hashes of a text's spots.

    A spot is a chain of two content words after an anchor; anchors inside
    the chain are skipped.  Words are runs of letters, lower-cased.  A text
    without any spot has one signature, the hash of all its characters.
    """
    def flagged(words: Column) -> Column:
        return F.zip_with(words, F.concat(F.array(F.lit("")), words), lambda word, before: F.when(
            word.isNull() | (word == "") | word.isin(ANCHORS), F.lit("")).when(
            before.isin(ANCHORS), F.concat(F.lit("#"), word)).otherwise(word))

    def chains(content: Column) -> Column:
        following = F.slice(content, F.lit(2), F.greatest(F.size(content), F.lit(1)))
        return F.zip_with(content, following, lambda first, second: F.when(
            first.startswith("#") & second.isNotNull(), F.xxhash64(first, F.ltrim(second, F.lit("#")))))

    words = F.split(F.regexp_replace(F.lower(text), r"[^\p{L}]+", " "), " ")
    content = F.filter(once(words, flagged), lambda word: word != "")
    spots = F.array_sort(F.array_distinct(F.filter(once(content, chains), lambda spot: spot.isNotNull())))
    return once(spots, lambda found: F.when(F.size(found) > 0, found).otherwise(F.array(F.xxhash64(text))))


def fingerprint(spots: Column) -> Column:
    """Signatures as text: 16 hexadecimal digits each."""
    return F.array_join(F.transform(spots, lambda spot: F.lpad(F.lower(F.hex(spot)), 16, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Jaccard similarity of two sorted signature sets."""
    both = F.size(F.array_intersect(a, b))
    return both / (F.size(a) + F.size(b) - both)


def length_part(spots: Column, threshold: float) -> Column:
    """Partition by set size: sets similar by ``threshold`` or more lie in the same or adjacent parts."""
    return F.floor(F.log(F.size(spots).cast("double")) / F.log(F.lit(1 / threshold))).cast("int")


def similar_fingerprints(signed: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Pairs (a, b, likeness) of distinct signature sets that are similar by ``threshold`` or more.

    ``signed`` has doc_id and spots.  Equal sets are represented by their smallest id.
    Sets meet only in their own or the next size partition, and only through one of
    the signatures that similar sets must share (all but ``threshold`` of them, in hash order).
    """
    sets = signed.groupBy("spots").agg(F.min("doc_id").alias("id"))
    size = F.size("spots")
    keys = F.slice("spots", 1, (size - F.ceil(size * threshold) + 1).cast("int"))
    rows = sets.select("id", "spots", length_part(F.col("spots"), threshold).alias("part"), F.explode(keys).alias("key"))
    left = rows.select("key", F.col("id").alias("a"), F.col("spots").alias("spots_a"), F.explode(
        F.array("part", F.col("part") + 1)).alias("part"))
    right = rows.select("key", "part", F.col("id").alias("b"), F.col("spots").alias("spots_b"))
    pairs = left.join(right, ["key", "part"]).where(
        (F.col("a") != F.col("b")) & (F.least(F.size("spots_a"), F.size("spots_b"))
                                      >= threshold * F.greatest(F.size("spots_a"), F.size("spots_b"))))
    return (pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"),
                         likeness(F.col("spots_a"), F.col("spots_b")).alias("likeness"))
            .where(F.col("likeness") >= threshold).distinct())


def with_next(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, text and next_text: the text with the next smaller id; the smallest is followed by the largest.

    Rows are dealt to ranges of ids by counts per cell (at most ``CELLS`` rows,
    broadcast), and the first row of each range is also sent to the range above,
    so neighbours meet after one shuffle.  Null ids come last; texts that are null are empty.
    """
    rows = text_rows(docs, doc_id, text)
    low, high, n, size = rows.agg(F.min("doc_id"), F.max("doc_id"), F.count("*"),
                                  F.sum(F.octet_length("text"))).first()
    per_range = max(1, int(n * BUCKET_BYTES / max(size or 1, 1)))
    width = ((high or 0) - (low or 0)) // CELLS + 1
    rows = rows.withColumn("cell", F.coalesce(F.expr(f"(doc_id - {low or 0}L) div {width}L"), F.lit(-1)))
    cells = rows.groupBy("cell").agg(F.count("*").alias("n"), F.max("doc_id").alias("top"))
    before = F.sum("n").over(Window.orderBy("cell").rowsBetween(Window.unboundedPreceding, 0)) - F.col("n")
    cells = cells.select("cell", "top", F.floor(before / per_range).alias("range"))
    tops = cells.groupBy("range").agg(F.max("top").alias("doc_id"))
    order = Window.orderBy("range")
    tops = tops.select("doc_id", F.coalesce(F.lead("range").over(order), F.min("range").over(
        order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))).alias("above"))
    dealt = (rows.join(F.broadcast(cells.select("cell", "range")), "cell").join(F.broadcast(tops), "doc_id", "left")
             .select("doc_id", "text", F.explode(F.filter(F.array(
                 F.struct(F.col("range"), F.lit(False).alias("copy")),
                 F.struct(F.col("above").alias("range"), F.lit(True).alias("copy"))),
                 lambda to: to["range"].isNotNull())).alias("to")))
    follow = Window.partitionBy("to.range").orderBy("to.copy", F.col("doc_id").desc_nulls_last())
    return (dealt.withColumn("next_text", F.lead("text").over(follow)).where(~F.col("to.copy"))
            .select("doc_id", "text", F.coalesce("next_text", "text").alias("next_text")))
