"""The corpus jobs over a folder of tables: (spark, folder) -> DataFrame, reading <folder>/documents.parquet."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import work_dir
from . import (exact_dedup, language_id, language_model, mixing, near_dedup, packing, passage_dedup, shard_shuffle,
               spot_signatures, suffix_dedup, web_archives)

SHARDS = 24


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def remainder(parts: int) -> Column:
    """A document's part of a fixed split: crc32 of its id as text, modulo ``parts``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For each document the one that stays of its group of equal texts, and the group's size."""
    return exact_dedup.duplicate_groups(documents(spark, folder))


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and place of each document after a random shuffle into 24 shards with equal row counts."""
    docs = documents(spark, folder).select("doc_id", "text")
    table, shard, slot = shard_shuffle.write_shards(docs, SHARDS, seed=17)
    text = F.coalesce("text", F.lit(""))
    return table.select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
                        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("rows").alias("law"),
                        F.col(shard).alias("shard"), F.col(slot).alias("slot"),
                        F.lit(None).cast("int").alias("grown_shard"))


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language and score of each document; a third of the documents is held out from learning."""
    docs = documents(spark, folder)
    model = language_id.learn_languages(docs.where(remainder(3) != 1).select("text", "lang"))
    found = docs.select("doc_id", (remainder(3) == 1).alias("held_out"),
                        language_id.language_of(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.accepted")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences of 1,024 tokens."""
    def pieces_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for number, pieces, ids in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                rows += [p | {"ids_crc32": zlib.crc32(ids[4 * p["offset"]:4 * (p["offset"] + p["length"])]),
                              "sequence_id": number} for p in pieces]
            yield pa.RecordBatch.from_pylist(rows, pa.schema([(c, pa.int64()) for c in columns]))

    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    packed = packing.pack_documents(documents(spark, folder), packing.default_ranks())
    return packed.mapInArrow(pieces_of, ", ".join(f"{c} bigint" for c in columns))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by a similarity of 0.8 or more of their two-word shingles."""
    return near_dedup.near_duplicates(documents(spark, folder), length=2)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document, and how many lie in a run of 20 words that also occurs earlier."""
    left = passage_dedup.without_repeated_passages(documents(spark, folder))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes of each document, and how many lie in a string of 100 bytes that also occurs earlier."""
    left = suffix_dedup.without_repeated_strings(documents(spark, folder))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("content", 256).alias("kept_sha256"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Spot-signature fingerprints of each document and of an edited copy, whose second half is the next document's start.

    Their likeness shows what the fingerprint keeps of half a text, and of an unrelated one.
    """
    rows = spot_signatures.with_next(documents(spark, folder))
    half = F.floor(F.length("text") / 2).cast("int")
    rows = rows.withColumn("n_chars", F.length("text").cast("long")).withColumn(
        "edited", F.concat(F.left("text", F.length("text") - half), F.left("next_text", half)))
    signed = rows.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
                         *[spot_signatures.signatures(F.col(c)).alias(to)
                           for c, to in (("text", "own"), ("edited", "other"), ("next_text", "next"))])
    own, other, following = F.col("own"), F.col("other"), F.col("next")
    return signed.select(
        "doc_id", "n_chars", "edited_sha256", spot_signatures.fingerprint(own).alias("fingerprint"),
        spot_signatures.fingerprint(other).alias("edited_fingerprint"),
        spot_signatures.likeness(own, other).alias("near_edited"),
        spot_signatures.likeness(own, following).alias("near_next"),
        spot_signatures.length_part(own, 0.8).alias("length_part"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's probability of being kept when sources, languages and kinds of text are evened out."""
    return mixed(documents(spark, folder)).select("doc_id", "mix.*")


def mixed(docs: DataFrame) -> DataFrame:
    """Documents with their part in the mix by source, language and kind of text; half of all tokens are kept."""
    text = F.col("text")
    return mixing.mix_sources(docs, {"source": F.col("source"), "lang": F.col("lang"),
                                     "topic": mixing.document_kind(text)}, mixing.token_estimate(text), seed=5, keep=0.5)


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of each document by word counts and by the words before each word; a seventh is held out."""
    scored = language_model.score_texts(documents(spark, folder), remainder(7) != 2)
    return scored.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Each page as web archives hold it: its payload's size and digest, and the page that a repeated one refers to."""
    packages = web_archives.write_packages(spark.read.parquet(f"{folder}/pages.parquet"), work_dir(spark, "pages"))
    found = web_archives.read_packages(packages)
    number = {c: F.nullif(F.regexp_extract(c, "urn:page:(-?[0-9]+)", 1), F.lit("")).cast("long")
              for c in ("record_id", "refers_to")}
    return found.select(number["record_id"].alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                        number["refers_to"].alias("refers_to"))
