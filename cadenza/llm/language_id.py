"""Language identification by compression: the language whose sample text, as a zstandard
raw-content dictionary, shrinks a text most."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
SLICE_CHARS = 1000
BLOCK_BYTES = 16384
START_BYTES = 100
HELD_OUT = 5
NOT_LETTERS = re.compile(r"[\W\d_]+")


def letters(text: str) -> bytes:
    """Lower-cased words with single spaces between them; empty if the text has no letter."""
    words = NOT_LETTERS.sub(" ", text.lower()).strip()
    return words.encode("utf-8", "replace") if any(map(str.isalpha, words)) else b""  # not for signs such as a half


def compressed(text: bytes, coder: zstandard.ZstdCompressor) -> int:
    """Bytes of a text compressed in blocks."""
    return sum(len(coder.compress(text[i:i + BLOCK_BYTES])) for i in range(0, len(text), BLOCK_BYTES))


@dataclass(frozen=True)
class LanguageModel:
    """Sample text per language, the most frequent language first (it wins ties).

    ``margin`` and ``gain`` are the least that texts of these languages show: how many bytes,
    relative to those with the best dictionary, the second best needs more, and how many
    more no dictionary needs.
    """

    samples: dict[str, bytes]
    margin: float = 0.03
    gain: float = 0.2

    def compressors(self) -> dict[str, zstandard.ZstdCompressor]:
        made = {}
        for lang, sample in self.samples.items():
            settings = zstandard.ZstdCompressionParameters.from_level(
                5, source_size=BLOCK_BYTES, dict_size=len(sample), min_match=3,
                strategy=zstandard.STRATEGY_LAZY, write_content_size=0, write_checksum=0, write_dict_id=0)
            words = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            words.precompute_compress(compression_params=settings)
            made[lang] = zstandard.ZstdCompressor(dict_data=words, compression_params=settings)
        return made

    def fitted(self, held_out: list[tuple[str, bytes]]) -> LanguageModel:
        """The same samples with limits from held-out texts.

        The margin's is a quarter of its 5th percentile, the gain's half of that over the texts' starts.
        """
        coders, plain, found = self.compressors(), plain_compressor(), []
        for lang, text in held_out:
            sizes = {k: compressed(text, c) for k, c in coders.items()} | ({} if len(coders) > 1 else {"": compressed(text, plain)})
            best, second = sorted(sizes.values())[:2]
            if sizes.get(lang) == best:
                start = text[:START_BYTES]
                least = min(compressed(start, c) for c in coders.values())
                found.append((second / best - 1, compressed(start, plain) / least - 1))
        if not found:
            return self
        margin, gain = np.quantile(found, 0.05, axis=0) / (4, 2)
        return LanguageModel(self.samples, float(margin), float(gain))


def plain_compressor() -> zstandard.ZstdCompressor:
    """Compresses as the languages' compressors do, without a dictionary."""
    return zstandard.ZstdCompressor(compression_params=zstandard.ZstdCompressionParameters.from_level(
        5, source_size=BLOCK_BYTES, min_match=3, strategy=zstandard.STRATEGY_LAZY, write_content_size=0,
        write_checksum=0, write_dict_id=0))


def learn_languages(labelled: DataFrame, text: str = "text", lang: str = "lang",
                    sample_bytes: int = 65536) -> LanguageModel:
    """Draw each language's dictionary from rows with a non-null label.

    About twice ``sample_bytes`` per language reach the driver: a passage of 1,000
    characters from each of a few texts, chosen by a hash of the text, so that
    copies count once.  Labels decide which languages exist.  Every fifth passage stays out of
    the dictionaries and sets the limits of what counts as a text of these languages.
    """
    rows = (labelled.where(F.col(lang).isNotNull() & (F.length(text) > 0))
            .select(F.col(lang).alias("lang"), F.col(text).alias("text"), F.xxhash64(text).alias("hash")))
    sizes = rows.groupBy("lang").agg(F.approx_count_distinct("hash").alias("texts"), F.count("*").alias("n"),
                                     F.avg(F.least(F.length("text"), F.lit(SLICE_CHARS))).alias("chars"))
    sizes = sizes.collect()  # one row a language
    if not sizes:
        return LanguageModel({})
    share = F.create_map(*[x for r in sizes for x in (
        F.lit(r["lang"]), F.lit(min(1.0, 2 * sample_bytes / max(r["chars"], 1) / max(r["texts"], 1))))])
    start = F.pmod(F.col("hash"), F.greatest(F.length("text") - SLICE_CHARS, F.lit(1))).cast("int") + 1
    drawn = (rows.where(F.pmod("hash", F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))
             .select("lang", "hash", F.substring(F.col("text"), start, F.lit(SLICE_CHARS)).alias("part"))
             .dropDuplicates(["lang", "hash"]).collect())
    samples: dict[str, list[bytes]] = {r["lang"]: [] for r in sorted(sizes, key=lambda r: (-r["n"], r["lang"]))}
    held_out = []
    for i, r in enumerate(sorted(drawn, key=lambda r: (r["lang"], r["hash"]))):
        part = letters(r["part"])
        if i % HELD_OUT == HELD_OUT - 1 and len(samples[r["lang"]]) > 1 and part:
            held_out.append((r["lang"], part))
        else:
            samples[r["lang"]].append(part)
    joined = {k: b" ".join(v)[:sample_bytes] for k, v in samples.items()}
    return LanguageModel({k: v for k, v in joined.items() if len(v) >= 8}).fitted(held_out)


def language_of(text: Column, model: LanguageModel, long_bytes: int = 200) -> Column:
    """Struct of lang, score and accepted for a text column.

    Whole texts are compressed in blocks with every language's dictionary;
    the smallest total wins.  ``score`` (0 to 1) halves the weight of a language
    with each byte it needs more than the best.  ``und`` with score 0 stands for a
    null text or one without a letter.  ``accepted`` is false for those, and for texts whose
    best language leads by less than the model's ``margin``.  Texts of up to ``long_bytes``
    compressed bytes often end in a tie between learned languages; they are accepted if a
    dictionary shrinks them by the model's ``gain``, which it does not for other languages.
    A few words may be too little for that and are rejected then.
    """
    @F.pandas_udf("lang string, score double, accepted boolean")
    def classify(texts: pd.Series) -> pd.DataFrame:
        coders = model.compressors()
        names, plain_coder, out = list(coders), plain_compressor(), []
        for value in texts:
            plain = letters(value) if value else b""
            if not plain or not names:
                out.append((UNKNOWN, 0.0, False))
                continue
            sizes = np.array([compressed(plain, c) for c in coders.values()])
            best = int(sizes.argmin())
            score = float(1 / np.exp2(np.maximum(-60.0, sizes[best] - sizes)).sum())
            short = sizes[best] <= long_bytes
            bare = compressed(plain, plain_coder) if short or len(names) == 1 else 0
            second = np.partition(sizes, 1)[1] if len(names) > 1 else bare
            accepted = (bare >= (1 + model.gain) * sizes[best] if short else second >= (1 + model.margin) * sizes[best])
            out.append((names[best], score, bool(accepted)))
        return pd.DataFrame(out, columns=["lang", "score", "accepted"])

    return classify(text)
