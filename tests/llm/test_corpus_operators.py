"""The corpus operators against plain Python on small made-up texts, with odd rows in every table."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from cadenza.llm import (exact_dedup, language_id, language_model, mixing, near_dedup, packing, passage_dedup,
                         shard_shuffle, spot_signatures, suffix_dedup)
from cadenza.llm.common import Scratch

SCHEMA = "doc_id bigint, text string, lang string, source string, shard int, n_chars bigint"


def sample(seed=1):
    """Made-up texts: copies, near copies, a shared passage, repeats inside a text, and null, empty and long ones."""
    rng = random.Random(seed)
    words = ["the", "of", "and", *("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(400))]
    texts = [" ".join(rng.choices(words, k=rng.choice([1, 5, 40, 90]))) for _ in range(40)]
    passage = " ".join(rng.choices(words, k=30))
    base = " ".join(rng.choices(words, k=120)).split()
    for i in range(8):
        near = list(base)
        near[i * 9] = f"changed{i}"
        texts.append(" ".join(near))
    texts += [texts[3], texts[3].replace(" ", "\n\t"), f"{texts[4]} {passage}", f"{passage} {passage} end",
              "The Same WORDS", "the same words", None, "", "   ", "é ü 漢字 " * 3, " ".join(rng.choices(words, k=30000))]
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 3, t, None if i % 7 == 0 else "xx", None if i % 5 == 0 else f"s{i % 3}", i, None)
            for i, t in enumerate(sample())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def texts(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


def test_exact_duplicates(docs, texts):
    plain = {i: re.sub("[\x20\x09-\x0d]+", " ", t) for i, t in texts.items()}
    for r in exact_dedup.duplicate_groups(docs).collect():
        same = [i for i, t in plain.items() if t == plain[r.doc_id]]
        assert (r.keep_id, r.group_size, r.kept) == (min(same), len(same), r.doc_id == min(same))
        assert r.text_sha256 == hashlib.sha256(plain[r.doc_id].encode()).hexdigest()
    left = exact_dedup.without_duplicates(docs.unionByName(docs))
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted(
        {t: i for i, t in sorted(plain.items(), reverse=True)}.values())


def brute_removed(items, length):
    """Which places of each sequence lie in a window that starts earlier too."""
    seen, out = set(), {}
    for i, items_of in sorted(items.items()):
        gone = [False] * len(items_of)
        for at in range(len(items_of) - length + 1):
            key = tuple(items_of[at:at + length])
            if key in seen:
                gone[at:at + length] = [True] * length
            seen.add(key)
        out[i] = gone
    return out


def test_repeated_passages(docs, texts):
    words = {i: t.encode().split() for i, t in texts.items()}
    gone = brute_removed(words, 20)
    for r in passage_dedup.without_repeated_passages(docs).collect():
        left = b" ".join(w for w, g in zip(words[r.doc_id], gone[r.doc_id], strict=True) if not g)
        assert (r.n_words, r.n_removed, r.text.encode()) == (len(words[r.doc_id]), sum(gone[r.doc_id]), left)


def test_repeated_strings(docs, texts):
    data = {i: t.encode() for i, t in texts.items()}
    gone = brute_removed(data, 100)
    for r in suffix_dedup.without_repeated_strings(docs).collect():
        flags = gone[r.doc_id]
        assert bytes(r.content) == bytes(b for b, g in zip(data[r.doc_id], flags, strict=True) if not g)
        assert (r.n_removed, r.n_spans) == (sum(flags), sum(g and not p for g, p in zip(flags, [False, *flags], strict=False)))


def test_near_duplicates(docs, texts):
    sets = {}
    for i, t in texts.items():
        w = t.lower().encode().split()
        sets[i] = {tuple(w[k:k + 2]) for k in range(max(1, len(w) - 1))} if w else set()
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 80 * len(sets[a] | sets[b]) and group[b] < group[a]:
                    group[a], changed = group[b], True
    for r in near_dedup.near_duplicates(docs, length=2).collect():
        assert (r.component_id, r.n_shingles) == (group[r.doc_id], len(sets[r.doc_id]))
        assert r.kept == (r.doc_id == r.component_id)


def test_links_to_the_smallest_component_of_a_large_key(spark):
    """Documents 1 and 3 are alike; 1 is the component that all others of the key are tied to."""
    words = [f"w{i}" for i in range(40)]
    texts = {1: " ".join(words), 2: " ".join(words[:20] + words[:19:-1]), 3: " ".join([*words, "more"])}
    rows = [(7, i, 40, i, 1) for i in texts]
    found = near_dedup.links_in_large_keys(
        spark.createDataFrame(rows, "key bigint, id bigint, n bigint, component bigint, low bigint"),
        spark.createDataFrame(list(texts.items()), "doc_id bigint, text string"), 2, 80, Scratch(spark, "links-test"))
    assert {tuple(sorted(r)) for r in found.collect()} == {(1, 3)}


def test_near_duplicates_of_a_large_group(spark):
    """Many edited copies of one made-up text, most of them just under or over the limit to each other."""
    rng = np.random.default_rng(3)
    base, rows = [f"w{i}" for i in range(401)], []
    for i in range(700):
        words = list(base)
        for at in rng.choice(401, rng.integers(8, 24), replace=False):
            words[at] = f"x{i}-{at // 40}-{rng.integers(3)}" if rng.random() < 0.7 else f"y{at}"
        rows.append((i, " ".join(words)))
    sets = [{*zip(t.split(), t.split()[1:], strict=False)} for _, t in rows]
    names = {s: i for i, s in enumerate(set().union(*sets))}
    table = np.zeros((len(rows), len(names)), np.float32)
    for i, found in enumerate(sets):
        table[i, [names[s] for s in found]] = 1
    both, size = table @ table.T, table.sum(axis=1)
    near, group = 100 * both >= 80 * (size[:, None] + size - both), np.arange(len(rows))
    while (lower := np.where(near, group, len(rows)).min(axis=1)).tolist() != group.tolist():
        group = lower
    found = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"), length=2).collect()
    assert 1 < len(set(group)) < len(rows)
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(group.tolist()))


def test_packing_round_trip(docs, texts):
    tokenizers = pytest.importorskip("tokenizers")
    folder = os.environ["TOKENIZER_DIR"]
    coder = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    found, padding = {}, 0
    rows = packing.pack_documents(docs, packing.default_ranks()).collect()
    for r in rows:
        ids = np.frombuffer(bytes(r.ids), "<u4")
        assert len(ids) <= 1024 and sum(p.length for p in r.pieces) == len(ids)
        padding += 1024 - len(ids)
        for p in r.pieces:
            found.setdefault(p.doc_id, []).append((p.start, ids[p.offset:p.offset + p.length]))
    assert len({r.sequence_id for r in rows}) == len(rows) and padding < 0.05 * 1024 * len(rows)
    for i, t in texts.items():
        assert np.concatenate([x for _, x in sorted(found[i], key=lambda x: x[0])]).tolist() == [
            *coder.encode(t, add_special_tokens=False).ids, 0]


def test_shards_hold_every_row_once(docs, texts):
    table, shard, slot = shard_shuffle.write_shards(docs, 5, seed=3)
    assert shard == "shard_" and set(docs.columns) < set(table.columns)
    rows = table.collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    places = {}
    for r in rows:
        places.setdefault(r[shard], []).append(r[slot])
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    sizes = [len(p) for p in places.values()]
    assert max(sizes) - min(sizes) <= 1


def test_languages(spark):
    rng = random.Random(2)
    parts = {"aa": ["tion", "the", "er", "ing"], "bb": ["ung", "sch", "ein", "keit"]}  # made-up languages
    rows = [(i, " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(30)), lang)
            for i in range(200) for lang in parts]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    model = language_id.learn_languages(frame.where("doc_id < 100"))
    odd = spark.createDataFrame([(900, None, None), (901, "", None), (902, "12 + 3", None)], frame.schema)
    found = frame.where("doc_id >= 100").unionByName(odd).select(
        "doc_id", "lang", language_id.language_of(F.col("text"), model).alias("f")).collect()
    assert all(r.f.lang == (r.lang or "und") and 0 <= r.f.score <= 1 and r.f.accepted == bool(r.lang) for r in found)
    others = [" ".join("".join(rng.choices(letters, k=6)) for _ in range(n))  # made-up texts of no learned language
              for letters in ("абвгдежзиклмнопрст", "αβγδεζηθικλμνξοπ", "jqvwxyzkpmf") for n in (20, 3000)]
    others = spark.createDataFrame([(t,) for t in others], "text string")
    assert not any(r[0] for r in others.select(language_id.language_of(F.col("text"), model)["accepted"]).collect())


def test_scores(docs, texts):
    training = F.col("doc_id") % 2 == 0
    words = {i: [*t.encode().lower().split(), None] for i, t in texts.items()}
    seen = [w for i in words if i % 2 == 0 for w in words[i]]
    counts = {w: seen.count(w) for w in set(seen)}
    for r in language_model.score_texts(docs, training).collect():
        base = sum(np.log10((counts.get(w, 0) + 1) / (len(seen) + len(counts) + 1)) for w in words[r.doc_id])
        assert r.base_score == pytest.approx(base) and r.score < 0 and r.train_tokens == len(seen)
        assert (r.n_tokens, r.n_known) == (len(words[r.doc_id]), sum(w in counts for w in words[r.doc_id]))


def test_restaurant_probabilities_add_up(spark):
    """After any word, the chances of all known words and of one unseen word sum to 1."""
    rng = random.Random(4)
    words = [f"w{i}" for i in range(60)]  # made-up words
    lines = [" ".join(rng.choices(words, weights=range(1, 61), k=50)) for _ in range(80)]
    texts = spark.createDataFrame([(t,) for t in lines], "text string")
    model = language_model.fit_restaurants(texts, 3, Scratch(spark, "restaurants"))
    ends = [language_model.tokens_of(t.encode()) for t in lines]
    seen, n = np.unique(np.concatenate([language_model.pairs_of(t) for t in ends]), return_counts=True)
    known = np.unique(np.concatenate(ends))
    for before in ends[0][:5]:
        outcomes = [*known, np.uint64(1 << 40)]
        pairs = np.sort([language_model.pairs_of(np.array([before, w]))[1] for w in outcomes])
        counts = np.array([n[seen == p].sum() for p in pairs])
        chances = 10 ** model.logs(pairs, counts, *model.seatings(pairs, counts))[1]
        assert chances.sum() == pytest.approx(1)


def test_contexts_predict_held_out_texts(spark):
    rng = random.Random(5)
    follows = {f"w{i}": [f"w{rng.randrange(300)}" for _ in range(4)] for i in range(300)}  # a made-up language

    def line():
        words = [f"w{rng.randrange(300)}"]
        while len(words) < 60:
            words.append(rng.choice(follows[words[-1]]))
        return " ".join(words)

    rows = spark.createDataFrame([(i, line()) for i in range(400)], "doc_id bigint, text string")
    held = [r for r in language_model.score_texts(rows, F.col("doc_id") % 4 != 0).collect() if not r.training]
    assert len(held) == 100 and all(r.score > 0.5 * r.base_score for r in held)


def test_mix_reaches_target_shares(spark):
    rows = [(i, "ab"[i % 10 == 0], "cd"[i % 3 == 0]) for i in range(6000)]
    frame = spark.createDataFrame(rows, "doc_id bigint, source string, lang string")
    mixed = mixing.mix_sources(frame, {"source": F.col("source"), "lang": F.col("lang")}, F.lit(1.0), power=0.5)
    for name, share in (("source", 0.9), ("lang", 2 / 3)):
        sums = {r[0]: r[1] for r in mixed.groupBy(f"mix.{name}").agg(F.sum("mix.probability")).collect()}
        want = share ** 0.5 / (share ** 0.5 + (1 - share) ** 0.5)
        assert max(sums.values()) / sum(sums.values()) == pytest.approx(want, abs=1e-3)


def test_small_cells_do_not_lower_the_mix(spark):
    rows = [(i, "ab"[i % 3 == 0], "cd"[i % 2]) for i in range(6000)] + [(6000, "rare", "c"), (6001, "rare", None)]
    frame = spark.createDataFrame(rows, "doc_id bigint, source string, lang string")
    mixed = mixing.mix_sources(frame, {"source": F.col("source"), "lang": F.col("lang")}, F.lit(1.0), power=0.5)
    rates = {r.doc_id: r.mix.probability for r in mixed.collect()}
    assert sum(rates.values()) == pytest.approx(0.3 * len(rows), rel=1e-3)
    assert max(rates.values()) <= 1 and rates[6001] > 0.99


def test_fingerprints(docs, texts):
    rows = spot_signatures.with_next(docs).collect()
    order = sorted(texts, reverse=True)
    assert {r.doc_id: r.next_text for r in rows} == {a: texts[b] for a, b in zip(order, [*order[1:], order[0]], strict=True)}
    signed = docs.select("doc_id", spot_signatures.signatures(F.coalesce("text", F.lit(""))).alias("spots"))
    sets = {r.doc_id: frozenset(r.spots) for r in signed.collect()}
    first = {s: i for i, s in sorted(sets.items(), reverse=True)}
    want = {(a, b) for s, a in first.items() for t, b in first.items()
            if a < b and len(s & t) >= 0.8 * len(s | t)}
    assert {(r.a, r.b) for r in spot_signatures.similar_fingerprints(signed).collect()} == want


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    for result in (exact_dedup.duplicate_groups(empty), exact_dedup.without_duplicates(empty),
                   passage_dedup.without_repeated_passages(empty), suffix_dedup.without_repeated_strings(empty),
                   near_dedup.near_duplicates(empty), packing.pack_documents(empty, packing.default_ranks()),
                   shard_shuffle.write_shards(empty, 3)[0], spot_signatures.with_next(empty),
                   language_model.score_texts(empty, F.lit(True)),
                   mixing.mix_sources(empty, {"source": F.col("source")}, F.lit(1.0))):
        assert result.count() == 0
    assert language_id.learn_languages(empty).samples == {}


def test_end_of_text_marks_are_one_token():
    import tokenizers
    folder = os.environ["TOKENIZER_DIR"]
    coder = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    own = packing.coder_for(packing.load_ranks(os.path.join(folder, "byte_bpe_50k.tiktoken")))
    for text in ("one <|endoftext|> two", "<|endoftext|><|endoftext|>", "<|endoftext", "a b " * 50_000 + "<|endoftext|> c"):
        assert packing.encode(own, text).tolist() == coder.encode(text, add_special_tokens=False).ids


def test_numeric_signs_are_no_letters():
    assert [language_id.letters(t) for t in ("\u00bd \u00b2", "\u2460\u2461", "7 _", "")] == [b""] * 4
    assert language_id.letters("\u00bd Cup!") == "\u00bd cup".encode()


def test_slices_of_a_range_give_the_same_windows(spark, docs, monkeypatch):
    def removed():
        return sorted((r.doc_id, r.n_removed) for r in suffix_dedup.without_repeated_strings(docs).collect())

    whole = removed()
    monkeypatch.setattr(suffix_dedup, "SLICE_BYTES", 1)
    assert removed() == whole
