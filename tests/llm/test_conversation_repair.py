"""Conversation repair against a search through all edits, on made-up turns."""

import hashlib
import itertools
import random
import re

from cadenza.llm import conversation_repair
from cadenza.llm.conversation_repair import Grammar, conversation_digests, repair_conversations, roles_after

SCHEMA = "conv_id bigint, turn bigint, role string, text string, place string, symbol int"
FAULTY = ["Fine.", "Cut off", "", " \n", "Fine.", "Why?  ", None, "Other one!"]


def search(symbols, spare=3):
    """Cheapest edits by trying all of them, with up to ``spare`` insertions in a row."""
    best = None
    options = [[("D", "", 2)] if s == "x" else
               [("D", "", 2)] + [(e, r, c + 5 * s.isupper()) for e, r, c in (("K", s.lower(), 0), ("R", "u", 1), ("R", "a", 1))]
               for s in symbols]
    added = [("I" * n, "".join(r), 5 * n) for n in range(spare) for r in itertools.product("ua", repeat=n)]
    slots = [added]
    for option in options:
        slots += [option, added]
    for chosen in itertools.product(*slots):
        if re.fullmatch("(s?(ua)+)?", "".join(c[1] for c in chosen)):
            found = sum(c[2] for c in chosen), "".join(c[0] for c in chosen)
            best = min(best or found, found)
    return best


def test_cheapest_edits_for_all_short_texts():
    grammar = Grammar()
    texts = ["".join(t) for n in (1, 2) for t in itertools.product("suaoSUAOx", repeat=n)]
    rng = random.Random(2)
    texts += ["".join(rng.choices("suaoSUAx", k=3)) for _ in range(40)]
    for text, short in grammar.compressed(texts).items():
        assert grammar.repair(short) == search(text), text


def test_long_texts_share_rules():
    grammar = Grammar()
    long = "s" + "ua" * 50_000
    short = grammar.compressed([long, "ua" * 300, "aU" * 7])
    assert len(short[long]) < 40 and len(grammar.rules) < 60
    assert grammar.repair(short[long]) == (0, "K" * len(long))
    assert grammar.repair(short["ua" * 300])[0] == 0


def plain(rows):
    """Everything that the two tables hold, by way of ``search``."""
    rows = [(t, r or " ", " " if x is None else x) for t, r, x in rows]
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    seen, symbols, faults = set(), "", []
    for _, role, text in rows:
        end = text.strip(" \t\n\x0b\x0c\r")[-1:]
        fault = ("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else None)
        seen.add((role, text))
        letter = role[0] if role[0] in "sua" else "o"
        symbols += "x" if fault in ("blank", "duplicate") else letter.upper() if fault else letter
        faults.append(fault)
    cost, audit = search(symbols, 2)
    turns = [t for t, *_ in rows if t is not None]
    illegal = sum(a[1][0] + b[1][0] not in ("su", "ua", "au") for a, b in itertools.pairwise(rows))
    left, lines = iter(rows), []
    for edit, to in zip(audit, roles_after(audit)):
        row = next(left) if edit != "I" else (None, None, "")
        role = row[1] if edit == "K" else {"u": "user", "a": "assistant"}.get(to)
        lines += [f"{role}:{row[2]}"] * (edit != "D")
    return (max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0, *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            illegal, cost, audit), lines


def test_tables_match_plain_python(spark):
    rng = random.Random(4)
    rows = [(c, rng.choice([None, 0, 1, 2, 3, 7]), rng.choice(["system", "user", "assistant", "user", "assistant", "tool", None]),
             rng.choice(FAULTY), "x", 1) for c in range(60) for _ in range(rng.randint(1, 4))]
    rows += [(99, None, None, None, None, None), (None, 1, "user", "No id.", None, None)]
    found, turns = repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(4))
    digests = {r.conv_id: r.sha256 for r in conversation_digests(turns).collect()}
    lines = {}
    for r in sorted(turns.collect(), key=lambda r: r.place):
        lines.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    seen = set()
    for r in found.collect():
        want, repaired = plain([x[1:4] for x in rows if x[0] == r.conv_id])
        assert tuple(r)[1:] == want, r
        assert lines.get(r.conv_id, []) == repaired
        assert digests.get(r.conv_id) == (hashlib.sha256("\n".join(repaired).encode()).hexdigest() if repaired else None)
        seen.add(r.conv_id)
    assert seen == {r[0] for r in rows}


def test_empty_table(spark):
    found, turns = repair_conversations(spark.createDataFrame([], SCHEMA))
    assert found.collect() == turns.collect() == conversation_digests(turns).collect() == []


def test_rules_may_run_out(monkeypatch):
    monkeypatch.setattr(conversation_repair, "FIRST_RULE", 0xD7FE)
    grammar = Grammar()
    assert grammar.repair(grammar.compressed(["suaua" * 3])["suaua" * 3]) == Grammar().repair("suaua" * 3)
