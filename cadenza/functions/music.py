"""Music-theory expressions: chord tokens, roots, key estimation, Roman numerals.

Everything here is a Column expression built from higher-order functions, so
the harmony jobs are narrow (no shuffle) and never leave the JVM.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col_of, let, py_strip, substr_from

# Pitch class of each of the 17 recognised root spellings, C = 0.  Cb, Fb,
# E# and B# are roots without a pitch class.
PITCH_CLASS = {
    "C": 0, "C#": 1, "Db": 1, "D": 2, "D#": 3, "Eb": 3, "E": 4, "F": 5,
    "F#": 6, "Gb": 6, "G": 7, "G#": 8, "Ab": 8, "A": 9, "A#": 10, "Bb": 10,
    "B": 11,
}
# A key's tonic additionally reads Fb as E.
TONIC_PITCH_CLASS = {**PITCH_CLASS, "Fb": 4}
# Sharp spelling of each pitch class, used to name estimated keys.
SHARP_NAMES = ["C", "C#", "D", "D#", "E", "F", "F#", "G", "G#", "A", "A#", "B"]
# Scale degree of each semitone offset from the tonic.
DEGREES = ["I", "bII", "II", "bIII", "III", "IV", "bV", "V", "bVI", "VI", "bVII", "VII"]
# Degrees lowercased in minor keys (the unflattened ones).
PLAIN_DEGREES = ["I", "II", "III", "IV", "V", "VI", "VII"]
# Key profiles: weight of a root at each semitone offset from the tonic.
MAJOR_WEIGHTS = [5, 0, 2, 0, 3, 4, 0, 4.5, 0, 2, 0, 1]
MINOR_WEIGHTS = [5, 0, 1, 3.5, 0, 4, 0, 4, 2, 0, 2, 0]
# Tokens read as "no chord", compared in lower case.
NO_CHORD_TOKENS = ["n.c.", "nc", "no chord", "-"]

ROOT_RE = r"^([A-G][#b]?)"


def _map_lit(d: dict) -> Column:
    return F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in d.items()))


def separator(chords: str | Column) -> Column:
    """',' if the progression has one, else '|' if it has one, else ' '."""
    c = col_of(chords)
    return (F.when(F.instr(c, ",") > 0, F.lit(","))
            .when(F.instr(c, "|") > 0, F.lit("|"))
            .otherwise(F.lit(" ")))


def join_like(chords: Column, tokens: Column) -> Column:
    """Join tokens with the separator the progression itself uses."""
    return (F.when(F.instr(chords, ",") > 0, F.array_join(tokens, ","))
            .when(F.instr(chords, "|") > 0, F.array_join(tokens, "|"))
            .otherwise(F.array_join(tokens, " ")))


def key_tokens(chords: str | Column) -> Column:
    """Split by the progression's own separator, strip pieces, drop empty ones.

    Null input gives an empty array.
    """
    c = col_of(chords)
    raw = (F.when(F.instr(c, ",") > 0, F.split(c, ",", -1))
           .when(F.instr(c, "|") > 0, F.split(c, r"\|", -1))
           .otherwise(F.split(c, " ", -1)))
    stripped = F.filter(F.transform(raw, lambda x: py_strip(x)), lambda x: x != F.lit(""))
    return F.coalesce(stripped, F.array().cast("array<string>"))


def root_of(token: Column) -> Column:
    """Leading [A-G] with optional '#' or 'b'; '' when the token has none."""
    return F.regexp_extract(token, ROOT_RE, 1)


def pitch_class_of(root: Column) -> Column:
    """Pitch class of a root spelling, null when it has none."""
    return F.try_element_at(_map_lit(PITCH_CLASS), root)


def quality_of(token: Column, root: Column) -> Column:
    """Everything after the root (bass included); the whole token when it has no root."""
    return substr_from(token, F.length(root) + 1)


def tonic_of(key: Column) -> Column:
    """Pitch class of a key's leading root (Fb read as E); null when none."""
    return F.try_element_at(_map_lit(TONIC_PITCH_CLASS), F.regexp_extract(key, ROOT_RE, 1))


def is_minor_chord(token: Column) -> Column:
    """'m' directly after the root ('Cmaj7' counts, as in the source data's convention)."""
    return token.rlike(r"^[A-G][#b]?m")


def is_minor_not_major(token: Column) -> Column:
    """'m' directly after the root, unless it starts 'maj'."""
    return token.rlike(r"^[A-G][#b]?m(?!aj)")


def respell_note_sharps(chords: str | Column) -> Column:
    """Write 'Cs' as 'C#' for every note letter, but leave suspended chords such as 'Csus4' alone."""
    return F.regexp_replace(col_of(chords), r"([A-G])s(?!us)", "$1#")


def is_minor_key(key: Column) -> Column:
    """A key is minor when its text ends in 'm' or 'min'."""
    return F.coalesce(key.rlike(r"(m|min)$"), F.lit(False))


def _equals(value):
    """A one-argument predicate (Spark reads a two-argument lambda as (element, index))."""
    return lambda x: x == F.lit(value)


def root_histogram(tokens: Column, corrected: bool = False) -> Column:
    """Struct(counts array<bigint>[12], rooted bigint, minor bigint) of a token array.

    Flat spellings count with their sharp twin except Gb: F# and Gb keep
    separate tallies and pitch class 6 takes the tally of whichever spelling
    first appears later in the progression.  With ``corrected`` both spellings
    are added up, and 'Cmaj7' is no minor chord.
    """
    minor_chord = is_minor_not_major if corrected else is_minor_chord

    def with_roots(toks):
        return let(F.transform(toks, root_of), lambda roots: let(
            F.transform(roots, lambda r: pitch_class_of(r)), lambda pcs: build(toks, roots, pcs)))

    def build(toks, roots, pcs):
        counts = []
        for p in range(12):
            if p == 6 and not corrected:
                n_fs = F.size(F.filter(roots, lambda r: r == F.lit("F#")))
                n_gb = F.size(F.filter(roots, lambda r: r == F.lit("Gb")))
                at_fs = F.array_position(roots, "F#")
                at_gb = F.array_position(roots, "Gb")
                counts.append(F.when(at_gb > at_fs, n_gb).otherwise(n_fs).cast("long"))
            else:
                counts.append(F.size(F.filter(pcs, _equals(p))).cast("long"))
        rooted = F.size(F.filter(roots, lambda r: r != F.lit(""))).cast("long")
        minor = F.size(F.filter(toks, minor_chord)).cast("long")
        return F.struct(F.array(*counts).alias("counts"), rooted.alias("rooted"), minor.alias("minor"))

    return let(tokens, with_roots)


def key_score(counts: Column, tonic: int, minor: bool) -> Column:
    """Sum of count x profile weight for one key; constant weights folded in."""
    weights = MINOR_WEIGHTS if minor else MAJOR_WEIGHTS
    terms = [F.get(counts, (tonic + off) % 12).cast("double") * F.lit(float(w))
             for off, w in enumerate(weights) if w]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def best_key(hist: Column) -> Column:
    """Struct(tonic int, is_minor boolean) of the best key for a ``root_histogram``.

    Lowest tonic wins ties within a mode; minor must beat major strictly.
    More than half minor chords moves a major key to its relative minor,
    fewer than a fifth moves a minor key to its relative major.  Songs without
    rooted chords get C major.
    """
    def pick(h, major, minor_s):
        best_major = F.array_max(major)
        best_minor = F.array_max(minor_s)
        major_tonic = (F.array_position(major, best_major) - 1).cast("int")
        minor_tonic = (F.array_position(minor_s, best_minor) - 1).cast("int")
        pick_minor = best_minor > best_major
        rooted, minor = h["rooted"], h["minor"]
        ratio = minor.cast("double") / rooted.cast("double")
        tonic = (F.when(rooted == 0, F.lit(0))
                 .when(pick_minor & (ratio < 0.2), F.pmod(minor_tonic + 3, F.lit(12)))
                 .when(pick_minor, minor_tonic)
                 .when(ratio > 0.5, F.pmod(major_tonic + 9, F.lit(12)))
                 .otherwise(major_tonic)).cast("int")
        is_minor = (F.when(rooted == 0, F.lit(False))
                    .when(pick_minor, ~(ratio < 0.2))
                    .otherwise(ratio > 0.5))
        return F.struct(tonic.alias("tonic"), is_minor.alias("is_minor"))

    return let(hist, lambda h: let(
        F.array(*[key_score(h["counts"], t, False) for t in range(12)]), lambda major: let(
            F.array(*[key_score(h["counts"], t, True) for t in range(12)]), lambda minor_s: pick(h, major, minor_s))))


def key_name(tonic: Column, minor: Column) -> Column:
    """Sharp spelling of the tonic, with 'm' appended for minor keys."""
    name = F.get(F.array(*[F.lit(n) for n in SHARP_NAMES]), tonic)
    return F.concat(name, F.when(minor, F.lit("m")).otherwise(F.lit("")))


def degree_of(root: Column, tonic: Column, minor_key: Column) -> Column:
    """Scale degree of a root in a key, or the root text when either lacks a pitch class.

    In minor keys the unflattened numerals are lowercased.
    """
    def build(pc):
        deg = F.get(F.array(*[F.lit(d) for d in DEGREES]), F.pmod(pc - tonic, F.lit(12)))
        deg = F.when(pc.isNull() | tonic.isNull(), root).otherwise(deg)
        return F.when(minor_key & deg.isin(*PLAIN_DEGREES), F.lower(deg)).otherwise(deg)
    return let(pitch_class_of(root), build)


# Every spelling the root pattern can capture: a letter, then nothing, '#' or 'b'.
ROOT_SPELLINGS = [letter + acc for letter in "CDEFGAB" for acc in ("", "#", "b")]


def degree_table(tonic: Column, minor_key: Column) -> Column:
    """Map from every root spelling to its ``degree_of`` in one key, built once per song."""
    roots = F.array(*[F.lit(r) for r in ROOT_SPELLINGS])
    return F.map_from_arrays(roots, F.transform(roots, lambda r: degree_of(r, tonic, minor_key)))


def roman_token(token: Column, table: Column, minor_key: Column) -> Column:
    """Roman-numeral form of one stripped, non-empty chord token, given its song's ``degree_table``.

    The degree and the quality (without a minor 'm') are bound once per
    token; the slash bass is parsed only for tokens that have one.
    """
    def with_root(root):
        quality = quality_of(token, root)
        m_quality = quality.startswith("m") & ~quality.contains("maj") & ~quality.contains("min")
        deg0 = F.element_at(table, root)
        parts = F.struct(F.when(m_quality & ~minor_key, F.lower(deg0)).otherwise(deg0).alias("deg"),
                         F.when(m_quality, substr_from(quality, F.lit(2))).otherwise(quality).alias("q"))
        return let(parts, lambda p: finish(p["deg"], p["q"]))

    def finish(deg, quality):
        slash = F.instr(quality, "/")
        head = F.substr(quality, F.lit(1), slash - 1)
        bass = substr_from(quality, slash + 1)

        def with_bass_root(bass_root):
            return F.when(bass_root != F.lit(""),
                          F.concat(deg, head, F.lit("/"), F.element_at(table, bass_root), quality_of(bass, bass_root))
                          ).otherwise(F.concat(deg, head, F.lit("/"), bass))
        return F.when(slash > 0, let(root_of(bass), with_bass_root)).otherwise(F.concat(deg, quality))

    # No no-chord spelling starts with a root letter, so only rootless tokens are compared with them.
    no_root = F.when(F.lower(token).isin(*NO_CHORD_TOKENS), F.lit("N.C.")).otherwise(token)
    return let(root_of(token), lambda root: F.when(root == F.lit(""), no_root).otherwise(with_root(root)))


def roman_progression(chords: str | Column, key: Column) -> Column:
    """Rewrite a progression as Roman numerals in ``key``; rejoined with its bare separator.

    Null or blank progressions give ''.  The key's degree table is built once
    per song and every token looks its roots up there.
    """
    def body(k):
        romans = F.transform(key_tokens(k["c"]), lambda t: roman_token(t, k["table"], k["minor"]))
        return F.when(k["c"].isNull(), F.lit("")).otherwise(let(romans, lambda r: join_like(k["c"], r)))
    return _with_degree_table(chords, key, body)


def token_numerals(chords: str | Column, key: Column) -> Column:
    """The numeral of each key token in ``key``, in order; tokens without a root as ``roman_progression`` has them."""
    return _with_degree_table(chords, key, lambda k: F.transform(
        key_tokens(k["c"]), lambda t: roman_token(t, k["table"], k["minor"])))


def _with_degree_table(chords: str | Column, key: Column, body) -> Column:
    """``body`` of a struct (c, table, minor): the progression, its key's degree table and mode."""
    def with_key(k):
        return let(F.struct(k["c"].alias("c"), degree_table(k["tonic"], k["minor"]).alias("table"),
                            k["minor"].alias("minor")), body)
    return let(F.struct(col_of(chords).alias("c"), tonic_of(key).alias("tonic"),
                        is_minor_key(key).alias("minor")), with_key)


# A transcriber's key: root letter (either case), optional sharp ('#' or a
# trailing 's', as in 'Fsm') or flat ('b'), optional space, optional mode word.
KEY_TEXT_RE = r"^([A-Ga-g])([#sb]?)[ ]*(m|[Mm][Ii][Nn](?:[Oo][Rr])?|[Mm][Aa][Jj](?:[Oo][Rr])?)?$"
# Pitch class of each natural root letter.
LETTER_PITCH_CLASS = {"C": 0, "D": 2, "E": 4, "F": 5, "G": 7, "A": 9, "B": 11}


def given_key(key: str | Column) -> Column:
    """Struct(tonic int, is_minor boolean) of a free-text key such as 'Ebmin' or ' A minor '; null if unparsed.

    Outer whitespace is ignored and the root letter may be lower case
    ('c' is C major: only the mode word makes a key minor).  Texts such as
    'H' or '0' do not parse.
    """
    text = py_strip(col_of(key))
    letter = F.upper(F.regexp_extract(text, KEY_TEXT_RE, 1))
    acc = F.regexp_extract(text, KEY_TEXT_RE, 2)
    mode = F.lower(F.regexp_extract(text, KEY_TEXT_RE, 3))
    shift = F.when(acc.isin("#", "s"), F.lit(1)).when(acc == F.lit("b"), F.lit(-1)).otherwise(F.lit(0))
    tonic = F.pmod(F.try_element_at(_map_lit(LETTER_PITCH_CLASS), letter) + shift, F.lit(12)).cast("int")
    is_minor = mode.isin("m", "min", "minor")
    return F.when(text.rlike(KEY_TEXT_RE), F.struct(tonic.alias("tonic"), is_minor.alias("is_minor")))
