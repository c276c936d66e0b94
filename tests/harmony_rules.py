"""Plain-Python statement of the key and Roman-numeral rules, used only to check the Spark jobs."""

import re

PC = {"C": 0, "C#": 1, "Db": 1, "D": 2, "D#": 3, "Eb": 3, "E": 4, "F": 5, "F#": 6, "Gb": 6, "G": 7,
      "G#": 8, "Ab": 8, "A": 9, "A#": 10, "Bb": 10, "B": 11}
MAJOR = [5, 0, 2, 0, 3, 4, 0, 4.5, 0, 2, 0, 1]
MINOR = [5, 0, 1, 3.5, 0, 4, 0, 4, 2, 0, 2, 0]
NAMES = ["C", "C#", "D", "D#", "E", "F", "F#", "G", "G#", "A", "A#", "B"]
DEG = ["I", "bII", "II", "bIII", "III", "IV", "bV", "V", "bVI", "VI", "bVII", "VII"]
PLAIN = {"I", "II", "III", "IV", "V", "VI", "VII"}


def tokens(chords):
    if chords is None:
        return []
    sep = "," if "," in chords else ("|" if "|" in chords else " ")
    return [p.strip() for p in chords.split(sep) if p.strip()]


def root(tok):
    m = re.match(r"[A-G][#b]?", tok)
    return m.group(0) if m else ""


def histogram(chords):
    counts = [0] * 12
    toks = tokens(chords)
    roots = [root(t) for t in toks]
    for r in roots:
        if r in PC and r not in ("F#", "Gb"):
            counts[PC[r]] += 1
    fs, gb = roots.count("F#"), roots.count("Gb")
    if "Gb" in roots and ("F#" not in roots or roots.index("Gb") > roots.index("F#")):
        counts[6] = gb
    else:
        counts[6] = fs
    rooted = sum(1 for r in roots if r)
    minor = sum(1 for t in toks if re.match(r"[A-G][#b]?m", t))
    return counts, rooted, minor


def estimate(chords):
    counts, rooted, minor = histogram(chords)
    if rooted == 0:
        return "C", False
    maj = [sum(counts[(t + o) % 12] * MAJOR[o] for o in range(12)) for t in range(12)]
    mnr = [sum(counts[(t + o) % 12] * MINOR[o] for o in range(12)) for t in range(12)]
    bt = max(range(12), key=lambda t: (maj[t], -t))
    mt = max(range(12), key=lambda t: (mnr[t], -t))
    ratio = minor / rooted
    if mnr[mt] > maj[bt]:
        tonic, is_minor = mt, True
        if ratio < 0.2:
            tonic, is_minor = (mt + 3) % 12, False
    else:
        tonic, is_minor = bt, False
        if ratio > 0.5:
            tonic, is_minor = (bt + 9) % 12, True
    return NAMES[tonic] + ("m" if is_minor else ""), is_minor


def degree(r, key, minor_key):
    kroot = root(key or "")
    tonic = 4 if kroot == "Fb" else PC.get(kroot)
    pc = PC.get(r)
    d = r if pc is None or tonic is None else DEG[(pc - tonic) % 12]
    return d.lower() if minor_key and d in PLAIN else d


def roman(chords, key):
    if chords is None or not chords.strip():
        return ""
    minor_key = bool(key) and (key.endswith("m") or key.endswith("min"))
    out = []
    for t in tokens(chords):
        if t.lower() in ("n.c.", "nc", "no chord", "-"):
            out.append("N.C.")
            continue
        r = root(t)
        if not r:
            out.append(t)
            continue
        q = t[len(r):]
        d = degree(r, key, minor_key)
        if q.startswith("m") and "maj" not in q and "min" not in q:
            q = q[1:]
            if not minor_key:
                d = d.lower()
        if "/" in q:
            head, bass = q.split("/", 1)
            br = root(bass)
            q = head + "/" + (degree(br, key, minor_key) + bass[len(br):] if br else bass)
        out.append(d + q)
    sep = "," if "," in chords else ("|" if "|" in chords else " ")
    return sep.join(out)
