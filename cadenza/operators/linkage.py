"""Lyrics linkage: attach lyrics to songs by exact, then fuzzy, artist-and-title match.

Both sides get match keys (accent-folded, punctuation-free, lowercase).
Lyrics are deduplicated per key pair (the last scraped row wins).  A song
whose key pair exists is an exact match.  Otherwise its artist key is
matched to the single most similar lyrics artist, and its title to the most
similar title of that artist only (both by token-sort ratio, inclusive
thresholds).  Fuzzy work runs on distinct keys, never per song row, through
the exact join of ``similarity``; results are attached back
to the songs with equi joins, so there is one output row per song.
"""

from __future__ import annotations

import logging

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.matchkeys import clean_text, match_key, token_sort_form
from ..sources.files import bind_roles, resolve_roles
from .common import running_max_before, safe_percent
from .similarity import best_match

KEY_SEP = "\u0001"


def parse_languages(languages) -> list[str] | None:
    """A language list from a list or a comma-separated text; None keeps every language."""
    if languages is None:
        return None
    items = languages.split(",") if isinstance(languages, str) else list(languages)
    items = [str(x).strip() for x in items]
    return [x for x in items if x != ""] or None


def filter_language(lyrics: DataFrame, languages, column: str = "language") -> DataFrame:
    """Keep rows whose language equals one of ``languages`` exactly; null languages drop."""
    langs = parse_languages(languages)
    if langs is None:
        return lyrics
    if column not in lyrics.columns:
        return lyrics
    return lyrics.where(F.col(column).isin(*langs))


def language_filter_stats(lyrics: DataFrame, languages, column: str = "language") -> DataFrame:
    """Rows before and after the language filter, rows removed and the share removed."""
    langs = parse_languages(languages) or []
    kept = F.col(column).isin(*langs) if langs else F.lit(True)
    agg = lyrics.agg(F.count(F.lit(1)).alias("rows_before"), F.count_if(kept).alias("rows_after"))
    return agg.select(
        F.col("rows_before").cast("long"), F.col("rows_after").cast("long"),
        (F.col("rows_before") - F.col("rows_after")).cast("long").alias("rows_removed"),
        safe_percent(F.col("rows_before") - F.col("rows_after"), F.col("rows_before")).alias("percent_removed"))


def lyrics_match_keys(lyrics: DataFrame) -> DataFrame:
    """row_no, artist_key and title_key of every lyrics row."""
    return lyrics.select("row_no", match_key("artist").alias("artist_key"), match_key("title").alias("title_key"))


def lyrics_clean_text(lyrics: DataFrame) -> DataFrame:
    """row_no and the lyric text normalized like a match key, whitespace runs collapsed."""
    return lyrics.select("row_no", clean_text("lyrics").alias("clean_lyrics"))


def prepare_lyrics(lyrics: DataFrame, languages=None) -> DataFrame:
    """Role-bound lyrics, language-filtered, with keys; rows with an empty key dropped.

    The language filter runs before the keys are built, so it is pushed to
    the scan and the Python folding step sees only kept rows.
    """
    bound = bind_roles(lyrics, keep=["row_no"])
    if resolve_roles(lyrics.columns)["language"] is not None:
        bound = filter_language(bound, languages, "language")
    elif parse_languages(languages):
        logging.getLogger(__name__).warning("no language column: lyrics of every language are kept")
    keyed = bound.select("row_no", "lyrics", match_key("artist").alias("artist_key"),
                         match_key("title").alias("title_key"))
    return keyed.where((F.col("artist_key") != "") & (F.col("title_key") != ""))


def lyrics_dedup(prepared: DataFrame) -> DataFrame:
    """One row per (artist_key, title_key): the largest row_no wins, even with null lyrics.

    ``max_by`` and ``min`` combine map-side, so a pair repeated many times
    costs one partial row per partition before the shuffle.
    """
    win = F.max_by(F.struct("row_no", "lyrics"), "row_no")
    return (prepared.groupBy("artist_key", "title_key")
            .agg(win.alias("w"), F.min("row_no").alias("first_row_no"))
            .select("artist_key", "title_key", F.col("w.row_no").alias("row_no"), "first_row_no",
                    F.col("w.lyrics").alias("lyrics")))


def artist_title_index(dedup: DataFrame) -> DataFrame:
    """Distinct titles of each lyrics artist, ordered by first appearance."""
    entries = F.array_sort(F.collect_list(F.struct("first_row_no", "title_key")))
    return (dedup.groupBy("artist_key").agg(entries.alias("e"))
            .select("artist_key", F.transform("e", lambda x: x["title_key"]).alias("titles")))


def lyrics_index_stats(prepared: DataFrame) -> DataFrame:
    """Distinct (artist, title) key pairs and distinct artist keys."""
    return prepared.agg(
        F.count_distinct("artist_key", "title_key").cast("long").alias("pairs"),
        F.count_distinct("artist_key").cast("long").alias("artists"))


def song_keys(named: DataFrame) -> DataFrame:
    """Songs with artist_key and title_key of their artist_name and song_title."""
    return (named.withColumn("artist_key", match_key("artist_name"))
            .withColumn("title_key", match_key("song_title")))


def _pair_key(artist: str, title: str, row: str) -> F.Column:
    """Single join key for a key pair; empty pairs get a per-row key that never matches.

    Songs without names would otherwise all hash to the ('', '') partition.
    """
    both = (F.col(artist) != "") & (F.col(title) != "")
    return F.when(both, F.concat(F.col(artist), F.lit(KEY_SEP), F.col(title))).otherwise(
        F.concat(F.lit("\u0000"), F.col(row).cast("string")))


def exact_matches(keyed_songs: DataFrame, dedup: DataFrame, with_lyrics: bool = True) -> DataFrame:
    """Keyed songs plus ``matched`` and, with ``with_lyrics``, the winning row's ``__lyrics``.

    A left join on the key pair; without lyrics only the pairs are shuffled.
    """
    lyric = [F.col("lyrics").alias("__lyrics")] if with_lyrics else []
    side = dedup.select(F.concat("artist_key", F.lit(KEY_SEP), "title_key").alias("__pk"),
                        F.lit(True).alias("matched"), *lyric)
    out = (keyed_songs.withColumn("__pk", _pair_key("artist_key", "title_key", "id"))
           .join(side, "__pk", "left").drop("__pk"))
    return out.withColumn("matched", F.coalesce("matched", F.lit(False)))


def best_artist_matches(unmatched_artist_keys: DataFrame, dedup: DataFrame, threshold: float = 85) -> DataFrame:
    """artist_key, best_artist, score for each query artist key with a candidate >= threshold."""
    q = (unmatched_artist_keys.select("artist_key").where(F.col("artist_key") != "").distinct()
         .withColumn("qtext", token_sort_form("artist_key")))
    c = (dedup.select(F.col("artist_key").alias("best_artist")).distinct()
         .withColumn("ctext", token_sort_form("best_artist"))
         .withColumn("__tie", F.col("best_artist")))
    return best_match(q, c, threshold, ["artist_key"], "best_artist", "__tie")


def best_title_matches(queries: DataFrame, dedup: DataFrame, threshold: float = 85) -> DataFrame:
    """artist_key, title_key, best_title, score within each query's best artist.

    ``queries`` has artist_key, title_key and best_artist; candidates are the
    best artist's titles, ties going to the earliest-seen title.
    """
    q = (queries.where(F.col("title_key") != "")
         .select("artist_key", "title_key", F.col("best_artist").alias("__blk"))
         .withColumn("qtext", token_sort_form("title_key")))
    c = dedup.select(F.col("artist_key").alias("__blk"), F.col("title_key").alias("best_title"),
                     F.col("first_row_no").alias("__tie")).withColumn("ctext", token_sort_form("best_title"))
    return best_match(q, c, threshold, ["artist_key", "title_key"], "best_title", "__tie", block=["__blk"])


@dataclass
class Linkage:
    """All stages of one linkage run, as lazy DataFrames."""
    songs: DataFrame          # songs + keys + matched/lyrics of the exact stage
    dedup: DataFrame
    artists: DataFrame        # best_artist_matches
    titles: DataFrame         # best_title_matches
    linked: DataFrame         # songs + lyrics, lyrics_row_no, match_type, artist_score, title_score
    text_ids: DataFrame       # songs + text_id of their lyrics in dedup, null without a text; only if materialized


def link_lyrics(named: DataFrame, lyrics: DataFrame, artist_threshold: float = 85,
                title_threshold: float = 85, languages=None, materialize: bool = True) -> Linkage:
    """The linkage cascade.  ``named`` needs id, artist_name and song_title.

    The deduplicated lyrics, a narrow table of song keys with their exact
    result (id, names, keys, matched) and the best artists feed several later
    branches; with ``materialize`` they are saved once with reliable
    checkpoints (``spark.checkpoint.dir``), so the fuzzy joins run once and
    lineage stays short.  The wide song rows are never saved: the final plan
    folds their keys again (one more Arrow pass over two name columns) and
    joins the lyrics by key pair.
    """
    if materialize:
        from ..session import checkpoint_root
        checkpoint_root(named.sparkSession)

    def saved(df):
        return df.checkpoint(eager=True) if materialize else df

    prepared = prepare_lyrics(lyrics, languages)
    dedup = saved(lyrics_dedup(prepared).withColumn("text_id", F.monotonically_increasing_id()))
    text_id = F.when(F.col("lyrics").isNotNull(), F.col("text_id"))
    base = named.drop(*[c for c in ("lyrics", "lyrics_row_no", "match_type", "artist_score", "title_score")
                        if c in named.columns])
    narrow = saved(exact_matches(song_keys(base.select("id", "artist_name", "song_title")), dedup,
                                 with_lyrics=False))
    missed = narrow.where(~F.col("matched"))
    artists = saved(best_artist_matches(missed.select("artist_key"), dedup, artist_threshold))
    title_q = (missed.select("artist_key", "title_key").distinct()
               .join(artists.select("artist_key", "best_artist"), "artist_key"))
    titles = best_title_matches(title_q, dedup, title_threshold)
    fuzzy = (titles.join(artists.select("artist_key", "best_artist"), "artist_key")
             .join(dedup.select(F.col("artist_key").alias("best_artist"), F.col("title_key").alias("best_title"),
                                F.col("row_no").alias("__frow"), F.col("lyrics").alias("__flyrics"),
                                text_id.alias("__ftext")), ["best_artist", "best_title"])
             .select("artist_key", "title_key", F.col("score").alias("__ts"), "__frow", "__flyrics", "__ftext"))
    a_scores = artists.select("artist_key", F.col("score").alias("__as"))
    # Per distinct key pair of missed songs: the artist score and the fuzzy result.
    pair_result = (missed.select("artist_key", "title_key").distinct()
                   .join(a_scores, "artist_key", "left")
                   .join(fuzzy, ["artist_key", "title_key"], "left")
                   .withColumn("__pk", F.concat("artist_key", F.lit(KEY_SEP), "title_key"))
                   .select("__pk", "__as", "__ts", "__frow", "__flyrics", "__ftext"))
    # One join key for the exact lyrics and the fuzzy results, so the song rows are shuffled once:
    # the key pair, or a per-row key when both keys are empty (songs without names would
    # otherwise all share one key).  Matched pairs never occur among the missed pairs.
    both_empty = (F.col("artist_key") == "") & (F.col("title_key") == "")
    song_pk = F.when(both_empty, F.concat(F.lit("\u0000"), F.col("id").cast("string"))).otherwise(
        F.concat("artist_key", F.lit(KEY_SEP), "title_key"))
    lyric_side = dedup.select(F.concat("artist_key", F.lit(KEY_SEP), "title_key").alias("__pk"),
                              F.lit(True).alias("matched"), F.col("lyrics").alias("__lyrics"),
                              F.col("row_no").alias("__row"), text_id.alias("__text"))
    keyed = (song_keys(base).withColumn("__pk", song_pk).join(lyric_side, "__pk", "left")
             .withColumn("matched", F.coalesce("matched", F.lit(False))))
    exact = keyed.drop("__pk", "__text")
    linked = keyed.join(pair_result, "__pk", "left")
    match_type = (F.when(F.col("matched"), F.lit("exact"))
                  .when(F.col("__ts").isNotNull(), F.lit("fuzzy")).otherwise(F.lit("none")))
    text_ids = linked.select(*base.columns, F.when(F.col("matched"), F.col("__text")).otherwise(F.col("__ftext")).alias("text_id"))
    linked = linked.select(
        *[c for c in base.columns],
        F.when(F.col("matched"), F.col("__lyrics")).otherwise(F.col("__flyrics")).alias("lyrics"),
        F.when(F.col("matched"), F.col("__row")).otherwise(F.col("__frow")).alias("lyrics_row_no"),
        match_type.alias("match_type"),
        F.when(~F.col("matched") & (F.col("artist_key") != ""), F.col("__as")).alias("artist_score"),
        F.when(~F.col("matched") & (F.col("artist_key") != ""), F.col("__ts")).alias("title_score"))
    return Linkage(exact, dedup, artists, titles, linked, text_ids)


def match_stats(linked: DataFrame) -> DataFrame:
    """Songs and percent per match type, plus 'matched' (exact + fuzzy) and 'total'."""
    agg = linked.agg(F.count(F.lit(1)).alias("n"),
                     F.count_if(F.col("match_type") == "exact").alias("exact"),
                     F.count_if(F.col("match_type") == "fuzzy").alias("fuzzy"),
                     F.count_if(F.col("match_type") == "none").alias("none"))
    rows = [F.struct(F.lit(name).alias("category"), expr.cast("long").alias("songs"))
            for name, expr in [("exact", F.col("exact")), ("fuzzy", F.col("fuzzy")), ("none", F.col("none")),
                               ("matched", F.col("exact") + F.col("fuzzy")), ("total", F.col("n"))]]
    return (agg.select("n", F.inline(F.array(*rows)))
            .select("category", "songs", safe_percent(F.col("songs"), F.col("n")).alias("percent")))


def link_rate_by_language(named: DataFrame, lyrics: DataFrame, artist_threshold: float = 85,
                          title_threshold: float = 85, materialize: bool = True) -> DataFrame:
    """Exact and fuzzy links per lyrics language, as if ``link_lyrics`` ran with only that language.

    One plan for all languages instead of one linkage per language: the
    lyrics are deduplicated per (language, artist key, title key); exact
    links join song key pairs with those rows; the artist step scores every
    song artist against the lyrics artists of all languages in one
    similarity join and keeps the best per (artist, language); the title
    step is blocked by (best artist, language).  Only similar pairs are ever
    produced, so nothing is enumerated per language.  Songs are counted per
    distinct key pair, so a pair shared by many songs is scored once.

    Returns language, exact, fuzzy and matched_percent for every distinct
    non-null language, including languages without a single link.  With
    ``materialize`` the per-language lyrics keys, the song key pairs, the best
    artists and the titles to compare, which are read several times, are checkpointed once.
    """
    if materialize:
        from ..session import checkpoint_root
        checkpoint_root(named.sparkSession)

    def saved(df):
        return df.checkpoint(eager=True) if materialize else df

    bound = bind_roles(lyrics, keep=["row_no"]).where(F.col("language").isNotNull())
    languages = bound.select("language").distinct()
    dedup = saved(bound.select("row_no", "language", match_key("artist").alias("artist_key"),
                          match_key("title").alias("title_key"))
             .where((F.col("artist_key") != "") & (F.col("title_key") != ""))
             .groupBy("language", "artist_key", "title_key").agg(F.min("row_no").alias("first_row_no")))
    keyed = song_keys(named.select("artist_name", "song_title"))
    pairs = saved(keyed.where((F.col("artist_key") != "") & (F.col("title_key") != ""))
                  .groupBy("artist_key", "title_key").agg(F.count(F.lit(1)).alias("songs")))
    dedup_pairs = dedup.select("language", "artist_key", "title_key")
    exact = (pairs.join(dedup_pairs, ["artist_key", "title_key"])
             .groupBy("language").agg(F.sum("songs").alias("exact")))

    q_art = pairs.select("artist_key").distinct().withColumn("qtext", token_sort_form("artist_key"))
    c_art = (dedup.select(F.col("artist_key").alias("best_artist"), "language").distinct()
             .withColumn("ctext", token_sort_form("best_artist")).withColumn("__tie", F.col("best_artist")))
    artists = saved(best_match(q_art, c_art, artist_threshold, ["artist_key"], "best_artist", "__tie", per=["language"]))
    missed = saved(pairs.select("artist_key", "title_key").join(artists.select("artist_key", "language", "best_artist"), "artist_key")
                   .join(dedup_pairs, ["language", "artist_key", "title_key"], "left_anti"))
    t_q = missed.select("artist_key", "title_key", "language", F.col("best_artist").alias("__blk")).withColumn(
        "qtext", token_sort_form("title_key"))
    t_c = dedup.select(F.col("artist_key").alias("__blk"), "language", F.col("title_key").alias("best_title"),
                       F.col("first_row_no").alias("__tie")).withColumn("ctext", token_sort_form("best_title"))
    titles = best_match(t_q, t_c, title_threshold, ["artist_key", "title_key", "language"], "best_title", "__tie",
                        block=["__blk", "language"])
    fuzzy = (titles.join(pairs, ["artist_key", "title_key"])
             .groupBy("language").agg(F.sum("songs").alias("fuzzy")))

    total = named.agg(F.count(F.lit(1)).alias("__n")).withColumn("__one", F.lit(1))
    out = (languages.join(exact, "language", "left").join(fuzzy, "language", "left")
           .withColumn("__one", F.lit(1)).join(F.broadcast(total), "__one"))
    exact_n = F.coalesce(F.col("exact"), F.lit(0)).cast("long")
    fuzzy_n = F.coalesce(F.col("fuzzy"), F.lit(0)).cast("long")
    return out.select("language", exact_n.alias("exact"), fuzzy_n.alias("fuzzy"),
                      safe_percent(exact_n + fuzzy_n, F.col("__n")).alias("matched_percent"))


def late_scrapes(lyrics: DataFrame) -> DataFrame:
    """Per scrape day: rows, rows scraped earlier than some row before them in file order, and lag.

    A late row breaks the assumption behind last-row-wins deduplication
    (the row with the largest row_no is the newest scrape).  ``max_lag_seconds``
    is how far the latest scrape time before a late row lies after it.
    """
    prior = running_max_before(lyrics.select("row_no", "scraped_at"), "row_no", "scraped_at", "__prior")
    late = F.col("scraped_at") < F.col("__prior")
    lag = F.when(late, F.col("__prior").cast("double") - F.col("scraped_at").cast("double"))
    agg = prior.groupBy(F.to_date("scraped_at").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(late).alias("late_rows"), F.max(lag).alias("max_lag_seconds"))
    return agg.select("day", F.col("rows").cast("long"), F.col("late_rows").cast("long"),
                      safe_percent(F.col("late_rows"), F.col("rows")).alias("late_percent"), "max_lag_seconds")


def language_disagreement(lyrics: DataFrame, first: str = "language_cld3", second: str = "language_ft") -> DataFrame:
    """Rows per (first, second) detector pair where the two differ (a null differs from a code).

    ``percent`` is the pair's share of all lyrics rows; the table shows which
    detector to filter on and which languages it would gain or lose.
    """
    total = lyrics.agg(F.count(F.lit(1)).alias("__n")).withColumn("__one", F.lit(1))
    pairs = (lyrics.where(~F.col(first).eqNullSafe(F.col(second)))
             .groupBy(first, second).agg(F.count(F.lit(1)).alias("rows"))
             .withColumn("__one", F.lit(1)).join(F.broadcast(total), "__one"))
    return pairs.select(first, second, F.col("rows").cast("long"),
                        safe_percent(F.col("rows"), F.col("__n")).alias("percent"))


def threshold_sweep(named: DataFrame, lyrics: DataFrame, thresholds=(70, 75, 80, 85, 90, 95),
                    languages=None) -> DataFrame:
    """Exact, fuzzy and unmatched songs if artist and title thresholds were each value in ``thresholds``.

    One linkage at the lowest threshold serves every value: the best artist
    and best title it finds stay the best at a higher threshold as long as
    their scores reach it, so a song links fuzzily at t exactly when both of
    its scores are at least t.  One aggregation then counts every threshold.
    """
    ts = sorted({float(t) for t in thresholds})
    linked = link_lyrics(named, lyrics, ts[0], ts[0], languages).linked
    fuzzy = {t: (F.col("match_type") == "fuzzy") & (F.col("artist_score") >= t) & (F.col("title_score") >= t)
             for t in ts}
    agg = linked.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("match_type") == "exact").alias("exact"),
                     *[F.count_if(c).alias(f"__f{i}") for i, c in enumerate(fuzzy.values())])
    rows = [F.struct(F.lit(t).alias("threshold"), F.col(f"__f{i}").alias("fuzzy")) for i, t in enumerate(ts)]
    out = agg.select("n", "exact", F.inline(F.array(*rows)))
    return out.select("threshold", F.col("exact").cast("long"), F.col("fuzzy").cast("long"),
                      (F.col("n") - F.col("exact") - F.col("fuzzy")).cast("long").alias("unmatched"),
                      safe_percent(F.col("exact") + F.col("fuzzy"), F.col("n")).alias("matched_percent"))


def affected_songs(named: DataFrame, added: DataFrame, artist_threshold: float = 85, languages=None) -> DataFrame:
    """The songs whose links can change when the rows ``added`` join the lyrics.

    A new row gives a song other lyrics only if it has the song's own key pair, or if its
    artist is similar enough to the song's to be chosen.  So song artists are compared with the
    artists of the new rows alone, and all other songs keep what they have.
    """
    new = prepare_lyrics(added, languages).select("artist_key", "title_key").distinct().checkpoint()
    keyed = song_keys(named.select("id", "artist_name", "song_title")).select("id", "artist_key", "title_key").checkpoint()
    near = best_artist_matches(keyed, new, artist_threshold).select("artist_key")
    ids = (keyed.where(F.col("artist_key") != "").join(near, "artist_key", "left_semi").select("id")
           .unionByName(keyed.where((F.col("artist_key") != "") & (F.col("title_key") != ""))
                        .join(new, ["artist_key", "title_key"], "left_semi").select("id")).distinct())
    return named.join(ids, "id", "left_semi")


def changed_links(old: DataFrame, new: DataFrame) -> DataFrame:
    """Songs whose match type or lyrics differ between two linkage results; scores alone don't count.

    Both have id, lyrics and match_type for the same songs.  Returns id,
    old_match_type, new_match_type and the new lyrics.
    """
    before = old.select("id", F.col("match_type").alias("old_match_type"), F.col("lyrics").alias("__old"))
    after = new.select("id", F.col("match_type").alias("new_match_type"), "lyrics")
    same = F.col("old_match_type").eqNullSafe(F.col("new_match_type")) & F.col("__old").eqNullSafe(F.col("lyrics"))
    return before.join(after, "id").where(~same).select("id", "old_match_type", "new_match_type", "lyrics")


def apply_changes(saved: DataFrame, changes: DataFrame) -> DataFrame:
    """Saved links (id, lyrics, match_type) with the rows of ``changed_links`` replaced."""
    new = changes.select("id", "lyrics", F.col("new_match_type").alias("match_type"))
    return saved.join(changes.select("id"), "id", "left_anti").unionByName(new)
