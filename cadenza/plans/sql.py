"""Plain-SQL statements (DuckDB dialect) of what several jobs compute.

Each constant reads the tables as views named after them and returns the
same columns as the job of the same name.  They exist as an independent
statement of the result for tests; the jobs themselves are DataFrame plans.
"""

from ..sql_checks import RE2_WS

# Statistics tokens of a progression: whitespace pieces without section markers.
_STAT_TOKENS = (f"[x FOR x IN regexp_split_to_array(coalesce(chords, ''), '{RE2_WS}') "
                "IF x <> '' AND NOT (starts_with(x, '<') AND ends_with(x, '>'))]")

_NAMED_SONGS = """
named_songs AS (
  SELECT s.*, a.name AS artist_name, t.name AS song_title
  FROM songs s
  LEFT JOIN artist_catalog a ON a.artist_id = s.spotify_artist_id
  LEFT JOIN track_catalog t ON t.track_id = s.spotify_song_id)"""

CHORD_FREQUENCY_SQL = f"""
SELECT chord, count(*)::BIGINT AS occurrences
FROM (SELECT unnest({_STAT_TOKENS}) AS chord FROM songs)
GROUP BY chord"""

CHORD_TOKEN_ROWS_SQL = f"""
WITH p AS (
  SELECT id, [x FOR x IN regexp_split_to_array(coalesce(chords, ''), '{RE2_WS}') IF x <> ''] AS pieces
  FROM songs),
e AS (SELECT id, pieces, unnest(range(len(pieces))) AS i FROM p)
SELECT id, i::INT AS pos, pieces[i + 1] AS chord FROM e
WHERE NOT (starts_with(pieces[i + 1], '<') AND ends_with(pieces[i + 1], '>'))"""

TOP_CHORDS_SQL = f"""
SELECT row_number() OVER (ORDER BY occurrences DESC, chord)::INT AS rank, chord, occurrences
FROM ({CHORD_FREQUENCY_SQL}) ORDER BY occurrences DESC, chord LIMIT 15"""

TOP_CHORDS_PER_GENRE_SQL = f"""
WITH c AS (
  SELECT main_genre, chord, count(*)::BIGINT AS occurrences
  FROM (SELECT main_genre, unnest({_STAT_TOKENS}) AS chord FROM songs)
  GROUP BY main_genre, chord),
r AS (SELECT *, row_number() OVER (PARTITION BY main_genre ORDER BY occurrences DESC, chord) AS rank FROM c)
SELECT main_genre, rank::INT AS rank, chord, occurrences FROM r WHERE rank <= 5"""

TOP_MAIN_GENRES_SQL = """
SELECT row_number() OVER (ORDER BY songs DESC, main_genre)::INT AS rank, main_genre, songs
FROM (SELECT main_genre, count(*)::BIGINT AS songs FROM songs WHERE main_genre IS NOT NULL GROUP BY 1)
ORDER BY songs DESC, main_genre LIMIT 10"""

TOP_ARTISTS_SQL = f"""
WITH {_NAMED_SONGS}
SELECT row_number() OVER (ORDER BY songs DESC, artist_name)::INT AS rank, artist_name, songs
FROM (SELECT artist_name, count(*)::BIGINT AS songs FROM named_songs WHERE artist_name IS NOT NULL GROUP BY 1)
ORDER BY songs DESC, artist_name LIMIT 10"""

DECADE_DISTRIBUTION_SQL = """
SELECT decade, CAST(CAST(decade AS BIGINT) AS VARCHAR) || 's' AS label, count(*)::BIGINT AS songs
FROM songs WHERE decade IS NOT NULL GROUP BY decade"""

FIRST_SONGS_SQL = "SELECT * FROM songs ORDER BY id LIMIT 5"

SAMPLE_SONGS_SQL = """
SELECT * EXCLUDE (h) FROM (
  SELECT *, ('0x' || substr(md5('42:' || id), 1, 8))::BIGINT AS h FROM songs)
ORDER BY h, id LIMIT 5"""

METADATA_COVERAGE_SQL = f"""
WITH {_NAMED_SONGS}
SELECT count(*)::BIGINT AS songs, count(artist_name)::BIGINT AS with_artist_name,
       count(song_title)::BIGINT AS with_song_title,
       count(DISTINCT artist_name)::BIGINT AS unique_artists,
       count(DISTINCT song_title)::BIGINT AS unique_songs
FROM named_songs"""

APPLY_CATALOG_NAMES_SQL = f"""
WITH {_NAMED_SONGS}
SELECT id, spotify_artist_id, artist_name, spotify_song_id, song_title FROM named_songs"""

SAVED_NAME_CACHE_SQL = """
SELECT entity, source_id, arg_max(name, fetched_at) AS name, max(fetched_at) AS fetched_at,
       arg_max(run_id, fetched_at)::INT AS run_id
FROM lookup_state GROUP BY entity, source_id"""

PENDING_LOOKUP_IDS_SQL = """
WITH ids AS (
  SELECT 'artist' AS entity, spotify_artist_id AS source_id FROM songs
  UNION ALL SELECT 'track', spotify_song_id FROM songs)
SELECT entity, source_id, count(*)::BIGINT AS songs FROM ids
WHERE source_id IS NOT NULL AND source_id <> ''
  AND NOT EXISTS (SELECT 1 FROM lookup_state l WHERE l.entity = ids.entity AND l.source_id = ids.source_id)
GROUP BY entity, source_id"""

_ENRICHED = """
saved AS (
  SELECT entity, source_id, arg_max(name, fetched_at) AS name FROM lookup_state GROUP BY entity, source_id),
names AS (
  SELECT * FROM saved
  UNION ALL SELECT 'artist', artist_id, name FROM artist_catalog
    WHERE name IS NOT NULL AND artist_id NOT IN (SELECT source_id FROM saved WHERE entity = 'artist')
  UNION ALL SELECT 'track', track_id, name FROM track_catalog
    WHERE name IS NOT NULL AND track_id NOT IN (SELECT source_id FROM saved WHERE entity = 'track')),
enriched AS (
  SELECT s.*, a.name AS artist_name, t.name AS song_title FROM songs s
  LEFT JOIN names a ON a.entity = 'artist' AND a.source_id = s.spotify_artist_id
  LEFT JOIN names t ON t.entity = 'track' AND t.source_id = s.spotify_song_id)"""

ENRICH_SONGS_RESUME_SQL = f"WITH {_ENRICHED} SELECT * FROM enriched"

ENRICHMENT_SUMMARY_SQL = f"""
WITH {_ENRICHED}
SELECT count(*)::BIGINT AS total_records,
       count(spotify_artist_id)::BIGINT AS records_with_artist_id,
       count(spotify_song_id)::BIGINT AS records_with_song_id,
       count(artist_name)::BIGINT AS artists_enriched,
       count(song_title)::BIGINT AS songs_enriched,
       count_if(spotify_artist_id IS NOT NULL AND artist_name IS NULL)::BIGINT AS artists_remaining,
       count_if(spotify_song_id IS NOT NULL AND song_title IS NULL)::BIGINT AS songs_remaining,
       count(DISTINCT artist_name)::BIGINT AS unique_artists,
       count(DISTINCT song_title)::BIGINT AS unique_songs,
       coalesce(round_even(100.0 * (count(artist_name) + count(song_title))
                / nullif(count(spotify_artist_id) + count(spotify_song_id), 0), 2), 0)::DOUBLE
         AS completion_percentage,
       false AS rate_limited
FROM enriched"""

CLEAN_NAMED_SONGS_SQL = f"""
WITH {_NAMED_SONGS},
indexed AS (SELECT (row_number() OVER (ORDER BY id) - 1)::BIGINT AS row_index, * FROM named_songs)
SELECT * FROM indexed WHERE artist_name IS NOT NULL AND song_title IS NOT NULL"""

LANGUAGE_FILTER_STATS_SQL = """
SELECT count(*)::BIGINT AS rows_before,
       count_if(language_cld3 = 'en')::BIGINT AS rows_after,
       (count(*) - count_if(language_cld3 = 'en'))::BIGINT AS rows_removed,
       coalesce(100.0 * (count(*) - count_if(language_cld3 = 'en')) / nullif(count(*), 0), 0)::DOUBLE
         AS percent_removed
FROM lyrics"""

LYRICS_LANGUAGE_DISAGREEMENT_SQL = """
SELECT language_cld3, language_ft, count(*)::BIGINT AS rows,
       (100.0 * count(*) / (SELECT count(*) FROM lyrics))::DOUBLE AS percent
FROM lyrics
WHERE language_cld3 IS DISTINCT FROM language_ft
GROUP BY language_cld3, language_ft"""

TABLE_SHAPE_SQL = """
SELECT (SELECT count(*) FROM songs)::BIGINT AS rows,
       count(*)::INT AS columns,
       list(column_name ORDER BY ordinal_position) AS column_names
FROM information_schema.columns WHERE table_name = 'songs'"""

COLUMN_NULL_PROFILE_SQL = """
WITH cols AS (
  SELECT column_name AS "column", (ordinal_position - 1)::INT AS position,
         CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double'
                        WHEN 'INTEGER' THEN 'int' WHEN 'BOOLEAN' THEN 'boolean' ELSE lower(data_type) END AS data_type
  FROM information_schema.columns WHERE table_name = 'songs'),
counts AS (
  UNPIVOT (SELECT count(id) AS id, count(chords) AS chords, count(release_date) AS release_date,
                  count(decade) AS decade, count(genres) AS genres, count(main_genre) AS main_genre,
                  count(song_key) AS song_key, count(spotify_artist_id) AS spotify_artist_id,
                  count(spotify_song_id) AS spotify_song_id FROM songs)
  ON COLUMNS(*) INTO NAME "column" VALUE non_null)
SELECT c."column", c.position, c.data_type, n.non_null::BIGINT AS non_null,
       ((SELECT count(*) FROM songs) - n.non_null)::BIGINT AS nulls
FROM cols c JOIN counts n USING ("column")"""

CHORD_STATISTICS_SQL = f"""
WITH counts AS (
  SELECT chord, count(*) AS n FROM (SELECT unnest({_STAT_TOKENS}) AS chord FROM songs) GROUP BY chord),
top AS (SELECT chord, n FROM counts ORDER BY n DESC, chord LIMIT 20)
SELECT (SELECT coalesce(sum(n), 0) FROM counts)::BIGINT AS total_chord_instances,
       (SELECT count(*) FROM counts)::BIGINT AS unique_chords,
       (SELECT map_from_entries(list((chord, n::BIGINT))) FROM top) AS most_common"""

MERGE_NAME_CACHE_SQL = f"""
WITH saved AS (
  SELECT entity, source_id, arg_max(name, fetched_at) AS name FROM lookup_state GROUP BY entity, source_id),
pending AS ({PENDING_LOOKUP_IDS_SQL}),
fetched AS (
  SELECT p.entity, p.source_id, a.name FROM pending p
  JOIN artist_catalog a ON p.entity = 'artist' AND a.artist_id = p.source_id WHERE a.name IS NOT NULL
  UNION ALL
  SELECT p.entity, p.source_id, t.name FROM pending p
  JOIN track_catalog t ON p.entity = 'track' AND t.track_id = p.source_id WHERE t.name IS NOT NULL)
SELECT coalesce(f.entity, s.entity) AS entity, coalesce(f.source_id, s.source_id) AS source_id,
       CASE WHEN f.source_id IS NOT NULL THEN f.name ELSE s.name END AS name,
       CASE WHEN f.source_id IS NOT NULL THEN 'fetched' ELSE 'saved' END AS source
FROM fetched f FULL OUTER JOIN saved s ON f.entity = s.entity AND f.source_id = s.source_id"""

TOP_ARTIST_SONGS_SQL = f"""
WITH {_NAMED_SONGS},
top AS (SELECT artist_name FROM named_songs WHERE artist_name IS NOT NULL
        GROUP BY 1 ORDER BY count(*) DESC, artist_name LIMIT 10)
SELECT id, artist_name, song_title, chords, genres, decade, main_genre FROM named_songs
WHERE artist_name IN (SELECT artist_name FROM top)
ORDER BY artist_name, song_title NULLS LAST, id"""

SECTION_LABEL_COUNTS_SQL = f"""
WITH arrays AS (
  SELECT id, [x FOR x IN regexp_split_to_array(coalesce(chords, ''), '{RE2_WS}') IF x <> ''] AS arr FROM songs),
toks AS (SELECT id, unnest(arr) AS tok, generate_subscripts(arr, 1) AS pos FROM arrays),
marked AS (
  SELECT id, pos, regexp_matches(tok, '^<[^>]+>') AS is_marker, regexp_extract(tok, '^<([^>]+)>', 1) AS label
  FROM toks),
numbered AS (
  SELECT *, sum(CASE WHEN is_marker THEN 1 ELSE 0 END) OVER (PARTITION BY id ORDER BY pos) AS occ FROM marked),
sections AS (
  SELECT id, occ, max(CASE WHEN is_marker THEN label END) AS label, count(*) FILTER (WHERE NOT is_marker) AS n
  FROM numbered WHERE occ > 0 GROUP BY id, occ),
last AS (SELECT id, label, arg_max(n, occ) AS n FROM sections WHERE n > 0 GROUP BY id, label)
SELECT label AS section, count(*)::BIGINT AS songs, sum(n)::BIGINT AS chords FROM last GROUP BY label"""

# Key tokens of a progression: split on its own separator, Python-stripped, no empty pieces.
_KEY_TOKEN_ARRAYS = f"""
key_token_arrays AS (
  SELECT id, sep,
         [y FOR y IN [regexp_replace(x, '^{RE2_WS}|{RE2_WS}$', '', 'g') FOR x IN string_split(c, sep)]
          IF y <> ''] AS tokens
  FROM (SELECT id, coalesce(chords, '') AS c,
               CASE WHEN contains(coalesce(chords, ''), ',') THEN ','
                    WHEN contains(coalesce(chords, ''), '|') THEN '|' ELSE ' ' END AS sep FROM songs))"""

PROGRESSION_TOKENS_SQL = f"""
WITH {_KEY_TOKEN_ARRAYS}
SELECT id, sep AS separator, tokens FROM key_token_arrays"""

PARSED_CHORDS_SQL = f"""
WITH {_KEY_TOKEN_ARRAYS},
toks AS (SELECT id, unnest(tokens) AS token, (generate_subscripts(tokens, 1) - 1)::INT AS pos
         FROM key_token_arrays),
rooted AS (SELECT id, pos, token, nullif(regexp_extract(token, '^([A-G][#b]?)', 1), '') AS root FROM toks),
parts AS (SELECT *, CASE WHEN root IS NOT NULL THEN substring(token, length(root) + 1) END AS quality FROM rooted)
SELECT id, pos, token, root,
       (CASE root WHEN 'C' THEN 0 WHEN 'C#' THEN 1 WHEN 'Db' THEN 1 WHEN 'D' THEN 2 WHEN 'D#' THEN 3
                  WHEN 'Eb' THEN 3 WHEN 'E' THEN 4 WHEN 'F' THEN 5 WHEN 'F#' THEN 6 WHEN 'Gb' THEN 6
                  WHEN 'G' THEN 7 WHEN 'G#' THEN 8 WHEN 'Ab' THEN 8 WHEN 'A' THEN 9 WHEN 'A#' THEN 10
                  WHEN 'Bb' THEN 10 WHEN 'B' THEN 11 END)::INT AS pitch_class,
       quality,
       CASE WHEN contains(quality, '/') THEN substring(quality, strpos(quality, '/') + 1) END AS bass,
       regexp_matches(token, '^[A-G][#b]?m') AS is_minor
FROM parts"""

SONG_PREVIEWS_SQL = f"""
WITH {_NAMED_SONGS}
SELECT id, coalesce(artist_name, 'Unknown') AS artist, coalesce(song_title, 'Unknown') AS title,
       CASE WHEN chords IS NULL THEN NULL
            WHEN contains(chords, '<') THEN
              trim(CASE WHEN contains(split_part(chords, '<', 2), '>')
                        THEN split_part(split_part(chords, '<', 2), '>', 2)
                        ELSE split_part(chords, '<', 2) END)
            ELSE trim(chords) END AS preview
FROM named_songs"""

RESPELL_SHARPS_SQL = """
SELECT id, regexp_replace(chords, '([A-G])s([a-zA-Z0-9/]*)', '\\1#\\2', 'g') AS chords_sharp FROM songs"""

# Key estimation from root histograms (key tokens, pitch classes, 24 weighted scores, best key,
# relative-key switch), shared by the harmony statements below.
_KEY_ESTIMATES = f"""
{_KEY_TOKEN_ARRAYS},
key_toks AS (
  SELECT id, unnest(tokens) AS token, (generate_subscripts(tokens, 1) - 1)::INT AS pos FROM key_token_arrays),
key_roots AS (
  SELECT id, pos, token, regexp_extract(token, '^([A-G][#b]?)', 1) AS root,
         CASE regexp_extract(token, '^([A-G][#b]?)', 1)
           WHEN 'C' THEN 0 WHEN 'C#' THEN 1 WHEN 'Db' THEN 1 WHEN 'D' THEN 2 WHEN 'D#' THEN 3 WHEN 'Eb' THEN 3
           WHEN 'E' THEN 4 WHEN 'F' THEN 5 WHEN 'F#' THEN 6 WHEN 'Gb' THEN 6 WHEN 'G' THEN 7 WHEN 'G#' THEN 8
           WHEN 'Ab' THEN 8 WHEN 'A' THEN 9 WHEN 'A#' THEN 10 WHEN 'Bb' THEN 10 WHEN 'B' THEN 11 END AS pc
  FROM key_toks),
hist AS (
  SELECT a.id,
         [count(r.pc) FILTER (WHERE r.pc = 0), count(r.pc) FILTER (WHERE r.pc = 1),
          count(r.pc) FILTER (WHERE r.pc = 2), count(r.pc) FILTER (WHERE r.pc = 3),
          count(r.pc) FILTER (WHERE r.pc = 4), count(r.pc) FILTER (WHERE r.pc = 5),
          CASE WHEN coalesce(min(r.pos) FILTER (WHERE r.root = 'Gb'), -1)
                    > coalesce(min(r.pos) FILTER (WHERE r.root = 'F#'), -1)
               THEN count(*) FILTER (WHERE r.root = 'Gb') ELSE count(*) FILTER (WHERE r.root = 'F#') END,
          count(r.pc) FILTER (WHERE r.pc = 7), count(r.pc) FILTER (WHERE r.pc = 8),
          count(r.pc) FILTER (WHERE r.pc = 9), count(r.pc) FILTER (WHERE r.pc = 10),
          count(r.pc) FILTER (WHERE r.pc = 11)]::BIGINT[] AS counts,
         count(*) FILTER (WHERE r.root <> '')::BIGINT AS rooted,
         count(*) FILTER (WHERE regexp_matches(r.token, '^[A-G][#b]?m'))::BIGINT AS minor
  FROM key_token_arrays a LEFT JOIN key_roots r ON r.id = a.id GROUP BY a.id),
scores AS (
  SELECT h.id, t.tonic::INT AS tonic, m.is_minor,
         list_sum([h.counts[((t.tonic + o) % 12) + 1]
                   * (CASE WHEN m.is_minor THEN [5, 0, 1, 3.5, 0, 4, 0, 4, 2, 0, 2, 0]
                           ELSE [5, 0, 2, 0, 3, 4, 0, 4.5, 0, 2, 0, 1] END)[o + 1]
                   FOR o IN range(12)])::DOUBLE AS score
  FROM hist h, range(12) t(tonic), (VALUES (false), (true)) m(is_minor)),
best AS (
  SELECT id, max(score) FILTER (WHERE NOT is_minor) AS maj_s, max(score) FILTER (WHERE is_minor) AS min_s,
         arg_min(tonic, (-score, tonic)) FILTER (WHERE NOT is_minor) AS maj_t,
         arg_min(tonic, (-score, tonic)) FILTER (WHERE is_minor) AS min_t
  FROM scores GROUP BY id),
estimates AS (
  SELECT b.id, h.counts, h.rooted, h.minor,
         CASE WHEN h.rooted = 0 THEN 0
              WHEN b.min_s > b.maj_s AND h.minor / h.rooted < 0.2 THEN (b.min_t + 3) % 12
              WHEN b.min_s > b.maj_s THEN b.min_t
              WHEN h.minor / h.rooted > 0.5 THEN (b.maj_t + 9) % 12
              ELSE b.maj_t END AS tonic,
         CASE WHEN h.rooted = 0 THEN false
              WHEN b.min_s > b.maj_s THEN NOT (h.minor / h.rooted < 0.2)
              ELSE h.minor / h.rooted > 0.5 END AS is_minor
  FROM best b JOIN hist h USING (id)),
keys AS (
  SELECT id, tonic, is_minor,
         ['C', 'C#', 'D', 'D#', 'E', 'F', 'F#', 'G', 'G#', 'A', 'A#', 'B'][tonic + 1]
           || CASE WHEN is_minor THEN 'm' ELSE '' END AS estimated_key
  FROM estimates)"""

PITCH_CLASS_HISTOGRAM_SQL = f"WITH {_KEY_ESTIMATES} SELECT id, counts, rooted, minor FROM hist"

KEY_SCORES_SQL = f"WITH {_KEY_ESTIMATES} SELECT id, tonic, is_minor, score FROM scores"

ESTIMATE_KEYS_SQL = f"WITH {_KEY_ESTIMATES} SELECT id, estimated_key, is_minor FROM keys"

ESTIMATED_KEY_COUNTS_SQL = f"""
WITH {_KEY_ESTIMATES}
SELECT s.decade, k.estimated_key, count(*)::BIGINT AS songs,
       (count(*) / sum(count(*)) OVER (PARTITION BY s.decade))::DOUBLE AS share
FROM keys k JOIN songs s USING (id) GROUP BY s.decade, k.estimated_key"""

CHORD_SCALE_DEGREES_SQL = f"""
WITH {_KEY_ESTIMATES},
degrees AS (
  SELECT r.id, r.pos, r.root, k.is_minor,
         CASE WHEN r.pc IS NULL THEN r.root
              ELSE ['I', 'bII', 'II', 'bIII', 'III', 'IV', 'bV', 'V', 'bVI', 'VI', 'bVII', 'VII'][
                     ((r.pc - k.tonic) % 12 + 12) % 12 + 1] END AS deg
  FROM key_roots r JOIN keys k USING (id) WHERE r.root <> '')
SELECT id, pos, root,
       CASE WHEN is_minor AND deg IN ('I', 'II', 'III', 'IV', 'V', 'VI', 'VII') THEN lower(deg) ELSE deg END AS degree
FROM degrees"""

_PITCH_CASE = """CASE {x} WHEN 'C' THEN 0 WHEN 'C#' THEN 1 WHEN 'Db' THEN 1 WHEN 'D' THEN 2 WHEN 'D#' THEN 3
  WHEN 'Eb' THEN 3 WHEN 'E' THEN 4 WHEN 'F' THEN 5 WHEN 'F#' THEN 6 WHEN 'Gb' THEN 6 WHEN 'G' THEN 7
  WHEN 'G#' THEN 8 WHEN 'Ab' THEN 8 WHEN 'A' THEN 9 WHEN 'A#' THEN 10 WHEN 'Bb' THEN 10 WHEN 'B' THEN 11{extra} END"""


def _degree_sql(root: str, pc: str) -> str:
    """Scale degree of a root (its text when it or the tonic has no pitch class), lowercased in minor keys."""
    deg = (f"CASE WHEN {pc} IS NULL OR ktonic IS NULL THEN {root} "
           f"ELSE ['I', 'bII', 'II', 'bIII', 'III', 'IV', 'bV', 'V', 'bVI', 'VI', 'bVII', 'VII']"
           f"[(({pc} - ktonic) % 12 + 12) % 12 + 1] END")
    return (f"CASE WHEN kmin AND ({deg}) IN ('I', 'II', 'III', 'IV', 'V', 'VI', 'VII') "
            f"THEN lower({deg}) ELSE ({deg}) END")


def _roman_sql(key_text: str) -> str:
    """CTEs ending in ``roman`` (id, roman_chords) for progressions rewritten in the key ``key_text``."""
    root_re = "'^([A-G][#b]?)'"
    return f"""{_KEY_ESTIMATES},
key_text AS (SELECT s.id, {key_text} AS key_text FROM songs s JOIN keys k USING (id)),
key_parts AS (
  SELECT id, coalesce(regexp_matches(key_text, '(m|min)$'), false) AS kmin,
         {_PITCH_CASE.format(x=f"regexp_extract(key_text, {root_re}, 1)", extra=" WHEN 'Fb' THEN 4")} AS ktonic
  FROM key_text),
r1 AS (
  SELECT r.id, r.pos, r.token, r.root, kp.kmin, kp.ktonic, substring(r.token, length(r.root) + 1) AS q,
         {_degree_sql("r.root", "r.pc")} AS deg0
  FROM key_roots r JOIN key_parts kp USING (id)),
r2 AS (
  SELECT *, starts_with(q, 'm') AND NOT contains(q, 'maj') AND NOT contains(q, 'min') AS mq FROM r1),
r3 AS (
  SELECT id, pos, token, root, kmin, ktonic,
         CASE WHEN mq AND NOT kmin THEN lower(deg0) ELSE deg0 END AS deg,
         CASE WHEN mq THEN substring(q, 2) ELSE q END AS q2 FROM r2),
r4 AS (
  SELECT *, strpos(q2, '/') AS slash, substring(q2, 1, strpos(q2, '/') - 1) AS head,
         substring(q2, strpos(q2, '/') + 1) AS bass,
         regexp_extract(substring(q2, strpos(q2, '/') + 1), {root_re}, 1) AS br FROM r3),
r5 AS (
  SELECT *, {_PITCH_CASE.format(x="br", extra="")} AS bpc FROM r4),
tokens_out AS (
  SELECT id, pos,
         CASE WHEN lower(token) IN ('n.c.', 'nc', 'no chord', '-') THEN 'N.C.'
              WHEN root = '' THEN token
              WHEN slash > 0 AND br <> '' THEN deg || head || '/' || ({_degree_sql("br", "bpc")})
                                               || substring(bass, length(br) + 1)
              WHEN slash > 0 THEN deg || head || '/' || bass
              ELSE deg || q2 END AS out
  FROM r5),
joined AS (
  SELECT a.id, a.sep, list(t.out ORDER BY t.pos) FILTER (WHERE t.out IS NOT NULL) AS outs
  FROM key_token_arrays a LEFT JOIN tokens_out t USING (id) GROUP BY a.id, a.sep),
roman AS (
  SELECT id, coalesce(CASE sep WHEN ',' THEN array_to_string(outs, ',') WHEN '|' THEN array_to_string(outs, '|')
                               ELSE array_to_string(outs, ' ') END, '') AS roman_chords
  FROM joined)"""


NORMALIZE_CHORDS_SQL = f"""
WITH {_roman_sql("k.estimated_key")}
SELECT s.*, k.estimated_key, r.roman_chords FROM songs s JOIN keys k USING (id) JOIN roman r USING (id)"""

ROMANIZE_WITH_SONG_KEY_SQL = f"""
WITH {_roman_sql("coalesce(s.song_key, k.estimated_key)")}
SELECT s.id, s.song_key, r.roman_chords FROM songs s JOIN roman r USING (id)"""

TOP_ROMAN_CHORDS_SQL = f"""
WITH {_roman_sql("k.estimated_key")},
numerals AS (
  SELECT unnest([x FOR x IN regexp_split_to_array(roman_chords, '{RE2_WS}')
                 IF x <> '' AND NOT (starts_with(x, '<') AND ends_with(x, '>'))]) AS numeral FROM roman)
SELECT row_number() OVER (ORDER BY occurrences DESC, numeral)::INT AS rank, numeral, occurrences
FROM (SELECT numeral, count(*)::BIGINT AS occurrences FROM numerals GROUP BY numeral)
ORDER BY occurrences DESC, numeral LIMIT 15"""

TRUNCATION_STATS_SQL = f"""
WITH {_roman_sql("k.estimated_key")},
lengths AS (
  SELECT r.id, len([x FOR x IN regexp_split_to_array(r.roman_chords, '{RE2_WS}')
                    IF x <> '' AND NOT regexp_matches(x, '^<[^>]+>')]) AS n FROM roman r)
SELECT s.main_genre, count(*)::BIGINT AS songs, count(*) FILTER (WHERE l.n > 48)::BIGINT AS truncated,
       coalesce(max(l.n), 0)::BIGINT AS max_tokens
FROM songs s JOIN lengths l USING (id) GROUP BY s.main_genre"""


def _sections_sql(source: str, respell: bool = False) -> str:
    """CTEs ending in ``grouped`` (id, sections) for the progressions in ``source`` (id, text).

    Tokens split on whitespace runs; a marker opens a section named by its
    inner text; empty sections drop; a repeated label keeps its first place
    and the chords of its last non-empty occurrence.
    """
    chord = "regexp_replace(x, '([A-G])s([a-zA-Z0-9/]*)', '\\1#\\2', 'g')" if respell else "x"
    return f"""
sec_arrays AS (
  SELECT id, [x FOR x IN regexp_split_to_array(coalesce(text, ''), '{RE2_WS}') IF x <> ''] AS arr FROM {source}),
sec_toks AS (SELECT id, unnest(arr) AS tok, generate_subscripts(arr, 1) AS pos FROM sec_arrays),
sec_marked AS (
  SELECT id, pos, tok, regexp_matches(tok, '^<[^>]+>') AS is_marker,
         regexp_extract(tok, '^<([^>]+)>', 1) AS label FROM sec_toks),
sec_numbered AS (
  SELECT *, sum(CASE WHEN is_marker THEN 1 ELSE 0 END) OVER (PARTITION BY id ORDER BY pos) AS occ FROM sec_marked),
sec_groups AS (
  SELECT id, occ, max(label) FILTER (WHERE is_marker) AS label,
         list(tok ORDER BY pos) FILTER (WHERE NOT is_marker) AS chords
  FROM sec_numbered WHERE occ > 0 GROUP BY id, occ),
sec_labels AS (
  SELECT id, label, min(occ) AS first_occ, arg_max(chords, occ) AS chords
  FROM sec_groups WHERE chords IS NOT NULL AND len(chords) > 0 GROUP BY id, label),
grouped AS (
  SELECT a.id,
         coalesce(list({{'section': l.label, 'chords': [{chord} FOR x IN l.chords]}} ORDER BY l.first_occ)
                    FILTER (WHERE l.label IS NOT NULL), []) AS sections
  FROM sec_arrays a LEFT JOIN sec_labels l USING (id) GROUP BY a.id)"""


CHORDS_BY_SECTION_SQL = f"""
WITH src AS (SELECT id, chords AS text FROM songs),
{_sections_sql("src")}
SELECT id, sections FROM grouped"""

ROMAN_SECTIONS_SHARP_SQL = f"""
WITH {_roman_sql("k.estimated_key")},
src AS (SELECT id, roman_chords AS text FROM roman),
{_sections_sql("src", respell=True)}
SELECT id, sections FROM grouped"""

EXPLORE_SONGS_REPORT_SQL = f"""
WITH {_NAMED_SONGS},
freq AS (SELECT chord, count(*) AS n FROM (SELECT unnest({_STAT_TOKENS}) AS chord FROM songs) GROUP BY chord),
artists AS (SELECT artist_name AS item, count(*) AS n FROM named_songs WHERE artist_name IS NOT NULL GROUP BY 1),
genres AS (SELECT main_genre AS item, count(*) AS n FROM named_songs WHERE main_genre IS NOT NULL GROUP BY 1)
SELECT 'shape' AS section, 'rows' AS item, NULL::INT AS rank, (SELECT count(*) FROM songs)::BIGINT AS value
UNION ALL SELECT 'shape', 'columns', NULL, 11
UNION ALL SELECT 'chords', 'total_chord_instances', NULL, (SELECT coalesce(sum(n), 0) FROM freq)::BIGINT
UNION ALL SELECT 'chords', 'unique_chords', NULL, (SELECT count(*) FROM freq)::BIGINT
UNION ALL SELECT * FROM (SELECT 'top_chord', chord, row_number() OVER (ORDER BY n DESC, chord)::INT, n::BIGINT
                         FROM freq ORDER BY n DESC, chord LIMIT 15)
UNION ALL SELECT * FROM (SELECT 'top_artist', item, row_number() OVER (ORDER BY n DESC, item)::INT, n::BIGINT
                         FROM artists ORDER BY n DESC, item LIMIT 10)
UNION ALL SELECT * FROM (SELECT 'top_genre', item, row_number() OVER (ORDER BY n DESC, item)::INT, n::BIGINT
                         FROM genres ORDER BY n DESC, item LIMIT 10)
UNION ALL SELECT 'decade', CAST(decade::BIGINT AS VARCHAR) || 's', NULL, count(*)::BIGINT
          FROM songs WHERE decade IS NOT NULL GROUP BY decade"""

CANDIDATE_SHORTLIST_SQL = """
WITH d AS (SELECT DISTINCT prompt_id, step, token_id, logit FROM chord_logits),
s AS (SELECT *, exp(logit - max(logit) OVER (PARTITION BY prompt_id, step)) AS e FROM d),
p AS (SELECT *, e / sum(e) OVER (PARTITION BY prompt_id, step) AS p FROM s),
r AS (
  SELECT *, coalesce(sum(p) OVER (PARTITION BY prompt_id, step ORDER BY p DESC, token_id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
  FROM p),
k AS (SELECT * FROM r WHERE before <= 0.9)
SELECT prompt_id, step::INT AS step, token_id::INT AS token_id,
       p / sum(p) OVER (PARTITION BY prompt_id, step) AS prob
FROM k"""
