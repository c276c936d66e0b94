"""Table sources and sinks.

Inputs are Parquet between jobs; CSV and JSON appear only at the edges, as
the exchange formats users hand in and read out.  Every sink writes into a
fresh staging folder first and moves it into place only after Spark reports
success, so a failed job never leaves a half-written output at the target.
A previous output at the target is moved aside (``<target>.replaced-<id>``),
not deleted.
"""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.errors import AnalysisException

# Cell texts read as missing, as in the common CSV readers' default list.
MISSING_MARKERS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
]

# CSV options that let multi-line, quoted and padded text survive a round trip.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "quoteAll": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "encoding": "UTF-8",
    "lineSep": "\n",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
CSV_READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "mode": "FAILFAST",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


# ---------------------------------------------------------------------------
# Hadoop file-system helpers (work on local disks and object stores alike)
# ---------------------------------------------------------------------------

def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_and_path(spark, path)
    return bool(fs.exists(jpath))


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_and_path(spark, path)
    return bool(fs.exists(jpath)) and bool(fs.getFileStatus(jpath).isDirectory())


def _rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, jsrc = _fs_and_path(spark, src)
    _, jdst = _fs_and_path(spark, dst)
    if not fs.rename(jsrc, jdst):
        raise OSError(f"could not move {src} to {dst}")


def shared_store(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path for Python code in tasks, from a path or an address that ``pyarrow.fs`` knows."""
    if path.startswith("file:/") and not path.startswith("file://"):
        path = f"file://{path.removeprefix('file:')}"
    return fs.FileSystem.from_uri(path)


def commit_write(spark: SparkSession, target: str, write) -> str:
    """Run ``write(staging_path)``, then move the staging folder to ``target``.

    The old output, if any, is moved to ``<target>.replaced-<id>`` only after
    the new one is complete.  Returns the target path.
    """
    token = uuid.uuid4().hex[:12]
    target = target.rstrip("/")
    staging = f"{target}.staging-{token}"
    write(staging)
    if path_exists(spark, target):
        _rename(spark, target, f"{target}.replaced-{token}")
    _rename(spark, staging, target)
    return target


# ---------------------------------------------------------------------------
# CSV
# ---------------------------------------------------------------------------

def sink_csv(df: DataFrame, path: str, single_file: bool = False) -> str:
    """Write headed UTF-8 CSV; nulls as empty cells; replace ``path`` only on success.

    ``single_file`` funnels the rows into one part file; keep it for small
    exports only.
    """
    spark = df.sparkSession
    out = df.coalesce(1) if single_file else df

    def write(staging):
        out.write.options(**CSV_WRITE_OPTIONS).mode("errorifexists").csv(staging)

    return commit_write(spark, path, write)


def scan_csv(spark: SparkSession, path: str, schema: StructType | None = None,
             columns: list[str] | None = None, na_values: list[str] | None = None) -> DataFrame:
    """Read headed CSV: every cell as text, missing-value markers nulled, then typed.

    ``schema`` gives the target types by column name (columns not in it stay
    strings); ``columns`` keeps only those columns.  Casting uses ``try_cast``
    after trimming, so a cell that is not a number becomes null instead of
    failing the job.
    """
    raw = spark.read.options(**CSV_READ_OPTIONS).option("inferSchema", "false").csv(path)
    names = raw.columns if columns is None else columns
    missing = [c for c in names if c not in raw.columns]
    if missing:
        raise ValueError(f"CSV at {path} lacks columns {missing}")
    return raw.select(*typed_cells(names, schema, na_values))


def typed_cells(names: list[str], schema: StructType | None = None, na_values: list[str] | None = None) -> list[Column]:
    """Text cells with missing-value markers nulled, cast to the types that ``schema`` has for them."""
    markers = MISSING_MARKERS if na_values is None else na_values
    types = {f.name: f.dataType for f in schema.fields} if schema is not None else {}
    cols = []
    for c in names:
        cell = F.col(f"`{c}`")
        value = F.when(cell.isin(*markers), F.lit(None)).otherwise(cell)
        t = types.get(c)
        if t is not None and t.simpleString() != "string":
            if t.simpleString() in ("bigint", "int", "smallint", "tinyint"):
                # '1990.0' style cells of integral columns read through double.
                value = F.coalesce(F.trim(value).try_cast(t),
                                   F.trim(value).try_cast("double").try_cast(t))
            else:
                value = F.trim(value).try_cast(t)
        cols.append(value.alias(c))
    return cols


# ---------------------------------------------------------------------------
# JSON
# ---------------------------------------------------------------------------

def sink_json_records(df: DataFrame, path: str) -> str:
    """Write rows as JSON Lines objects, keeping null fields."""
    def write(staging):
        df.write.option("ignoreNullFields", "false").mode("errorifexists").json(staging)
    return commit_write(df.sparkSession, path, write)


def sink_json_report(df: DataFrame, path: str) -> str:
    """Write a one-row report as a single JSON object (nested maps kept)."""
    def write(staging):
        (df.coalesce(1).write.option("ignoreNullFields", "false")
         .mode("errorifexists").json(staging))
    return commit_write(df.sparkSession, path, write)


# ---------------------------------------------------------------------------
# Entry points that pick their input
# ---------------------------------------------------------------------------

def scan_first_available(spark: SparkSession, paths: list[str], fmt: str = "parquet") -> DataFrame:
    """Read the first of ``paths`` that exists (e.g. the enriched table, then the raw one).

    Only a missing path moves on to the next; any other read error is raised.
    """
    last = None
    for p in paths:
        try:
            return spark.read.format(fmt).load(p)
        except AnalysisException as e:
            if "PATH_NOT_FOUND" not in str(e) and "Path does not exist" not in str(e):
                raise
            last = e
    raise FileNotFoundError(f"none of {paths} exists") from last


# Column-name synonyms per role, highest priority first (matched ignoring case).
ROLE_SYNONYMS = {
    "artist": ["artist", "artist_name", "artist_names", "artists", "artistName", "performer"],
    "title": ["title", "track", "name", "song", "track_name", "song_name", "track_title", "song_title"],
    "lyrics": ["lyrics", "lyric", "text", "song_lyrics", "track_lyrics"],
    "language": ["language_cld3", "language_ft", "language", "lang"],
}


def resolve_roles(columns: list[str], language_column: str | None = None) -> dict[str, str | None]:
    """Map each role to the first present synonym, comparing names case-insensitively.

    Raises before any data is read when artist, title or lyrics is unbound.
    An explicit ``language_column`` overrides the synonym search.
    """
    by_lower = {}
    for c in columns:
        by_lower.setdefault(c.lower(), c)
    bound: dict[str, str | None] = {}
    for role, names in ROLE_SYNONYMS.items():
        bound[role] = next((by_lower[n.lower()] for n in names if n.lower() in by_lower), None)
    if language_column is not None:
        if language_column not in columns:
            raise ValueError(f"language column {language_column!r} not found")
        bound["language"] = language_column
    unbound = [r for r in ("artist", "title", "lyrics") if bound[r] is None]
    if unbound:
        raise ValueError(f"no column for roles {unbound}; columns are {columns}")
    return bound


def bind_roles(df: DataFrame, keep: list[str] | None = None,
               language_column: str | None = None) -> DataFrame:
    """Select ``keep`` columns plus artist, title, lyrics and language by role."""
    roles = resolve_roles(df.columns, language_column)
    cols = [F.col(f"`{c}`") for c in (keep or [])]
    for role in ("artist", "title", "lyrics"):
        cols.append(F.col(f"`{roles[role]}`").cast("string").alias(role))
    lang = roles["language"]
    cols.append((F.col(f"`{lang}`").cast("string") if lang else F.lit(None).cast("string")).alias("language"))
    return df.select(*cols)
