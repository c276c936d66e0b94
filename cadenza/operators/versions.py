"""Transcriptions of the same work: songs that share a track id or a name, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.matchkeys import match_key
from .linkage import KEY_SEP


def group_versions(named: DataFrame) -> DataFrame:
    """id, work_id (the smallest id of the work) and versions (its songs) for every song.

    ``named`` has id, spotify_song_id, artist_name and song_title.  Songs are linked by an equal
    non-empty track id, or by equal match keys of artist and title; empty ids and keys link nothing.

    In each round a song takes the smallest id that its groups have found so far, and then what that song has found
    itself, so that even long chains need few rounds.  Songs that share nothing take no part in them.
    """
    keyed = named.select("id", "spotify_song_id", match_key("artist_name").alias("artist"), match_key("song_title").alias("title"))
    shared = F.array(F.when(F.col("spotify_song_id") != "", F.concat(F.lit("id"), "spotify_song_id")),
                     F.when((F.col("artist") != "") & (F.col("title") != ""), F.concat("artist", F.lit(KEY_SEP), "title")))
    links = keyed.select("id", F.explode(shared).alias("shared")).where(F.col("shared").isNotNull()).checkpoint()
    several = links.groupBy("shared").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("shared")
    links = links.join(several, "shared").checkpoint()
    works = links.select("id").distinct().withColumn("work", F.col("id"))
    while True:
        least = links.join(works, "id").groupBy("shared").agg(F.min("work").alias("work"))
        found = links.join(least, "shared").groupBy("id").agg(F.min("work").alias("near"))
        further = works.select(F.col("id").alias("near"), F.col("work").alias("far"))
        moved = (found.join(further, "near").join(works, "id")
                 .select("id", F.least("near", "far").alias("new"), "work").checkpoint())
        works = moved.select("id", F.col("new").alias("work"))
        if moved.where("new != work").isEmpty():
            break
    sizes = works.groupBy("work").agg(F.count(F.lit(1)).alias("versions"))
    return named.select("id").join(works.join(sizes, "work"), "id", "left").select(
        "id", F.coalesce("work", "id").alias("work_id"), F.coalesce("versions", F.lit(1)).cast("long").alias("versions"))
