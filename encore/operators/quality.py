"""Data checks on raw plays and dimensions: what the joins lose, repeats,
late arrivals, conflicting records, and per-file reconciliation.

Each check keeps every input row it reports on; nothing is removed from the
tables themselves, and no check fans plays out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.paths import file_date
from encore.functions.time import listen_date, parse_listen_time, strip_space


def _track_multiplicity(songs: DataFrame) -> DataFrame:
    """Catalogue rows per non-NULL track id."""
    return (
        songs.where(F.col("track_id").isNotNull())
        .groupBy("track_id")
        .agg(F.count(F.lit(1)).alias("song_rows"))
    )


def _user_multiplicity(users: DataFrame) -> DataFrame:
    """User rows per non-NULL user id."""
    return (
        users.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("user_rows"))
    )


def orphan_plays(plays: DataFrame, songs: DataFrame, users: DataFrame) -> DataFrame:
    """Plays the enrichment joins lose, with the first reason that applies:
    null_track, unknown_track, null_user, unknown_user.

    Semi and anti joins take the dimensions as they are, so that adaptive
    execution can split the partition of a hot track or user.
    """
    no_track = plays.join(songs.select("track_id"), "track_id", "left_anti").withColumn(
        "reason", F.when(F.col("track_id").isNull(), "null_track").otherwise("unknown_track")
    )
    no_user = (
        plays.join(songs.select("track_id"), "track_id", "left_semi")
        .join(users.select("user_id"), "user_id", "left_anti")
        .withColumn("reason", F.when(F.col("user_id").isNull(), "null_user").otherwise("unknown_user"))
    )
    return no_track.unionByName(no_user).select(*plays.columns, "reason")


def file_reconciliation(plays: DataFrame, songs: DataFrame, users: DataFrame) -> DataFrame:
    """Per source file: raw plays, plays with at least one enriched row, and
    the enriched rows they produce (larger where tracks or users repeat).

    Plays are summed per (file, user, track) before they meet the users, and
    per (file, track) before they meet the catalogue, so neither join receives
    a hot user's or track's single plays.
    """
    n, user_rows, song_rows = (F.col(c) for c in ("n", "user_rows", "song_rows"))
    per_track = (
        plays.groupBy("source_file", "user_id", "track_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .join(_user_multiplicity(users), "user_id", "left")
        .groupBy("source_file", "track_id")
        .agg(
            F.sum(n).alias("n"),
            F.sum(F.when(user_rows.isNotNull(), n)).alias("with_user"),
            F.sum(n * user_rows).alias("user_rows"),
        )
    )
    return (
        per_track.join(_track_multiplicity(songs), "track_id", "left")
        .groupBy("source_file")
        .agg(
            F.sum(n).alias("plays"),
            F.coalesce(F.sum(F.when(song_rows.isNotNull(), F.col("with_user"))), F.lit(0)).alias("matched_plays"),
            F.coalesce(F.sum(user_rows * song_rows), F.lit(0)).alias("enriched_rows"),
        )
    )


def duplicate_plays(plays: DataFrame) -> DataFrame:
    """Plays recorded more than once (same user, track and time text; NULL
    equals NULL), with the number of copies and of distinct source files."""
    return (
        plays.groupBy("user_id", "track_id", "listen_time")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("source_file").alias("files"),
        )
        .where(F.col("copies") > 1)
    )


def late_plays(plays: DataFrame) -> DataFrame:
    """Plays carried by a landing file dated after the day they were played,
    with the lag in whole days."""
    rows = plays.withColumn("file_date", file_date("source_file")).withColumn(
        "listen_date", listen_date(parse_listen_time("listen_time"))
    )
    return rows.where(F.col("listen_date") < F.col("file_date")).select(
        *plays.columns,
        F.datediff("file_date", "listen_date").cast("int").alias("lag_days"),
    )


def catalogue_duplicates(songs: DataFrame) -> DataFrame:
    """Track ids listed on more than one catalogue row, with their distinct
    genres sorted in binary order."""
    return (
        songs.where(F.col("track_id").isNotNull())
        .groupBy("track_id")
        .agg(
            F.count(F.lit(1)).alias("catalogue_rows"),
            F.array_sort(F.collect_set("track_genre")).alias("genres"),
        )
        .where(F.col("catalogue_rows") > 1)
    )


def user_conflicts(users: DataFrame) -> DataFrame:
    """User ids with more than one distinct record, the number of versions and
    their distinct countries sorted in binary order."""
    versions = users.where(F.col("user_id").isNotNull()).distinct()
    return (
        versions.groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.array_sort(F.collect_set("user_country")).alias("countries"),
        )
        .where(F.col("versions") > 1)
    )


def plays_quarantine(plays: DataFrame) -> DataFrame:
    """Every play with its parsed time and a status: null_user, null_track
    (NULL or blank), bad_time, or ok. Nothing is removed or corrected."""
    rows = plays.withColumn("listen_ts", parse_listen_time("listen_time"))
    status = (
        F.when(F.col("user_id").isNull(), "null_user")
        .when(F.col("track_id").isNull() | (strip_space(F.col("track_id")) == ""), "null_track")
        .when(F.col("listen_ts").isNull(), "bad_time")
        .otherwise("ok")
    )
    return rows.withColumn("status", status)


def write_quarantine(checked: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Write ok rows (without status) to the clean table and all other rows,
    with their status, to the quarantine table, as Parquet."""
    checked.where(F.col("status") == "ok").drop("status").write.mode("overwrite").parquet(clean_path)
    checked.where(F.col("status") != "ok").write.mode("overwrite").parquet(quarantine_path)


def unparsed_time_count(plays: DataFrame) -> DataFrame:
    """The number of non-empty play times that fail to parse."""
    text = strip_space(F.col("listen_time"))
    return plays.agg(
        F.count_if(
            (text != "") & parse_listen_time("listen_time").isNull()
        ).cast("bigint").alias("unparsed_times")
    )
