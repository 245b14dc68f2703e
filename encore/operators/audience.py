"""Audiences that genres share over any range of dates, from stored daily summaries.

A summary is a theta sketch of the listeners of one genre on one day of play.
Sketches can be merged and intersected, and a listener who is added twice
counts once. So new plays, late or repeated ones included, are appended as
further summaries without reading anything older, and a load that is retried
changes nothing.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.time import listen_date, parse_listen_time

# A sketch keeps 2^14 hashes: exact up to as many listeners, then with a standard error of 0.8% of those in either audience.
SKETCH_BITS = 14
SUMMARIES = "track_genre STRING, listeners BINARY, listen_date DATE"


def daily_audiences(plays: DataFrame, songs: DataFrame, users: DataFrame) -> DataFrame:
    """One summary per day of play and genre: listen_date, track_genre and listeners, a sketch.

    Plays of tracks or users unknown to the catalogue or the users, without a
    genre or without a valid time have no audience.
    """
    genres = songs.where("track_id IS NOT NULL AND track_genre IS NOT NULL").select("track_id", "track_genre").distinct()
    days = plays.select("user_id", "track_id", listen_date(parse_listen_time("listen_time")).alias("listen_date"))
    days = days.distinct().where(F.col("listen_date").isNotNull())
    heard = days.join(genres, "track_id").join(users.select("user_id"), "user_id", "left_semi")
    return heard.groupBy("listen_date", "track_genre").agg(F.theta_sketch_agg("user_id", SKETCH_BITS).alias("listeners"))


def add_daily_audiences(summaries: DataFrame, path: str) -> None:
    """Append summaries to the table at ``path``, which is partitioned by day."""
    summaries.repartition("listen_date").write.mode("append").partitionBy("listen_date").parquet(path)


def genre_audience_overlap(summaries: DataFrame, first: date, last: date) -> DataFrame:
    """For every two genres played from ``first`` to ``last``: the listeners of each, and of both.

    Only the summaries of these days are read. All pairs are wanted, those
    without common listeners too, so each genre meets every other one; there
    is one merged sketch per genre by then.
    """
    days = summaries.where(F.col("listen_date").between(F.lit(first), F.lit(last)))
    merged = days.groupBy("track_genre").agg(F.theta_union_agg("listeners", SKETCH_BITS).alias("sketch"))
    merged = merged.withColumn("listeners", F.theta_sketch_estimate("sketch"))
    a, b = (merged.select(*[F.col(c).alias(f"{c}_{side}") for c in merged.columns]) for side in "ab")
    pairs = a.join(b, F.col("track_genre_a") < F.col("track_genre_b"))
    shared = F.theta_sketch_estimate(F.theta_intersection("sketch_a", "sketch_b"))
    return pairs.select(
        F.col("track_genre_a").alias("genre_a"),
        F.col("track_genre_b").alias("genre_b"),
        "listeners_a",
        "listeners_b",
        F.least(shared, "listeners_a", "listeners_b").alias("shared_listeners"),
    )
