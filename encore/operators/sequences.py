"""Track sequences that many listeners play in a row, found by growing patterns.

Every play is linked to the one before it. A frequent sequence of n tracks
grows by one play at a time, and only along pairs of tracks that are frequent
themselves: a sequence cannot have more listeners than any part of it. So each
step joins only the places where frequent sequences end, and no listener's
history is ever gathered in one place.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.operators.influence import timed_plays, with_play_before
from encore.session import materialize

# The share of all listeners who must have played a sequence, and the least number of them.
SHARE = 0.002
LEAST = 2
SEQUENCES = "tracks ARRAY<STRING>, length INT, listeners BIGINT, times BIGINT"


def _frequent(places: DataFrame, listeners: int) -> DataFrame:
    """Sequences with enough listeners: tracks, listeners and times."""
    per_listener = places.groupBy("tracks", "user_id").agg(F.count(F.lit(1)).alias("times"))
    counts = per_listener.groupBy("tracks").agg(F.count(F.lit(1)).alias("listeners"), F.sum("times").alias("times"))
    return counts.where(F.col("listeners") >= listeners)


def frequent_sequences(plays: DataFrame, share: float = SHARE, least: int = LEAST) -> DataFrame:
    """Sequences of two or more tracks played in a row by at least ``share`` of
    all listeners, and by ``least`` of them.

    Each play starts at most 30 minutes after the one before, so a sequence
    lies within one listening session. Repeated rows of one play count once.
    Returns tracks in order, length, listeners, and times, which counts every
    place in every listener's history.
    """
    spark = plays.sparkSession
    timed = materialize(timed_plays(plays).distinct(), "distinct_plays")
    listeners = max(least, math.ceil(share * timed.select("user_id").distinct().count()))

    pair = F.array("before.track_id", "track_id").alias("tracks")
    links = materialize(with_play_before(timed).select("user_id", "track_id", "at", "before", pair), "play_links")
    found = materialize(_frequent(links, listeners), "frequent_sequences")
    links = materialize(links.join(found, "tracks", "left_semi"), "frequent_links")
    steps = links.select("user_id", F.col("before").alias("end"), F.struct("track_id", "at").alias("next"))
    places = links.select("user_id", F.struct("track_id", "at").alias("end"), "tracks")
    result = spark.createDataFrame([], SEQUENCES)
    while not found.isEmpty():
        result = result.union(found.select("tracks", F.size("tracks"), "listeners", "times"))
        grown = places.join(steps, ["user_id", "end"])
        tracks = F.concat("tracks", F.array("next.track_id")).alias("tracks")
        grown = materialize(grown.select("user_id", F.col("next").alias("end"), tracks), "grown_sequences")
        found = materialize(_frequent(grown, listeners), "frequent_sequences")
        places = grown.join(found, "tracks", "left_semi")
    return result
