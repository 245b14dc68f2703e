"""Which tracks listeners go on to play, and how much listening flows to each track."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.time import play_micros
from encore.session import materialize

MINUTE = 60_000_000  # microseconds
# The longest pause between two plays of which one leads to the other.
PAUSE = 30 * MINUTE
# The part of a track's score that flows on to the tracks played next.
DAMPING = 0.85
# Scores are written every few steps, and final once that many steps change none by more than this share.
STEPS = 6
CHANGE = 0.002


def timed_plays(plays: DataFrame) -> DataFrame:
    """user_id, track_id and time (``at``, in microseconds) of the plays that have all three."""
    known = plays.where("user_id IS NOT NULL AND track_id IS NOT NULL")
    return known.select("user_id", "track_id", play_micros("listen_time").alias("at")).where(F.col("at").isNotNull())


def with_play_before(timed: DataFrame) -> DataFrame:
    """Add ``before`` (track_id, at), the listener's play before each play, to those with one at most PAUSE earlier.

    Plays are in order of time, then of track_id. Each listener's hour is put
    in order by itself, with the plays of the PAUSE before it, so the history
    of a heavy listener is shared among tasks.
    """
    slot = 2 * PAUSE
    own = F.floor(F.col("at") / slot)
    late = F.pmod("at", F.lit(slot)) >= slot - PAUSE
    slots = F.when(late, F.array(own, own + 1)).otherwise(F.array(own))
    slotted = timed.withColumn("own", own).withColumn("slot", F.explode(slots))
    in_order = Window.partitionBy("user_id", "slot").orderBy("at", "track_id")
    before = F.lag(F.struct("track_id", "at")).over(in_order)
    moves = slotted.withColumn("before", before).where(F.col("slot") == F.col("own"))
    return moves.where(F.col("at") - F.col("before.at") <= PAUSE).drop("own", "slot")


def next_plays(plays: DataFrame) -> DataFrame:
    """Moves from one track to another that the same listener plays next, at
    most PAUSE later: source and target. A track that follows itself is no move."""
    moves = with_play_before(timed_plays(plays)).where(F.col("track_id") != F.col("before.track_id"))
    return moves.select(F.col("before.track_id").alias("source"), F.col("track_id").alias("target"))


def flow_scores(tracks: DataFrame, moves: DataFrame, damping: float = DAMPING, change: float = CHANGE) -> DataFrame:
    """Share a total score of 1 among ``tracks`` (track_id, each once) so that it flows along the moves.

    Every track passes ``damping`` of its score on, in proportion to its moves;
    the rest, and all that tracks without moves hold, is dealt out equally.
    That equal part is the same for every track. So scores are computed with
    an equal part of 1, which needs no sum over all tracks in each step, and
    are scaled at the end.
    """
    counts = moves.groupBy("source", "target").agg(F.count(F.lit(1)).alias("n"))
    counts = materialize(counts, "moves")
    totals = counts.groupBy("source").agg(F.sum("n").alias("all"))
    flows = counts.join(totals, "source").select("source", "target", (damping * F.col("n") / F.col("all")).alias("share"))
    flows = materialize(flows, "flows")
    equal = materialize(tracks.select("track_id", F.lit(1.0).alias("score")), "flow_scores")
    scores = equal
    while True:
        after = scores
        for _ in range(STEPS):
            passed = after.join(flows, F.col("track_id") == F.col("source"))
            passed = passed.select(F.col("target").alias("track_id"), (F.col("score") * F.col("share")).alias("score"))
            after = passed.union(equal).groupBy("track_id").agg(F.sum("score").alias("score"))
        after = materialize(after, "flow_scores")
        grown = after.join(scores.withColumnRenamed("score", "old"), "track_id")
        largest, total = grown.agg(F.max(1 - F.col("old") / F.col("score")), F.sum("score")).first()
        scores = after
        if largest is None or largest <= change:
            return scores.withColumn("score", F.col("score") / F.lit(total))


def track_influence(plays: DataFrame) -> DataFrame:
    """Rank every played track by how much listening flows to it: track_id and score; all scores add up to 1."""
    played = plays.where("user_id IS NOT NULL AND track_id IS NOT NULL").where(play_micros("listen_time").isNotNull())
    return flow_scores(played.select("track_id").distinct(), next_plays(plays))
