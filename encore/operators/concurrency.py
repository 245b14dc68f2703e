"""How many people listen at the same moment, to plan streaming capacity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.time import play_micros, wall_clock

HOUR = 3_600_000_000  # microseconds
LONGEST_MS = 86_400_000  # a track that claims to be longer than a day has no usable length


def _hour_of(micros: Column) -> Column:
    return micros - F.pmod(micros, F.lit(HOUR))


def listening_spans(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """When each listener listens, cut at full hours: user_id, hour, start and end in microseconds.

    A play lasts as long as its track, and as the longest usable length if
    catalogue rows differ. Plays of one listener that touch or overlap are one
    span. Since spans are cut, a listener's hour is all that is ever put in
    order, and repeated plays are merged before it.
    """
    lengths = (
        songs.where(F.col("duration_ms").between(1, LONGEST_MS))
        .groupBy("track_id")
        .agg((F.max("duration_ms") * 1000).alias("length"))
    )
    timed = plays.where(F.col("user_id").isNotNull()).select("user_id", "track_id", play_micros("listen_time").alias("start"))
    played = timed.join(lengths, "track_id").where(F.col("start").isNotNull())
    played = played.withColumn("end", F.col("start") + F.col("length"))
    hours = F.sequence(_hour_of(F.col("start")), _hour_of(F.col("end") - 1), F.lit(HOUR))
    cut = played.select("user_id", "start", "end", F.explode(hours).alias("hour")).select(
        "user_id",
        "hour",
        F.greatest("start", "hour").alias("start"),
        F.least("end", F.col("hour") + HOUR).alias("end"),
    )
    cut = cut.groupBy("user_id", "hour", "start").agg(F.max("end").alias("end"))
    in_order = Window.partitionBy("user_id", "hour").orderBy("start")
    reach = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.when(F.col("start") <= reach, 0).otherwise(1)
    return (
        cut.withColumn("apart", apart)
        .withColumn("span", F.sum("apart").over(in_order))
        .groupBy("user_id", "hour", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("span")
    )


def peak_concurrent_listeners(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Per hour in which someone listens: the most people listening at one moment, and the first such moment.

    Listeners come and go at moments that are summed up before they are put in
    order, so an hour has one row per distinct moment however many listen.
    Those who started in an earlier hour come at its full hour.
    """
    spans = listening_spans(plays, songs)
    come = spans.select("hour", F.col("start").alias("at"), F.lit(1).alias("change"))
    go = spans.where(F.col("end") < F.col("hour") + HOUR).select("hour", F.col("end").alias("at"), F.lit(-1))
    moments = come.union(go).groupBy("hour", "at").agg(F.sum("change").alias("change"))
    listening = F.sum("change").over(Window.partitionBy("hour").orderBy("at"))
    peaks = (
        moments.withColumn("listening", listening)
        .groupBy("hour")
        .agg(F.max(F.struct("listening", (-F.col("at")).alias("before"))).alias("peak"))
    )
    return peaks.select(
        wall_clock(F.col("hour")).alias("hour_start"),
        F.col("peak.listening").alias("peak_listeners"),
        wall_clock(-F.col("peak.before")).alias("peak_at"),
    )
