"""Approximate KPIs built on mergeable sketches, for inputs too large to count
exactly in one shuffle.

Sketches are built map-side and merged, so each group moves a fixed-size
buffer through the shuffle instead of its distinct values:

- distinct listeners: HLL sketches (``hll_sketch_agg``); lgConfigK 14 gives a
  relative standard error near 0.8%, and small sets stay exact because the
  sketch keeps exact coupons until it fills;
- heaviest artists: a frequent-items sketch (``approx_top_k``);
- duration quantiles: ``percentile_approx``, whose answers are input values
  with a rank error of at most 1/accuracy of the group size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.time import listen_hour, parse_listen_time
from encore.operators.kpis import drop_null_groups, keys_present, with_play_time
from encore.operators.weighted import weighted_rows

HLL_LG_CONFIG_K = 14
TOP_K_TRACKED = 10_000
QUANTILE_ACCURACY = 10_000


def _approx_distinct(col: str) -> F.Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, HLL_LG_CONFIG_K)).cast("bigint")


def approx_unique_listeners(enriched: DataFrame) -> DataFrame:
    """Per hour of day with parsed plays, an estimate of distinct listeners."""
    rows = with_play_time(enriched).where(F.col("hour").isNotNull())
    return rows.groupBy(F.col("hour").cast("int").alias("hour")).agg(
        _approx_distinct("user_id").alias("approx_listeners")
    )


def approx_unique_listeners_from_plays(plays: DataFrame, songs: DataFrame, users: DataFrame) -> DataFrame:
    """``approx_unique_listeners`` planned from plays with the dimensions as
    weights; the sketch sees each (hour, user, track) once."""
    timed = plays.withColumn("hour", listen_hour(parse_listen_time("listen_time")).cast("int"))
    rows = weighted_rows(timed, songs, users, ["hour"])
    grouped = rows.groupBy("hour").agg(
        _approx_distinct("user_id").alias("approx_listeners"), keys_present(["hour"])
    )
    return drop_null_groups(grouped, ["hour"])


def approx_genre_listeners_from_plays(plays: DataFrame, songs: DataFrame, users: DataFrame) -> DataFrame:
    """``approx_genre_listeners`` planned from plays with the dimensions as weights."""
    rows = weighted_rows(plays, songs.where(F.col("track_genre").isNotNull()), users, song_cols=("track_genre",))
    return rows.groupBy("track_genre").agg(_approx_distinct("user_id").alias("approx_listeners"))


def approx_genre_listeners(enriched: DataFrame) -> DataFrame:
    """Per genre, an estimate of distinct listeners."""
    return (
        enriched.where(F.col("track_genre").isNotNull())
        .groupBy("track_genre")
        .agg(_approx_distinct("user_id").alias("approx_listeners"))
    )


def approx_top_artists(enriched: DataFrame) -> DataFrame:
    """Per hour of day, the heaviest artists value and its estimated play count,
    from a frequent-items sketch rather than exact per-value counts."""
    rows = with_play_time(enriched).where(
        F.col("hour").isNotNull() & F.col("artists").isNotNull()
    )
    top = rows.groupBy(F.col("hour").cast("int").alias("hour")).agg(
        F.expr(f"approx_top_k(artists, 1, {TOP_K_TRACKED})").alias("top")
    )
    return top.select(
        "hour",
        F.col("top")[0]["item"].alias("top_artists"),
        F.col("top")[0]["count"].cast("bigint").alias("play_count"),
    )


def approx_duration_quantiles(enriched: DataFrame) -> DataFrame:
    """Per genre, approximate median and 95th percentile of played durations."""
    q = F.percentile_approx("duration_ms", [0.5, 0.95], QUANTILE_ACCURACY)
    return (
        enriched.where(F.col("track_genre").isNotNull())
        .groupBy("track_genre")
        .agg(q.alias("q"))
        .select(
            "track_genre",
            F.col("q")[0].cast("bigint").alias("median_ms"),
            F.col("q")[1].cast("bigint").alias("p95_ms"),
        )
    )
