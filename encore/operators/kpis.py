"""KPIs over enriched plays: per genre, per hour of day, and their finer cuts.

These functions take enriched plays as built by ``enrich.enriched_plays``,
for instance a stream joined to static tables. Batch reports over raw plays
use ``weighted`` instead, which computes the same values without building
enriched rows; both share the roll-ups defined here.

Each KPI table is built in two aggregation levels. The first groups by the
output key plus the value a KPI needs (track, user or artist), with map-side
partial aggregation, so hot tracks and heavy users collapse to one row per
partition before any shuffle. The second level rolls those rows up to the
output key. Distinct counts, sums, means and the most frequent value are all
exact, and no group is ever gathered into one task as raw rows.

Genres, artists and track ids are compared as exact text. Rows whose group key
is NULL are left out of that KPI only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.time import listen_date, listen_hour, parse_listen_time
from encore.operators.ranking import top_k, value_counts


def with_play_time(df: DataFrame) -> DataFrame:
    """Add listen_ts (parsed play time), hour of day and listen_date."""
    return (
        df.withColumn("listen_ts", parse_listen_time("listen_time"))
        .withColumn("hour", listen_hour("listen_ts"))
        .withColumn("listen_date", listen_date("listen_ts"))
    )


def drop_null_groups(grouped: DataFrame, keys: Sequence[str], flag: str = "__keys_present") -> DataFrame:
    """Drop the groups of a result whose key holds a NULL, given a column
    ``flag`` computed as ``keys_present(keys)`` inside the aggregation.

    Testing the keys after aggregating, through an aggregate value, keeps
    Catalyst from pushing the test back down to the input rows, where it
    would evaluate an expensive key (a parsed play time) a second time.
    """
    return grouped.where(F.col(flag) == 1).drop(flag)


def keys_present(keys: Sequence[str], flag: str = "__keys_present") -> F.Column:
    """Aggregate that is 1 for a group whose key holds no NULL, else 0."""
    present = F.lit(True)
    for key in keys:
        present = present & F.col(key).isNotNull()
    return F.max(present.cast("int")).alias(flag)


# ---------------------------------------------------------------- per genre


def genre_track_base(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """First level: one row per (keys, track_id) with the sums the genre KPIs need."""
    return (
        rows.where(F.col("track_genre").isNotNull())
        .groupBy(*keys, "track_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count("id").alias("n_id"),
            F.sum("duration_ms").alias("dur_sum"),
            F.count("duration_ms").alias("dur_n"),
            F.sum("popularity").alias("pop_sum"),
        )
    )


def genre_rollup(base: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Second level: genre KPIs per ``keys`` from the per-track rows; groups
    with a NULL key are left out."""
    best = F.min(F.struct((-F.col("n")).alias("neg"), F.col("track_id").alias("v")))
    grouped = base.groupBy(*keys).agg(
        F.sum("n_id").alias("listen_count"),
        F.try_divide(F.sum("dur_sum"), F.sum("dur_n")).cast("double").alias("average_track_duration"),
        F.coalesce(F.sum("pop_sum"), F.lit(0)).cast("bigint").alias("popularity_index"),
        best.v.alias("most_popular_track"),
        (-best.neg).alias("most_popular_count"),
        keys_present(keys),
    )
    return drop_null_groups(grouped, keys)


GENRE_KPI_COLUMNS = (
    "track_genre",
    "listen_count",
    "average_track_duration",
    "popularity_index",
    "most_popular_track",
)


def genre_kpis(enriched: DataFrame) -> DataFrame:
    """Per genre: plays with a catalogue id, mean duration (ms, weighted by
    plays), summed popularity (0 when all NULL) and the most played track
    (ties to the smallest id). Ordered by genre."""
    base = genre_track_base(enriched, ["track_genre"])
    return (
        genre_rollup(base, ["track_genre"])
        .select(
            "track_genre",
            "listen_count",
            "average_track_duration",
            "popularity_index",
            "most_popular_track",
        )
        .orderBy("track_genre")
    )


def listen_count(enriched: DataFrame) -> DataFrame:
    """Per genre, the number of enriched plays with a non-NULL catalogue id."""
    return (
        enriched.where(F.col("track_genre").isNotNull())
        .groupBy("track_genre")
        .agg(F.count("id").alias("listen_count"))
    )


def average_track_duration(enriched: DataFrame) -> DataFrame:
    """Per genre, the mean duration in milliseconds over plays (NULL if none)."""
    return (
        enriched.where(F.col("track_genre").isNotNull())
        .groupBy("track_genre")
        .agg(
            F.try_divide(F.sum("duration_ms"), F.count("duration_ms"))
            .cast("double")
            .alias("average_track_duration")
        )
    )


def popularity_index(enriched: DataFrame) -> DataFrame:
    """Per genre, the sum of catalogue popularity over plays, 0 when all NULL."""
    return (
        enriched.where(F.col("track_genre").isNotNull())
        .groupBy("track_genre")
        .agg(F.coalesce(F.sum("popularity"), F.lit(0)).cast("bigint").alias("popularity_index"))
    )


def most_popular_track(enriched: DataFrame) -> DataFrame:
    """Per genre, the most played track id and its play count."""
    base = genre_track_base(enriched, ["track_genre"])
    return genre_rollup(base, ["track_genre"]).select(
        "track_genre",
        "most_popular_track",
        F.col("most_popular_count").alias("play_count"),
    )


def daily_genre_kpis(enriched: DataFrame) -> DataFrame:
    """Genre KPIs per calendar day of play; unparsed times are left out."""
    rows = with_play_time(enriched).where(F.col("listen_date").isNotNull())
    base = genre_track_base(rows, ["listen_date", "track_genre"])
    return genre_rollup(base, ["listen_date", "track_genre"]).select(
        "listen_date",
        "track_genre",
        "listen_count",
        "average_track_duration",
        "popularity_index",
        "most_popular_track",
    )


# ---------------------------------------------------------------- per hour


def hour_base(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Level 1 of the hourly KPIs: rows per (keys, user, track, artists)."""
    return rows.groupBy(*keys, "user_id", "track_id", "artists").agg(
        F.count(F.lit(1)).alias("n")
    )


def hour_rollup(base: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hourly KPIs per ``keys`` from ``hour_base`` rows, in one pipeline.

    Level 2 re-groups the base by three grouping sets at once, (keys, user),
    (keys, track) and (keys, artists). Level 3 folds each key's rows of the
    three sets into distinct listeners, distinct tracks over plays and the
    most played artists value. No branch re-reads the plays.
    """
    sets = (
        base.groupingSets(
            [[*keys, "user_id"], [*keys, "track_id"], [*keys, "artists"]],
            *keys,
            "user_id",
            "track_id",
            "artists",
        )
        .agg(
            F.sum("n").alias("n"),
            F.grouping("user_id").alias("g_user"),
            F.grouping("track_id").alias("g_track"),
            F.grouping("artists").alias("g_artist"),
        )
    )
    by_user = F.col("g_user") == 0
    by_track = F.col("g_track") == 0
    by_artist = F.col("g_artist") == 0
    # NULL artists sort after every value, so they win only when nothing else exists.
    best = F.min(
        F.when(
            by_artist,
            F.struct(
                F.col("artists").isNull().alias("missing"),
                (-F.col("n")).alias("neg"),
                F.col("artists").alias("v"),
            ),
        )
    )
    grouped = sets.groupBy(*keys).agg(
        F.count(F.when(by_user & F.col("user_id").isNotNull(), F.lit(1))).alias("unique_listeners"),
        best.v.alias("top_artists"),
        F.when(best.v.isNotNull(), -best.neg).otherwise(F.lit(0)).cast("bigint").alias("top_artists_count"),
        F.try_divide(
            F.count(F.when(by_track & F.col("track_id").isNotNull(), F.lit(1))),
            F.sum(F.when(by_track & F.col("track_id").isNotNull(), F.col("n"))),
        )
        .cast("double")
        .alias("track_diversity_index"),
        keys_present(keys),
    )
    return drop_null_groups(grouped, keys)


def _hourly(enriched: DataFrame, keys: Sequence[str]) -> DataFrame:
    rows = with_play_time(enriched).where(F.col("hour").isNotNull())
    return hour_rollup(hour_base(rows, keys), keys)


def hourly_kpis(enriched: DataFrame) -> DataFrame:
    """Per hour of day (all days together): distinct listeners, the most played
    whole artists value (NULLs ignored, ties to the smallest) and distinct
    tracks over plays. At most 24 rows, ordered by hour."""
    return (
        _hourly(enriched, ["hour"])
        .select(
            F.col("hour").cast("int").alias("hour"),
            "unique_listeners",
            "top_artists",
            "track_diversity_index",
        )
        .orderBy("hour")
    )


def unique_listeners(enriched: DataFrame) -> DataFrame:
    """Per hour of day, the exact number of distinct users who played."""
    rows = with_play_time(enriched).where(F.col("hour").isNotNull())
    return rows.groupBy(F.col("hour").cast("int").alias("hour")).agg(
        F.count_distinct("user_id").alias("unique_listeners")
    )


def top_artists(enriched: DataFrame) -> DataFrame:
    """Per hour of day, the most played artists value and its play count
    (NULL and 0 when every artists value of the hour is NULL)."""
    return _hourly(enriched, ["hour"]).select(
        F.col("hour").cast("int").alias("hour"),
        "top_artists",
        F.col("top_artists_count").alias("play_count"),
    )


def track_diversity_index(enriched: DataFrame) -> DataFrame:
    """Per hour of day, distinct track ids divided by plays with a track id."""
    rows = with_play_time(enriched).where(F.col("hour").isNotNull())
    return rows.groupBy(F.col("hour").cast("int").alias("hour")).agg(
        F.try_divide(F.count_distinct("track_id"), F.count("track_id"))
        .cast("double")
        .alias("track_diversity_index")
    )


def daily_hourly_kpis(enriched: DataFrame) -> DataFrame:
    """Hourly KPIs per (calendar day, hour) instead of per hour of day."""
    return _hourly(enriched, ["listen_date", "hour"]).select(
        "listen_date",
        F.col("hour").cast("int").alias("hour"),
        "unique_listeners",
        "top_artists",
        "track_diversity_index",
    )


# ---------------------------------------------------------------- other cuts


def genre_hour_kpis(enriched: DataFrame) -> DataFrame:
    """Per (genre, hour of day): plays with an id, distinct listeners, mean
    duration and the most played track.

    One pipeline: rows per (genre, hour, track, user), then the grouping sets
    (genre, hour, track) and (genre, hour, user), folded per (genre, hour).
    """
    rows = with_play_time(enriched).where(
        F.col("hour").isNotNull() & F.col("track_genre").isNotNull()
    )
    keys = ["track_genre", "hour"]
    base = rows.groupBy(*keys, "track_id", "user_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count("id").alias("n_id"),
        F.sum("duration_ms").alias("dur_sum"),
        F.count("duration_ms").alias("dur_n"),
    )
    sets = base.groupingSets(
        [[*keys, "track_id"], [*keys, "user_id"]], *keys, "track_id", "user_id"
    ).agg(
        *[F.sum(c).alias(c) for c in ("n", "n_id", "dur_sum", "dur_n")],
        F.grouping("track_id").alias("g_track"),
    )
    by_track = F.col("g_track") == 0
    best = F.min(
        F.when(by_track, F.struct((-F.col("n")).alias("neg"), F.col("track_id").alias("v")))
    )
    return sets.groupBy(*keys).agg(
        F.coalesce(F.sum(F.when(by_track, F.col("n_id"))), F.lit(0)).alias("listen_count"),
        F.count(F.when(~by_track & F.col("user_id").isNotNull(), F.lit(1))).alias("unique_listeners"),
        F.try_divide(
            F.sum(F.when(by_track, F.col("dur_sum"))), F.sum(F.when(by_track, F.col("dur_n")))
        )
        .cast("double")
        .alias("average_track_duration"),
        best.v.alias("most_popular_track"),
    ).select(
        "track_genre",
        F.col("hour").cast("int").alias("hour"),
        "listen_count",
        "unique_listeners",
        "average_track_duration",
        "most_popular_track",
    )


def country_genre_kpis(enriched: DataFrame) -> DataFrame:
    """Plays and distinct listeners per (user country, genre), exact text."""
    return (
        enriched.where(F.col("user_country").isNotNull() & F.col("track_genre").isNotNull())
        .groupBy("user_country", "track_genre")
        .agg(
            F.count(F.lit(1)).alias("plays"),
            F.count_distinct("user_id").alias("unique_listeners"),
        )
    )


def artist_play_counts(enriched: DataFrame) -> DataFrame:
    """Per whole artists value: plays, distinct listeners and distinct tracks.

    Rows per (artists, user, track) first, then the grouping sets
    (artists, user) and (artists, track), folded per artists value.
    """
    base = (
        enriched.where(F.col("artists").isNotNull())
        .groupBy("artists", "user_id", "track_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    sets = base.groupingSets(
        [["artists", "user_id"], ["artists", "track_id"]], "artists", "user_id", "track_id"
    ).agg(F.sum("n").alias("n"), F.grouping("user_id").alias("g_user"))
    by_user = F.col("g_user") == 0
    return sets.groupBy("artists").agg(
        F.coalesce(F.sum(F.when(by_user, F.col("n"))), F.lit(0)).alias("plays"),
        F.count(F.when(by_user & F.col("user_id").isNotNull(), F.lit(1))).alias("unique_listeners"),
        F.count(F.when(~by_user & F.col("track_id").isNotNull(), F.lit(1))).alias("distinct_tracks"),
    )


def user_listening_summary(enriched: DataFrame) -> DataFrame:
    """Per user: plays, distinct tracks, summed duration (0 if none) and the
    first and last parsed play time."""
    rows = with_play_time(enriched)
    return rows.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct("track_id").alias("distinct_tracks"),
        F.coalesce(F.sum("duration_ms"), F.lit(0)).cast("bigint").alias("listened_ms"),
        F.min("listen_ts").alias("first_listen"),
        F.max("listen_ts").alias("last_listen"),
    )


def track_play_counts(plays: DataFrame) -> DataFrame:
    """Per track id of the raw plays (no join): plays, distinct listeners and
    the first and last parsed play time."""
    rows = plays.where(F.col("track_id").isNotNull()).withColumn(
        "listen_ts", parse_listen_time("listen_time")
    )
    return rows.groupBy("track_id").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct("user_id").alias("unique_listeners"),
        F.min("listen_ts").alias("first_play"),
        F.max("listen_ts").alias("last_play"),
    )


# ---------------------------------------------------------------- rankings


def top_tracks_per_genre(enriched: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most played tracks of each genre, ranked 1..k (ties to the
    smaller track id)."""
    counts = value_counts(
        enriched.where(F.col("track_genre").isNotNull()), ["track_genre"], "track_id", name="play_count"
    )
    return top_k(counts, ["track_genre"], "track_id", k, n="play_count").select(
        "track_genre", "rank", "track_id", "play_count"
    )


def top_artists_per_hour(enriched: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most played whole artists values of each hour of day, ranked."""
    rows = with_play_time(enriched).where(F.col("hour").isNotNull())
    rows = rows.withColumn("hour", F.col("hour").cast("int"))
    counts = value_counts(rows, ["hour"], "artists", name="play_count")
    return top_k(counts, ["hour"], "artists", k, n="play_count").select(
        "hour", "rank", "artists", "play_count"
    )
