"""KPIs planned from plays, with the dimensions as weights.

Enriched plays (a play times its matching catalogue rows times its matching
user rows) are never built. ``weighted_rows`` instead
sums plays per (play keys, user, track), so that a heavy user or a hot track
collapses in the map tasks, and joins those sums to the user and song columns
that a KPI needs. When no KPI needs the user, plays meet the users first and
are then summed per (play keys, track).

Each output row stands for ``n`` enriched rows with the same values, so sums,
counts and distinct counts over the output equal those over the enriched
plays, fan-out from repeated catalogue and user rows included.

The dimensions are joined as they are, not counted per key first: adaptive
execution splits the partition of a hot key only where both sides of a join
come straight from a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.time import listen_date, listen_hour, parse_listen_time
from encore.operators.kpis import (
    GENRE_KPI_COLUMNS,
    drop_null_groups,
    genre_rollup,
    hour_rollup,
    keys_present,
)
from encore.operators.ranking import top_k


def weighted_rows(
    plays: DataFrame,
    songs: DataFrame,
    users: DataFrame,
    play_keys: Sequence[str] = (),
    user_cols: Sequence[str] = (),
    song_cols: Sequence[str] = (),
    keep_user: bool = True,
) -> DataFrame:
    """Rows (play_keys, user_cols, [user_id], track_id, song_cols, n): ``n``
    enriched plays share these values; several rows may hold the same values.
    Plays with a NULL user id or track id are left out, as are plays matching
    no user or catalogue row. Play keys may be NULL (an unparsed time, say):
    callers drop those groups after aggregating, so an expensive key is
    computed once per play."""
    present = F.col("track_id").isNotNull() & F.col("user_id").isNotNull()
    plays = plays.where(present).select(*play_keys, "user_id", "track_id")
    users = users.where(F.col("user_id").isNotNull()).select("user_id", *user_cols)
    songs = songs.where(F.col("track_id").isNotNull()).select("track_id", *song_cols)
    n = F.count(F.lit(1)).alias("n")
    if keep_user:
        sums = plays.groupBy(*play_keys, "user_id", "track_id").agg(n).join(users, "user_id")
    else:
        sums = plays.join(users, "user_id").groupBy(*play_keys, *user_cols, "track_id").agg(n)
    kept = ["user_id"] if keep_user else []
    return sums.join(songs, "track_id").select(*play_keys, *user_cols, *kept, "track_id", *song_cols, "n")


def _timed(plays: DataFrame, *parts: str) -> DataFrame:
    """Plays with the parsed time parts named in ``parts`` (hour, listen_date).

    The time is parsed in its own projection; Catalyst keeps an expensive
    value that several columns use in place instead of repeating it.
    """
    timed = plays.withColumn("__ts", parse_listen_time("listen_time"))
    if "listen_date" in parts:
        timed = timed.withColumn("listen_date", listen_date("__ts"))
    if "hour" in parts:
        timed = timed.withColumn("hour", listen_hour("__ts").cast("int"))
    return timed.drop("__ts")


# ---------------------------------------------------------------- per genre


def genre_base(
    plays: DataFrame, songs: DataFrame, users: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Per (keys, genre, track): rows, rows with an id, duration sum and count,
    popularity sum; ``keys`` are columns of ``plays`` (a date, say)."""
    rows = weighted_rows(
        plays, songs.where(F.col("track_genre").isNotNull()), users, keys,
        song_cols=("track_genre", "id", "duration_ms", "popularity"), keep_user=False,
    )
    n = F.col("n")
    return rows.groupBy(*keys, "track_genre", "track_id").agg(
        F.sum(n).alias("n"),
        F.coalesce(F.sum(F.when(F.col("id").isNotNull(), n)), F.lit(0)).alias("n_id"),
        F.sum(n * F.col("duration_ms")).alias("dur_sum"),
        F.coalesce(F.sum(F.when(F.col("duration_ms").isNotNull(), n)), F.lit(0)).alias("dur_n"),
        F.sum(n * F.col("popularity")).alias("pop_sum"),
    )


def genre_kpis(plays: DataFrame, songs: DataFrame, users: DataFrame) -> DataFrame:
    """Per genre: plays with a catalogue id, mean duration in ms weighted by
    plays, summed popularity (0 when all NULL) and the most played track
    (ties to the smallest id). Ordered by genre."""
    base = genre_base(plays, songs, users)
    return genre_rollup(base, ["track_genre"]).select(*GENRE_KPI_COLUMNS).orderBy("track_genre")


def most_popular_track(plays: DataFrame, songs: DataFrame, users: DataFrame) -> DataFrame:
    """Per genre, the most played track and its play count."""
    base = genre_base(plays, songs, users)
    return genre_rollup(base, ["track_genre"]).select(
        "track_genre", "most_popular_track", F.col("most_popular_count").alias("play_count")
    )


def daily_genre_kpis(plays: DataFrame, songs: DataFrame, users: DataFrame) -> DataFrame:
    """Genre KPIs per calendar day of play; unparsed times are left out."""
    base = genre_base(_timed(plays, "listen_date"), songs, users, ["listen_date"])
    return genre_rollup(base, ["listen_date", "track_genre"]).select("listen_date", *GENRE_KPI_COLUMNS)


def genre_kpis_by(plays: DataFrame, songs: DataFrame, users: DataFrame, key: str) -> DataFrame:
    """Genre KPIs per value of ``key``, a column of ``plays`` (a run date, say)."""
    base = genre_base(plays, songs, users, [key])
    return genre_rollup(base, [key, "track_genre"]).select(key, *GENRE_KPI_COLUMNS)


def top_tracks_per_genre(plays: DataFrame, songs: DataFrame, users: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most played tracks of each genre, ranked (ties to the smaller id)."""
    counts = genre_base(plays, songs, users).select(
        "track_genre", "track_id", F.col("n").alias("play_count")
    )
    return top_k(counts, ["track_genre"], "track_id", k, n="play_count").select(
        "track_genre", "rank", "track_id", "play_count"
    )


# ---------------------------------------------------------------- per hour


def hour_base(plays: DataFrame, songs: DataFrame, users: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows per (keys, user, track, artists) for ``hour_rollup``."""
    return weighted_rows(plays, songs, users, keys, song_cols=("artists",))


def hourly_kpis(plays: DataFrame, songs: DataFrame, users: DataFrame) -> DataFrame:
    """Per hour of day: distinct listeners, the most played whole artists
    value and distinct tracks over plays. Ordered by hour."""
    base = hour_base(_timed(plays, "hour"), songs, users, ["hour"])
    return hour_rollup(base, ["hour"]).select(
        "hour", "unique_listeners", "top_artists", "track_diversity_index"
    ).orderBy("hour")


def hourly_kpis_by(plays: DataFrame, songs: DataFrame, users: DataFrame, key: str) -> DataFrame:
    """Hourly KPIs per value of ``key``, a column of ``plays``, and hour of day."""
    keys = [key, "hour"]
    base = hour_base(_timed(plays, "hour"), songs, users, keys)
    return hour_rollup(base, keys).select(*keys, "unique_listeners", "top_artists", "track_diversity_index")


def unique_listeners(plays: DataFrame, songs: DataFrame, users: DataFrame) -> DataFrame:
    """Per hour of day, the number of distinct listeners. Ordered by hour."""
    listeners = weighted_rows(_timed(plays, "hour"), songs, users, ["hour"]).select("hour", "user_id").distinct()
    counts = listeners.groupBy("hour").agg(F.count(F.lit(1)).alias("unique_listeners"), keys_present(["hour"]))
    return drop_null_groups(counts, ["hour"]).orderBy("hour")


def track_diversity_index(plays: DataFrame, songs: DataFrame, users: DataFrame) -> DataFrame:
    """Per hour of day, distinct tracks over plays. Ordered by hour."""
    rows = weighted_rows(_timed(plays, "hour"), songs, users, ["hour"], keep_user=False)
    tracks = rows.groupBy("hour", "track_id").agg(F.sum("n").alias("n"))
    share = (F.count(F.lit(1)) / F.sum("n")).alias("track_diversity_index")
    return drop_null_groups(tracks.groupBy("hour").agg(share, keys_present(["hour"])), ["hour"]).orderBy("hour")


def top_artists(plays: DataFrame, songs: DataFrame, users: DataFrame) -> DataFrame:
    """Per hour of day, the most played artists value and its play count."""
    base = hour_base(_timed(plays, "hour"), songs, users, ["hour"])
    return hour_rollup(base, ["hour"]).select(
        "hour", "top_artists", F.col("top_artists_count").alias("play_count")
    )


def daily_hourly_kpis(plays: DataFrame, songs: DataFrame, users: DataFrame) -> DataFrame:
    """Hourly KPIs per (calendar day, hour)."""
    keys = ["listen_date", "hour"]
    base = hour_base(_timed(plays, "listen_date", "hour"), songs, users, keys)
    return hour_rollup(base, keys).select(
        "listen_date", "hour", "unique_listeners", "top_artists", "track_diversity_index"
    )


def top_artists_per_hour(plays: DataFrame, songs: DataFrame, users: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most played whole artists values of each hour, ranked."""
    base = hour_base(_timed(plays, "hour"), songs, users, ["hour"])
    counts = drop_null_groups(
        base.where(F.col("artists").isNotNull())
        .groupBy("hour", "artists")
        .agg(F.sum("n").alias("play_count"), keys_present(["hour"])),
        ["hour"],
    )
    return top_k(counts, ["hour"], "artists", k, n="play_count").select(
        "hour", "rank", "artists", "play_count"
    )


# ---------------------------------------------------------------- other cuts


def genre_hour_kpis(plays: DataFrame, songs: DataFrame, users: DataFrame) -> DataFrame:
    """Per (genre, hour of day): plays with an id, distinct listeners, mean
    duration and the most played track, in one pipeline with grouping sets."""
    keys = ["track_genre", "hour"]
    rows = weighted_rows(
        _timed(plays, "hour"), songs.where(F.col("track_genre").isNotNull()), users, ["hour"],
        song_cols=("track_genre", "id", "duration_ms"),
    )
    n = F.col("n")
    sets = rows.groupingSets(
        [[*keys, "track_id"], [*keys, "user_id"]], *keys, "track_id", "user_id"
    ).agg(
        F.sum(n).alias("n"),
        F.coalesce(F.sum(F.when(F.col("id").isNotNull(), n)), F.lit(0)).alias("n_id"),
        F.sum(n * F.col("duration_ms")).alias("dur_sum"),
        F.coalesce(F.sum(F.when(F.col("duration_ms").isNotNull(), n)), F.lit(0)).alias("dur_n"),
        F.grouping("track_id").alias("g_track"),
    )
    by_track = F.col("g_track") == 0
    best = F.min(F.when(by_track, F.struct((-F.col("n")).alias("neg"), F.col("track_id").alias("v"))))
    grouped = sets.groupBy(*keys).agg(
        keys_present(keys),
        F.coalesce(F.sum(F.when(by_track, F.col("n_id"))), F.lit(0)).alias("listen_count"),
        F.count(F.when(~by_track, F.lit(1))).alias("unique_listeners"),
        F.try_divide(
            F.sum(F.when(by_track, F.col("dur_sum"))), F.sum(F.when(by_track, F.col("dur_n")))
        )
        .cast("double")
        .alias("average_track_duration"),
        best.v.alias("most_popular_track"),
    )
    return drop_null_groups(grouped, keys).select(
        "track_genre", "hour", "listen_count", "unique_listeners", "average_track_duration",
        "most_popular_track",
    )


def country_genre_kpis(plays: DataFrame, songs: DataFrame, users: DataFrame) -> DataFrame:
    """Plays and distinct listeners per (user country, genre), exact text."""
    rows = weighted_rows(
        plays,
        songs.where(F.col("track_genre").isNotNull()),
        users.where(F.col("user_country").isNotNull()),
        user_cols=("user_country",),
        song_cols=("track_genre",),
    )
    per_user = rows.groupBy("user_country", "track_genre", "user_id").agg(F.sum("n").alias("n"))
    return per_user.groupBy("user_country", "track_genre").agg(
        F.sum("n").alias("plays"), F.count(F.lit(1)).alias("unique_listeners")
    )


def artist_play_counts(plays: DataFrame, songs: DataFrame, users: DataFrame) -> DataFrame:
    """Per whole artists value: plays, distinct listeners and distinct tracks."""
    rows = weighted_rows(plays, songs.where(F.col("artists").isNotNull()), users, song_cols=("artists",))
    sets = rows.groupingSets(
        [["artists", "user_id"], ["artists", "track_id"]], "artists", "user_id", "track_id"
    ).agg(F.sum("n").alias("n"), F.grouping("user_id").alias("g_user"))
    by_user = F.col("g_user") == 0
    return sets.groupBy("artists").agg(
        F.coalesce(F.sum(F.when(by_user, F.col("n"))), F.lit(0)).alias("plays"),
        F.count(F.when(by_user, F.lit(1))).alias("unique_listeners"),
        F.count(F.when(~by_user, F.lit(1))).alias("distinct_tracks"),
    )


def user_listening_summary(plays: DataFrame, songs: DataFrame, users: DataFrame) -> DataFrame:
    """Per user with enriched plays: plays, distinct tracks, summed duration
    (0 if none) and the first and last parsed play time.

    Plays are first reduced per (user, track) to a count and their earliest
    and latest parsed times, so the dimensions only meet those pairs.
    """
    ts = parse_listen_time("listen_time")
    pairs = (
        plays.where(F.col("track_id").isNotNull() & F.col("user_id").isNotNull())
        .groupBy("user_id", "track_id")
        .agg(F.count(F.lit(1)).alias("c"), F.min(ts).alias("first_ts"), F.max(ts).alias("last_ts"))
    )
    user_counts = (
        users.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.count(F.lit(1)).alias("m"))
    )
    song_sums = (
        songs.where(F.col("track_id").isNotNull())
        .groupBy("track_id")
        .agg(
            F.count(F.lit(1)).alias("k"),
            F.sum("duration_ms").alias("dur_sum"),
        )
    )
    rows = pairs.join(user_counts, "user_id", "inner").join(song_sums, "track_id", "inner")
    weight = F.col("c") * F.col("m")
    return rows.groupBy("user_id").agg(
        F.sum(weight * F.col("k")).alias("plays"),
        F.count(F.lit(1)).alias("distinct_tracks"),
        F.coalesce(F.sum(weight * F.col("dur_sum")), F.lit(0)).cast("bigint").alias("listened_ms"),
        F.min("first_ts").alias("first_listen"),
        F.max("last_ts").alias("last_listen"),
    )
