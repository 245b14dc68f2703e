"""Report jobs over a folder of the service's tables.

Each function takes a SparkSession and the folder holding ``songs``,
``users``, ``streams``, ``landing_files`` and ``payloads`` as Parquet, and
returns a lazy DataFrame: nothing runs until the caller acts on it. Jobs that
also write tables put them in a fresh folder under the session's shared
checkpoint folder.
"""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from encore.functions.paths import is_play_file
from encore.operators import (
    approx,
    audience,
    cleaning,
    concurrency,
    cube,
    enrich,
    files,
    influence,
    kpis,
    listening,
    paging,
    profile,
    quality,
    recommend,
    recordings,
    records,
    sequences,
    warehouse,
    weighted,
)
from encore.functions.time import listen_hour, parse_listen_time, strip_space
from encore.session import materialize, run_folder
from encore.sources import landing
from encore.sources import tables as t

log = logging.getLogger(__name__)


def _inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Plays, songs and users of a table folder."""
    return t.read_streams(spark, folder), t.read_songs(spark, folder), t.read_users(spark, folder)


def _enriched(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.enriched_plays(
        t.read_streams(spark, folder), t.read_songs(spark, folder), t.read_users(spark, folder)
    )


# ------------------------------------------------------------------ KPIs


def _genre_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return weighted.genre_kpis(*_inputs(spark, folder))


def genre_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Per genre: plays, mean duration, summed popularity, most played track."""
    return _genre_kpis(spark, folder)


def listen_count(spark: SparkSession, folder: str) -> DataFrame:
    """Per genre, enriched plays with a catalogue id."""
    return _genre_kpis(spark, folder).select("track_genre", "listen_count")


def average_track_duration(spark: SparkSession, folder: str) -> DataFrame:
    """Per genre, mean duration in milliseconds, weighted by plays."""
    return _genre_kpis(spark, folder).select("track_genre", "average_track_duration")


def popularity_index(spark: SparkSession, folder: str) -> DataFrame:
    """Per genre, summed catalogue popularity over plays."""
    return _genre_kpis(spark, folder).select("track_genre", "popularity_index")


def most_popular_track(spark: SparkSession, folder: str) -> DataFrame:
    """Per genre, the most played track and its play count."""
    return weighted.most_popular_track(*_inputs(spark, folder))


def _hourly_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return weighted.hourly_kpis(*_inputs(spark, folder))


def hourly_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Per hour of day: distinct listeners, top artists value, track diversity."""
    return _hourly_kpis(spark, folder)


def unique_listeners(spark: SparkSession, folder: str) -> DataFrame:
    """Per hour of day, the exact number of distinct listeners."""
    return weighted.unique_listeners(*_inputs(spark, folder))


def top_artists(spark: SparkSession, folder: str) -> DataFrame:
    """Per hour of day, the most played artists value and its play count."""
    return weighted.top_artists(*_inputs(spark, folder))


def track_diversity_index(spark: SparkSession, folder: str) -> DataFrame:
    """Per hour of day, distinct tracks over plays."""
    return weighted.track_diversity_index(*_inputs(spark, folder))


def genre_hour_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Per (genre, hour of day): plays with an id, distinct listeners, mean duration, most played track."""
    return weighted.genre_hour_kpis(*_inputs(spark, folder))


def daily_genre_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Genre KPIs per calendar day of play, so that days are not merged."""
    return weighted.daily_genre_kpis(*_inputs(spark, folder))


def daily_hourly_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly KPIs per (calendar day, hour) instead of per hour of day."""
    return weighted.daily_hourly_kpis(*_inputs(spark, folder))


def country_genre_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Plays and distinct listeners per (user country, genre)."""
    return weighted.country_genre_kpis(*_inputs(spark, folder))


def artist_play_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per whole artists value: plays, distinct listeners, distinct tracks."""
    return weighted.artist_play_counts(*_inputs(spark, folder))


def track_play_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per track id of the raw plays: plays, distinct listeners, first and last play."""
    return kpis.track_play_counts(t.read_streams(spark, folder))


def top_tracks_per_genre(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most played tracks of each genre, ranked."""
    return weighted.top_tracks_per_genre(*_inputs(spark, folder), 10)


def top_artists_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    """The three most played artists values of each hour of day, ranked."""
    return weighted.top_artists_per_hour(*_inputs(spark, folder), 3)


def user_listening_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per user: plays, distinct tracks, time listened, first and last play."""
    return weighted.user_listening_summary(*_inputs(spark, folder))


def approx_unique_listeners(spark: SparkSession, folder: str) -> DataFrame:
    """Per hour of day, an HLL estimate of distinct listeners."""
    return approx.approx_unique_listeners_from_plays(*_inputs(spark, folder))


def approx_genre_listeners(spark: SparkSession, folder: str) -> DataFrame:
    """Per genre, an HLL estimate of distinct listeners."""
    return approx.approx_genre_listeners_from_plays(*_inputs(spark, folder))


def approx_top_artists(spark: SparkSession, folder: str) -> DataFrame:
    """Per hour of day, a frequent-items estimate of the most played artists value."""
    return approx.approx_top_artists(_enriched(spark, folder))


def approx_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per genre, approximate median and 95th percentile of played durations."""
    return approx.approx_duration_quantiles(_enriched(spark, folder))


# ------------------------------------------------------------------ joins and cleaning


def plays_with_songs(spark: SparkSession, folder: str) -> DataFrame:
    """Plays with catalogue attributes, joined on track id."""
    return enrich.plays_with_songs(t.read_streams(spark, folder), t.read_songs(spark, folder))


def enriched_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Plays with catalogue and user attributes: the wide table of the KPIs."""
    return _enriched(spark, folder)


def fill_missing(spark: SparkSession, folder: str) -> DataFrame:
    """The catalogue with missing names replaced by placeholders."""
    return cleaning.fill_missing(t.read_songs(spark, folder))


def drop_null_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The catalogue rows that have a genre."""
    return cleaning.drop_null_keys(t.read_songs(spark, folder), "track_genre")


def parse_listen_time_report(spark: SparkSession, folder: str) -> DataFrame:
    """Plays with their parsed time, written to a table; logs how many
    non-empty times fail to parse, counted while the table is written."""
    plays = t.read_streams(spark, folder).select("user_id", "track_id", "listen_time")
    parsed = plays.withColumn("listen_ts", parse_listen_time("listen_time"))
    failed = Observation()
    given = strip_space(F.col("listen_time")) != ""
    parsed = parsed.observe(failed, F.count_if(given & F.col("listen_ts").isNull()).alias("times"))
    parsed = materialize(parsed, "parsed_plays")
    log.info("play times that fail to parse: %d", failed.get["times"])
    return parsed


def unparsed_times(spark: SparkSession, folder: str) -> DataFrame:
    """The number of non-empty play times that fail to parse."""
    return quality.unparsed_time_count(t.read_streams(spark, folder))


def listen_hour_report(spark: SparkSession, folder: str) -> DataFrame:
    """Plays with the hour of day of their parsed time."""
    plays = t.read_streams(spark, folder)
    return plays.select(
        "user_id",
        "track_id",
        "listen_time",
        listen_hour(parse_listen_time("listen_time")).cast("int").alias("hour"),
    )


def union_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """Plays from the streams table stacked with plays parsed from the landing
    objects (every ``.csv`` outside ``archive/``), matched by column name."""
    objects = t.read_landing_files(spark, folder).where(
        F.col("path").endswith(".csv") & ~F.col("path").startswith("archive/")
    )
    _, lines = landing.object_lines(objects)
    scanned = landing.bind_by_header(lines)
    return warehouse.union_by_name(t.read_streams(spark, folder), scanned).select(
        "user_id", "track_id", "listen_time", "source_file", "device"
    )


# ------------------------------------------------------------------ warehouse rows


def genre_kpi_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Genre KPIs shaped as KPI warehouse rows."""
    return warehouse.genre_kpi_rows(_genre_kpis(spark, folder))


def hourly_kpi_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly KPIs shaped as KPI warehouse rows."""
    return warehouse.hourly_kpi_rows(_hourly_kpis(spark, folder))


def kpi_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """One run's KPI warehouse content: genre rows, then hourly rows."""
    return warehouse.kpi_metrics(_genre_kpis(spark, folder), _hourly_kpis(spark, folder))


# ------------------------------------------------------------------ profiling


def _core_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {
        "songs": t.read_songs(spark, folder),
        "users": t.read_users(spark, folder),
        "streams": t.read_streams(spark, folder),
    }


def row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of every input table."""
    names = ["songs", "users", "streams", "landing_files", "payloads"]
    return profile.row_counts({n: t.read_table(spark, folder, n) for n in names})


def null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values per column of the catalogue, user and play tables."""
    return profile.null_counts(_core_tables(spark, folder))


def distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct artist, album and track names of the catalogue."""
    return profile.distinct_counts(
        t.read_songs(spark, folder), ["artists", "album_name", "track_name"]
    )


def duplicate_count(spark: SparkSession, folder: str) -> DataFrame:
    """Rows repeating an earlier row in full, per table."""
    return profile.duplicate_count(_core_tables(spark, folder))


def table_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per column: position, type, non-missing values and table rows."""
    return profile.table_summary(_core_tables(spark, folder))


def null_token_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per text column: null tokens, padded values and NULLs."""
    return profile.null_token_report(
        {"songs": t.read_songs(spark, folder), "users": t.read_users(spark, folder)}
    )


def input_readiness(spark: SparkSession, folder: str) -> DataFrame:
    """Users, songs and play files (objects of the landing table under
    ``landing/plays/`` ending in ``.csv``, empty ones included), each with its
    count and whether it holds anything."""
    play_files = t.read_landing_files(spark, folder).where(is_play_file("path"))
    return profile.input_readiness(
        t.read_users(spark, folder), t.read_songs(spark, folder), play_files
    )


def ordered_page(spark: SparkSession, folder: str) -> DataFrame:
    """Songs ranked 51 to 100 by id: page size 50, offset 50."""
    return paging.ordered_page(t.read_songs(spark, folder), ["id"], 50, 50)


def preview(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 songs with the smallest id."""
    return paging.preview(t.read_songs(spark, folder), ["id"], 5)


# ------------------------------------------------------------------ data checks


def orphan_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Plays the enrichment joins lose, with the reason."""
    return quality.orphan_plays(
        t.read_streams(spark, folder), t.read_songs(spark, folder), t.read_users(spark, folder)
    )


def file_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per landing file: raw plays, matched plays and enriched rows."""
    return quality.file_reconciliation(
        t.read_streams(spark, folder), t.read_songs(spark, folder), t.read_users(spark, folder)
    )


def duplicate_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Plays recorded more than once, with copies and files."""
    return quality.duplicate_plays(t.read_streams(spark, folder))


def late_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Plays carried by a file dated after their day, with the lag."""
    return quality.late_plays(t.read_streams(spark, folder))


def catalogue_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Track ids listed more than once in the catalogue, with their genres."""
    return quality.catalogue_duplicates(t.read_songs(spark, folder))


def user_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """User ids whose records disagree, with versions and countries."""
    return quality.user_conflicts(t.read_users(spark, folder))


def plays_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Plays with a parsed time and a status; ok rows are written to a clean
    table and the rest to a quarantine table, both under the shared folder.
    Returns both tables read back as one."""
    checked = materialize(quality.plays_quarantine(t.read_streams(spark, folder)), "checked_plays")
    out = run_folder(spark, "plays_quarantine")
    clean_path, quarantine_path = f"{out}/clean", f"{out}/quarantine"
    quality.write_quarantine(checked, clean_path, quarantine_path)
    clean = spark.read.parquet(clean_path).withColumn("status", F.lit("ok"))
    return clean.unionByName(spark.read.parquet(quarantine_path)).select(
        "user_id", "track_id", "listen_time", "source_file", "listen_ts", "status"
    )


# ------------------------------------------------------------------ listening over time


def listening_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Listening sessions: when, how long and how much each listener plays at a stretch."""
    return listening.listening_sessions(t.read_streams(spark, folder))


def listener_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many listeners who started in a week still listen in each later week."""
    return listening.listener_retention(t.read_streams(spark, folder))


def play_volume_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Landing days with far fewer or far more plays than usual."""
    return listening.play_volume_alerts(t.read_streams(spark, folder))


def peak_concurrent_listeners(spark: SparkSession, folder: str) -> DataFrame:
    """Per hour, the largest number of people listening at the same moment."""
    return concurrency.peak_concurrent_listeners(t.read_streams(spark, folder), t.read_songs(spark, folder))


def track_influence(spark: SparkSession, folder: str) -> DataFrame:
    """How much listening flows to each track from the tracks played before it."""
    return influence.track_influence(t.read_streams(spark, folder))


def frequent_track_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Tracks that many listeners play in a row, in order."""
    return sequences.frequent_sequences(t.read_streams(spark, folder))


def track_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Ten new tracks for each listener, learned from all but the last days' plays.

    The hits in those last days, and those of suggesting the most played
    tracks instead, are logged and written to a table beside the suggestions.
    """
    learned, later = recommend.split_by_time(recommend.timed_plays(t.read_streams(spark, folder)))
    out = run_folder(spark, "track_recommendations")
    found = []
    for method, suggested in zip(("model", "most played"), recommend.recommend(learned)):
        path = f"{out}/{method.replace(' ', '_')}"
        suggested.write.parquet(path)
        found.append((method, recommend.hits(spark.read.schema(suggested.schema).parquet(path), later)))
    log.info("suggested tracks that were played later: %s", found)
    spark.createDataFrame(found, "method string, hits long").write.parquet(f"{out}/hits")
    return spark.read.schema("user_id BIGINT, rank INT, track_id STRING").parquet(f"{out}/model")


def genre_audience_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Listeners shared by every two genres from 8 to 21 June 2024, from stored daily summaries."""
    plays, songs, users = t.read_streams(spark, folder), t.read_songs(spark, folder), t.read_users(spark, folder)
    path = run_folder(spark, "genre_audiences")
    audience.add_daily_audiences(audience.daily_audiences(plays, songs, users), path)
    summaries = spark.read.schema(audience.SUMMARIES).parquet(path)
    return audience.genre_audience_overlap(summaries, date(2024, 6, 8), date(2024, 6, 21))


def listening_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Plays and distinct listeners by day, country and genre, with every subtotal."""
    return cube.listening_cube(*_inputs(spark, folder))


def catalogue_recordings(spark: SparkSession, folder: str) -> DataFrame:
    """The recording that each catalogue row belongs to, over track ids and spellings."""
    return recordings.catalogue_recordings(t.read_songs(spark, folder))


# ------------------------------------------------------------------ landing objects


def archive_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Per landing object, its flat archive key and how many objects share it."""
    return files.archive_keys(t.read_landing_files(spark, folder), "archive")


def header_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Landing play files grouped by header text."""
    objs, lines = landing.object_lines(t.read_landing_files(spark, folder))
    return landing.header_groups(objs, lines)


def play_files_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per landing play file: header, lines, missing values, repeated lines."""
    objs, lines = landing.object_lines(t.read_landing_files(spark, folder))
    return landing.play_files_profile(objs, lines)


# ------------------------------------------------------------------ payloads


def json_records(spark: SparkSession, folder: str) -> DataFrame:
    """One row per crew record listed in the API payloads."""
    return records.json_records(t.read_payloads(spark, folder))


def format_records(spark: SparkSession, folder: str) -> DataFrame:
    """One sentence per crew record."""
    return records.format_records(records.json_records(t.read_payloads(spark, folder)))


def payload_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Per payload: parsed, declared and listed counts, and whether they agree."""
    return records.payload_checks(t.read_payloads(spark, folder))
