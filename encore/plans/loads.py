"""Loading jobs: exports, table replacement, dimension loads, KPI appends and
per-day backfills. Each writes to a folder given by the caller; the
``*_job`` functions pick a fresh folder under the session's shared checkpoint
folder, run the load and return what was written, read back.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore import schemas
from encore.functions.paths import file_date
from encore.operators import cleaning, enrich, profile, warehouse, weighted
from encore.session import run_folder
from encore.sinks import files as sink
from encore.sources import tables as t

log = logging.getLogger(__name__)


# ------------------------------------------------------------------ exports


def export_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a CSV folder with a header per part, replacing an earlier one."""
    sink.write_csv(df, path, mode="overwrite")


def csv_export_job(spark: SparkSession, folder: str) -> DataFrame:
    """Export the song catalogue as CSV and read it back with its schema."""
    out = run_folder(spark, "csv_export")
    export_csv(t.read_songs(spark, folder), out)
    return sink.read_csv_folder(spark, out, schemas.SONGS)


def enriched_plays_export_job(spark: SparkSession, folder: str) -> DataFrame:
    """Join plays to the raw catalogue and users, export the wide table as
    CSV and read it back with its declared schema."""
    enriched = enrich.enriched_plays(
        t.read_streams(spark, folder), t.read_songs(spark, folder), t.read_users(spark, folder)
    )
    out = run_folder(spark, "enriched_plays_export")
    export_csv(enriched, out)
    return sink.read_csv_folder(spark, out, enriched.schema)


# ------------------------------------------------------------------ tables


def table_replace_job(spark: SparkSession, folder: str) -> DataFrame:
    """Replace a table holding other columns and rows with the user records;
    returns the table read back."""
    target = run_folder(spark, "table_replace")
    stale = spark.range(3).select(F.col("id").alias("old_key"), F.lit("old").alias("old_value"))
    sink.replace_table(stale, target)
    sink.replace_table(t.read_users(spark, folder), target)
    return spark.read.parquet(target)


def create_kpi_table(spark: SparkSession, path: str) -> None:
    """Create the ten-column KPI table at ``path`` unless it exists."""
    sink.create_table_if_absent(spark, path, schemas.KPI_METRICS)


def append_kpi_rows(rows: DataFrame, path: str) -> None:
    """Append KPI warehouse rows; earlier rows are never changed."""
    sink.append_table(rows.select(*schemas.KPI_METRICS.fieldNames()), path)


def load_kpi_rows(rows: DataFrame, path: str, run_id: str) -> None:
    """Load one run's KPI rows into partition ``run_id`` of a table, replacing
    that partition if the run is loaded again and leaving other runs alone,
    so a retried run does not repeat its rows."""
    keyed = rows.select(*schemas.KPI_METRICS.fieldNames()).withColumn("run_id", F.lit(run_id))
    sink.overwrite_partitions(keyed, path, "run_id")


def create_run_table(spark: SparkSession, path: str) -> None:
    """Create an empty KPI table for ``load_kpi_rows`` at ``path`` unless it exists."""
    rows = spark.createDataFrame([], schemas.KPI_METRICS).withColumn("run_id", F.lit(""))
    rows.write.mode("ignore").partitionBy("run_id").parquet(path)


def read_kpi_rows(spark: SparkSession, path: str) -> DataFrame:
    """The ten KPI columns of all runs loaded by ``load_kpi_rows``."""
    return spark.read.schema(f"{schemas.KPI_METRICS.simpleString()[7:-1].replace(':', ' ')}, run_id string").parquet(path).drop("run_id")


def genre_kpi_append_job(spark: SparkSession, folder: str) -> DataFrame:
    """Create an empty KPI table, append the genre rows, return the table."""
    genre = weighted.genre_kpis(
        t.read_streams(spark, folder), t.read_songs(spark, folder), t.read_users(spark, folder)
    )
    target = run_folder(spark, "kpi_metrics")
    create_kpi_table(spark, target)
    append_kpi_rows(warehouse.genre_kpi_rows(genre), target)
    return spark.read.schema(schemas.KPI_METRICS).parquet(target)


def hourly_kpi_append_job(spark: SparkSession, folder: str) -> DataFrame:
    """Create an empty KPI table, append the hourly rows, return the table."""
    hourly = weighted.hourly_kpis(
        t.read_streams(spark, folder), t.read_songs(spark, folder), t.read_users(spark, folder)
    )
    target = run_folder(spark, "kpi_metrics")
    create_kpi_table(spark, target)
    append_kpi_rows(warehouse.hourly_kpi_rows(hourly), target)
    return spark.read.schema(schemas.KPI_METRICS).parquet(target)


# ------------------------------------------------------------------ dimensions


def load_songs(songs: DataFrame, target: str) -> dict[str, DataFrame]:
    """Profile the raw catalogue, null its tokens, fill missing names and
    replace the target table. Returns the profile reports, computed."""
    nulled = cleaning.nullify_text_tokens(songs)
    filled = cleaning.fill_missing(nulled)
    reports = {
        "nulls_before": profile.null_counts({"songs": nulled}),
        "distinct": profile.distinct_counts(nulled, ["artists", "album_name", "track_name"]),
        "nulls_after": profile.null_counts({"songs": filled}),
        "duplicates": profile.duplicate_count({"songs": filled}),
    }
    for name, report in reports.items():
        log.info("songs %s: %s", name, [tuple(r) for r in report.collect()])
    sink.replace_table(filled, target)
    return reports


def load_users(users: DataFrame, target: str) -> dict[str, DataFrame]:
    """Profile raw user records, null their tokens and replace the target table."""
    nulled = cleaning.nullify_text_tokens(users)
    reports = {
        "nulls": profile.null_counts({"users": nulled}),
        "duplicates": profile.duplicate_count({"users": nulled}),
    }
    for name, report in reports.items():
        log.info("users %s: %s", name, [tuple(r) for r in report.collect()])
    sink.replace_table(nulled, target)
    return reports


def dimension_load_songs_job(spark: SparkSession, folder: str) -> DataFrame:
    """Profile, clean and replace the songs table; returns it read back."""
    target = run_folder(spark, "songs")
    load_songs(t.read_songs(spark, folder), target)
    return spark.read.parquet(target)


def dimension_load_users_job(spark: SparkSession, folder: str) -> DataFrame:
    """Profile, clean and replace the users table; returns it read back."""
    target = run_folder(spark, "users")
    load_users(t.read_users(spark, folder), target)
    return spark.read.parquet(target)


# ------------------------------------------------------------------ backfill


def daily_genre_kpis_by_file_date(plays: DataFrame, songs: DataFrame, users: DataFrame) -> DataFrame:
    """Genre KPIs per landing day: the date folder of the file carrying each
    play, so a late play counts in the run of its file."""
    dated = plays.withColumn("run_date", file_date("source_file")).where(
        F.col("run_date").isNotNull()
    )
    return weighted.genre_kpis_by(dated, songs, users, "run_date")


def load_daily_genre_kpis(result: DataFrame, days: DataFrame, target: str) -> None:
    """Replace the KPI rows of ``days`` (one column, run_date) in the target table.

    Each day gets a row without a genre besides its KPI rows. So a day that now
    has no plays is written too, and loses its old rows; readers leave that
    row out (``read_daily_genre_kpis``).
    """
    marks = days.select("run_date").distinct()
    sink.overwrite_partitions(result.unionByName(marks, allowMissingColumns=True), target, "run_date")


def read_daily_genre_kpis(spark: SparkSession, target: str) -> DataFrame:
    """The KPI rows of every loaded day."""
    return spark.read.parquet(target).where(F.col("track_genre").isNotNull())


def daily_kpi_backfill_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load every landing day, then reload the first day on its own, and
    return the table: one result set per day whatever the reruns."""
    plays = t.read_streams(spark, folder)
    songs, users = t.read_songs(spark, folder), t.read_users(spark, folder)
    target = run_folder(spark, "daily_genre_kpis")
    days = plays.select(file_date("source_file").alias("run_date")).where(F.col("run_date").isNotNull())
    load_daily_genre_kpis(daily_genre_kpis_by_file_date(plays, songs, users), days, target)
    first_day = days.agg(F.min("run_date").alias("run_date")).where(F.col("run_date").isNotNull())
    for day in first_day.collect():
        of_day = plays.where(file_date("source_file") == F.lit(day.run_date))
        load_daily_genre_kpis(daily_genre_kpis_by_file_date(of_day, songs, users), first_day, target)
    return read_daily_genre_kpis(spark, target).select(
        F.col("run_date").cast("date").alias("run_date"),
        "track_genre",
        "listen_count",
        "average_track_duration",
        "popularity_index",
        "most_popular_track",
    )
