"""The daily KPI run and its incremental form.

A run gates on its inputs, reads every new landing play file by its own
header, enriches the plays with songs and users, computes the genre and
hourly KPIs, appends them to the KPI warehouse table and retires the files.
"New" is decided by a streaming checkpoint: files loaded by an earlier run
are never read again, and a failed run is retried from where it stopped.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore import schemas
from encore.functions.paths import is_play_file
from encore.operators import warehouse, weighted
from encore.plans.loads import create_run_table, load_kpi_rows
from encore.sinks.files import overwrite_partitions
from encore.sources.landing import is_hidden, landing_manifest
from encore.streaming.landing import load_hidden_files, parse_batch, play_line_stream, start_batches

# Batches of an incremental load that are computed together.
BATCHES_AT_ONCE = 1000


@dataclass
class RunPaths:
    """Where a run keeps its state and output, all in shared storage."""

    kpi_table: str
    checkpoint: str
    archive: str | None = None


def kpi_rows(plays: DataFrame, songs: DataFrame, users: DataFrame) -> DataFrame:
    """The KPI warehouse rows for a set of plays: genre rows, then hourly rows."""
    return warehouse.kpi_metrics(
        weighted.genre_kpis(plays, songs, users), weighted.hourly_kpis(plays, songs, users)
    )


def stage(rows: DataFrame, path: str) -> DataFrame:
    """Write a run's rows to a folder of their own and read them back.

    The folder exists and reads as an empty table even if there are no rows,
    such as on a day of header-only files. A repeated run replaces it.
    """
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def inputs_ready(spark: SparkSession, bucket: str, songs: DataFrame, users: DataFrame) -> bool:
    """True when users and songs hold rows and the bucket holds a play file.

    Only emptiness matters here, so each input is probed for one row rather
    than counted; ``profile.input_readiness`` reports the full counts.
    """
    if users.isEmpty() or songs.isEmpty():
        return False
    return not landing_manifest(spark, bucket).where(is_play_file("path")).isEmpty()


def daily_kpi_run(
    spark: SparkSession, bucket: str, songs: DataFrame, users: DataFrame, paths: RunPaths
) -> DataFrame:
    """Run once over the play files that arrived since the last run.

    Returns the KPI rows this run appended (none when the gate skipped the
    run or no new file arrived). The KPI table is created with its ten
    columns if absent; the rows of earlier runs are never touched, and a run
    that is retried after its append replaces its own rows.
    """
    empty = spark.createDataFrame([], schemas.KPI_METRICS)
    if not inputs_ready(spark, bucket, songs, users):
        return empty
    # An empty partitioned table: its folder, to which each run adds its own partition.
    create_run_table(spark, paths.kpi_table)
    staged_plays, staged = f"{paths.checkpoint}/plays", f"{paths.checkpoint}/runs"
    loaded: list[int] = []

    def handle(batch: DataFrame, batch_id: int) -> None:
        # The parsed plays and the run's KPI rows are written once to shared
        # storage and read back: both KPI tables read the same plays, the
        # append reads the same rows, and a lost executor costs a re-read
        # rather than a re-parse of the run.
        plays = stage(parse_batch(batch), f"{staged_plays}/run_id={batch_id}")
        load_kpi_rows(stage(kpi_rows(plays, songs, users), f"{staged}/run_id={batch_id}"), paths.kpi_table, str(batch_id))
        loaded.append(batch_id)

    load_hidden_files(spark, bucket, handle, f"{paths.checkpoint}/source")
    lines = play_line_stream(spark, bucket, archive_dir=paths.archive)
    start_batches(lines, handle, f"{paths.checkpoint}/source").awaitTermination()
    if not loaded:
        return empty
    runs = [f"{staged}/run_id={b}" for b in loaded]
    return spark.read.schema(schemas.KPI_METRICS).parquet(*runs)


def number_batches(files: DataFrame, first: int, files_per_batch: int) -> DataFrame:
    """The batch of each file (source_file, modified_at): source_file and batch_id, from ``first`` on, oldest files first."""
    place = F.row_number().over(Window.orderBy("modified_at", "source_file")) - 1
    number = F.least(F.floor(place / files_per_batch), F.lit(BATCHES_AT_ONCE - 1))
    return files.select("source_file", (number + first).alias("batch_id"))


def incremental_kpi_load(
    spark: SparkSession,
    bucket: str,
    songs: DataFrame,
    users: DataFrame,
    table_path: str,
    checkpoint_path: str,
    files_per_batch: int | None = None,
) -> None:
    """Keep loading KPI rows for each batch of newly arrived play files,
    keyed by batch id (a replayed batch replaces its own rows).

    A batch holds ``files_per_batch`` files, or all that are new. Up to
    BATCHES_AT_ONCE batches are read and computed together, so a backlog of
    many files doesn't meet the catalogue and the users once per batch. Ids
    grow with the age of the files, but may leave gaps between runs.
    """

    staged_plays = f"{checkpoint_path}/plays"

    def load(plays: DataFrame, run: int) -> None:
        plays = stage(plays, f"{staged_plays}/run_id={run}")
        genres = warehouse.genre_kpi_rows(weighted.genre_kpis_by(plays, songs, users, "batch_id"), keep=["batch_id"])
        hours = warehouse.hourly_kpi_rows(weighted.hourly_kpis_by(plays, songs, users, "batch_id"), keep=["batch_id"])
        overwrite_partitions(genres.unionByName(hours).repartition("batch_id"), table_path, "batch_id")

    def load_one(batch: DataFrame, batch_id: int) -> None:
        load(parse_batch(batch).withColumn("batch_id", F.lit(batch_id).cast("bigint")), batch_id)

    def load_many(batch: DataFrame, run: int) -> None:
        # A repeated run finds its files numbered, and so replaces its own rows.
        schema, path = "source_file STRING, batch_id BIGINT, run BIGINT", f"{checkpoint_path}/batches"
        spark.createDataFrame([], schema).write.mode("ignore").parquet(path)
        known = spark.read.schema(schema).parquet(path)
        if known.where(F.col("run") == run).isEmpty():
            # Empty files have no lines, but count as files of a batch.
            empty = landing_manifest(spark, bucket).where(is_play_file("path") & ~is_hidden("path") & (F.col("length") == 0))
            empty = empty.select(F.col("path").alias("source_file"), F.date_trunc("millisecond", "modification_time"))
            files = batch.select("path", "modified_at").distinct().union(empty.join(known, "source_file", "left_anti"))
            numbers = number_batches(files.toDF("source_file", "modified_at"), run * BATCHES_AT_ONCE, files_per_batch)
            numbers.withColumn("run", F.lit(run).cast("bigint")).write.mode("append").parquet(path)
        numbers = spark.read.schema(schema).parquet(path).where(F.col("run") == run)
        load(parse_batch(batch).join(numbers.drop("run"), "source_file"), run)

    load_hidden_files(spark, bucket, load_one, f"{checkpoint_path}/source")
    files = files_per_batch and files_per_batch * BATCHES_AT_ONCE
    lines = play_line_stream(spark, bucket, max_files_per_trigger=files)
    start_batches(lines, load_many if files else load_one, f"{checkpoint_path}/source").awaitTermination()
