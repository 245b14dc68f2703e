"""Process-once ingestion of landing play files with Structured Streaming.

The file source's checkpoint records which files were read, so every file
is processed exactly once across stops and restarts; a copy under another
name is a new file. Each micro-batch holds whole files, so inside
``foreachBatch`` every file is bound by its own header exactly as the batch
readers do. Outputs go to the batch's own partition of a Parquet table
(dynamic partition overwrite), so a replayed batch replaces its own rows.

Spark's file source never sees names that start with ``_`` or ``.``. Such
files are read by ``load_hidden_files`` at the start of a run, as a batch with
a negative id; a table beside the checkpoint lists those that are done.

With an archive folder, Spark's ``cleanSource=archive`` moves each processed
file there under its full path; the folder must lie outside the source glob.
Spark archives a batch's files while later batches commit, so files of the
last run stay in place until the next run, which skips them all the same, and
files that Spark hides stay in place for good.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from encore.functions.paths import is_play_file
from encore.session import materialize
from encore.sources.landing import (
    attach_headers,
    bind_by_header,
    is_hidden,
    landing_manifest,
    raw_line_columns,
    read_hidden_lines,
)

# Where play files land, at any depth.
PLAY_FOLDER = "landing/plays"
# Spark forgets files that are older than this against the newest one seen, and then never reads a late upload. With
# no such limit, the checkpoint lists every file read; archiving them keeps the bucket's own listing short.
NEVER = "36500d"


def play_line_stream(
    spark: SparkSession,
    bucket: str,
    archive_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Lines of newly arrived play files as a stream (path, block_start, text,
    modified_at), oldest files first."""
    reader = spark.readStream.format("text").option("latestFirst", "false").option("maxFileAge", NEVER)
    reader = reader.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if archive_dir:
        reader = reader.option("cleanSource", "archive").option("sourceArchiveDir", archive_dir)
    return reader.load(f"{bucket.rstrip('/')}/{PLAY_FOLDER}").select(
        *raw_line_columns(bucket), F.col("_metadata.file_modification_time").alias("modified_at")
    )


def parse_batch(batch: DataFrame) -> DataFrame:
    """Play rows of one micro-batch of raw lines, each file bound by its header."""
    _, lines = attach_headers(batch)
    return bind_by_header(lines)


def write_partition(df: DataFrame, path: str, batch_id: int, column: str = "batch_id") -> None:
    """Write ``df`` as partition ``column=batch_id`` of a Parquet table,
    replacing that partition if it exists."""
    (
        df.withColumn(column, F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(column)
        .parquet(path)
    )


def start_batches(
    lines: DataFrame,
    handle: Callable[[DataFrame, int], None],
    checkpoint_path: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Run ``handle(batch, batch_id)`` on every micro-batch of raw lines.

    A batch is a fixed list of files, so reading it twice (header binding
    does) splits it the same way and gives every line the same id.
    """
    writer = lines.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def load_hidden_files(
    spark: SparkSession, bucket: str, handle: Callable[[DataFrame, int], None], checkpoint_path: str
) -> int | None:
    """Run ``handle(batch, batch_id)`` once on the new play files that Spark hides, and return the id, or None without any.

    A run that fails before the files are listed as done repeats them under the same id.
    """
    done_path = f"{checkpoint_path}_hidden"
    spark.createDataFrame([], "path STRING, batch_id BIGINT").write.mode("ignore").parquet(done_path)
    done = spark.read.parquet(done_path)
    hidden = landing_manifest(spark, bucket).where(is_play_file("path") & is_hidden("path"))
    new = materialize(hidden.select("path").join(done, "path", "left_anti"), "hidden_files")
    if new.isEmpty():
        return None
    batch_id = (done.agg(F.min("batch_id")).first()[0] or 0) - 1
    handle(materialize(read_hidden_lines(new, bucket), "hidden_lines"), batch_id)
    new.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(done_path)
    return batch_id


def ingest_plays(
    spark: SparkSession,
    bucket: str,
    table_path: str,
    checkpoint_path: str,
    archive_dir: str | None = None,
) -> StreamingQuery:
    """Append every newly arrived play file's rows (user_id, track_id,
    listen_time, source_file) to a Parquet table, once per file."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = parse_batch(batch).select("user_id", "track_id", "listen_time", "source_file")
        write_partition(rows, table_path, batch_id)

    load_hidden_files(spark, bucket, handle, checkpoint_path)
    lines = play_line_stream(spark, bucket, archive_dir=archive_dir)
    return start_batches(lines, handle, checkpoint_path)
