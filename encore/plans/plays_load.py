"""Loading landing play files into a clean plays table, each file once.

A load reads the files that no earlier one has loaded, sets unusable lines
aside, and merges the rest into the table by play. It leaves four tables under
one folder:

``plays``
    One row per play, partitioned by day of play.
``quarantine``
    Every unusable line with its file and the reason, partitioned by load.
``lines``
    What each load adds to each play, partitioned by load and day.
``loaded``
    The files of each load. Writing them completes the load.

Days that a load touches are built anew from the lines of all complete loads
and its own. A load that fails anywhere is just repeated: what it left behind
belongs to no complete load, so nothing is counted twice.
"""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.paths import is_play_file
from encore.functions.time import listen_date, parse_listen_time
from encore.session import materialize, run_folder
from encore.sinks.files import overwrite_partitions
from encore.sources import tables as t
from encore.sources.landing import bind_by_header, object_lines

log = logging.getLogger(__name__)

PLAY = ["user_id", "track_id", "listen_ts"]
LINES = "user_id BIGINT, track_id STRING, listen_ts TIMESTAMP_NTZ, copies BIGINT, first_file STRING, load STRING, listen_date DATE"
SET_ASIDE = "path STRING, line STRING, reason STRING, load STRING"
LOADED = "path STRING, load STRING"


@dataclass(frozen=True)
class PlaysTable:
    """The clean plays table and what belongs to it, in one folder of shared storage."""

    spark: SparkSession
    folder: str

    def _read(self, name: str, schema: str) -> DataFrame:
        """A table of the folder, empty if no load has written it yet."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")
        files = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not files.exists(path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}")

    def plays(self) -> DataFrame:
        """One row per play: user_id, track_id, listen_ts, copies (its lines over all files) and first_file."""
        schema = LINES.replace("load STRING, ", "")
        return self._read("plays", schema).select(*PLAY, "copies", "first_file")

    def quarantine(self) -> DataFrame:
        """Unusable lines of complete loads: path, line and reason."""
        return self.set_aside().join(self.loaded().select("load").distinct(), "load", "left_semi").select("path", "line", "reason")

    def loaded(self) -> DataFrame:
        """The files loaded so far: path and load."""
        return self._read("loaded", LOADED)

    def lines(self) -> DataFrame:
        """What each load, complete or not, adds to each play."""
        return self._read("lines", LINES)

    def set_aside(self) -> DataFrame:
        """Unusable lines of all loads, complete or not."""
        return self._read("quarantine", SET_ASIDE)


def check_lines(lines: DataFrame, songs: DataFrame, users: DataFrame) -> DataFrame:
    """Play lines (path, header, text) with their fields and the first reason why one is unusable, else NULL."""
    plays = bind_by_header(lines, carry=["text"]).withColumn("listen_ts", parse_listen_time("listen_time"))
    known_tracks = songs.select("track_id", F.lit(True).alias("known_track")).distinct()
    known_users = users.select("user_id", F.lit(True).alias("known_user")).distinct()
    reason = (
        F.when(F.col("track_id").isNull(), "null_track")
        .when(F.col("known_track").isNull(), "unknown_track")
        .when(F.col("user_id").isNull(), "null_user")
        .when(F.col("known_user").isNull(), "unknown_user")
        .when(F.col("listen_ts").isNull(), "bad_time")
    )
    checked = plays.join(known_tracks, "track_id", "left").join(known_users, "user_id", "left")
    return checked.select(*PLAY, F.col("source_file").alias("path"), F.col("text").alias("line"), reason.alias("reason"))


def _merge(lines: DataFrame) -> DataFrame:
    """Rows of the same play added up."""
    return lines.groupBy("listen_date", *PLAY).agg(F.sum("copies").alias("copies"), F.min("first_file").alias("first_file"))


def load_plays(objects: DataFrame, songs: DataFrame, users: DataFrame, table: PlaysTable) -> int:
    """Load the play files among ``objects`` (path, content) that are not in ``table`` yet.

    Returns the number of lines read. Raises an error, and changes no
    published row, if plays and quarantined lines don't add up to them.
    """
    load = uuid.uuid4().hex
    files = objects.where(is_play_file("path")).join(table.loaded(), "path", "left_anti")
    _, lines = object_lines(files)
    checked = materialize(check_lines(lines, songs, users), "checked_lines")

    unusable = checked.where(F.col("reason").isNotNull()).select("path", "line", "reason")
    unusable.withColumn("load", F.lit(load)).write.mode("append").partitionBy("load").parquet(f"{table.folder}/quarantine")
    usable = checked.where(F.col("reason").isNull()).withColumn("listen_date", listen_date("listen_ts"))
    added = _merge(usable.select("listen_date", *PLAY, F.lit(1).alias("copies"), F.col("path").alias("first_file")))
    added.withColumn("load", F.lit(load)).write.mode("append").partitionBy("load", "listen_date").parquet(f"{table.folder}/lines")

    own = table.lines().where(F.col("load") == load)
    read = lines.count()
    kept = own.agg(F.coalesce(F.sum("copies"), F.lit(0))).first()[0]
    aside = table.set_aside().where(F.col("load") == load).count()
    log.info("load %s: %d lines, %d in plays, %d set aside", load, read, kept, aside)
    if kept + aside != read:
        raise RuntimeError(f"load {load}: {read} lines were read, but {kept} are in plays and {aside} in quarantine")

    complete = table.lines().join(table.loaded().select("load").distinct(), "load", "left_semi")
    touched = complete.join(own.select("listen_date").distinct(), "listen_date", "left_semi").select(own.columns)
    overwrite_partitions(_merge(touched.union(own)), f"{table.folder}/plays", "listen_date")
    files.select("path", F.lit(load).alias("load")).write.mode("append").parquet(f"{table.folder}/loaded")
    return read


def clean_plays_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load all landing play files into a new clean plays table, and return its plays."""
    table = PlaysTable(spark, run_folder(spark, "clean_plays"))
    load_plays(t.read_landing_files(spark, folder), t.read_songs(spark, folder), t.read_users(spark, folder), table)
    return table.plays()
