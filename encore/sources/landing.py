"""The landing bucket: its object listing and its play CSV files.

Play files are CSV uploads under ``landing/plays/<date>/`` whose header names
the columns in any order; some add a ``device`` column, quote every field,
start with a byte-order mark or end lines with CRLF. Spark's CSV reader binds
columns by position, which would silently swap reordered columns, so each
file is bound by its own header instead:

1. The files are read as text lines, in parallel and split like any text
   file, carrying each line's file path, the start of its file block and an
   id that grows with the line's place in its partition.
2. A file's header is the first line of its first block. Finding it is a
   partial aggregation that moves one row per file and partition.
3. Lines are joined to their file's header (one row per file) and split into
   fields; each output column is picked by its name's place in the header.
   Spark broadcasts the headers only if their measured size is small.

The same parsing also runs over a table of objects (path, content), such as
``binaryFile`` output, where the header is simply the first line of a row.
"""

from __future__ import annotations

import io
import re
from collections.abc import Callable, Iterator, Sequence
from itertools import islice

import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.paths import is_play_file
from encore.schemas import PLAY_FILE_COLUMNS
from encore.session import materialize

# Objects listed, or lines read, that a task holds at a time.
LISTED_AT_ONCE = 10_000

# Values a play file uses for a missing field.
MISSING_FIELDS = ("", "NA")
# One field of a line that starts with a comma: quoted, with doubled quotes inside, or plain.
_FIELD = r',("[^"]*(?:""[^"]*)*"|[^,]*)'


def _relative(path: Column, root: str) -> Column:
    """Path relative to the bucket root, with no scheme or absolute prefix."""
    root = root.rstrip("/")
    plain = F.regexp_replace(path, r"^file:(//)?", "")
    bare_root = root[len("file:"):] if root.startswith("file:") else root
    bare_root = bare_root[2:] if bare_root.startswith("//") else bare_root
    return F.when(
        plain.startswith(bare_root + "/"), F.substring(plain, len(bare_root) + 2, 1 << 20)
    ).otherwise(
        F.when(path.startswith(root + "/"), F.substring(path, len(root) + 2, 1 << 20)).otherwise(path)
    )


MANIFEST_SCHEMA = "path STRING, length BIGINT, modification_time TIMESTAMP"
_LISTED = f"{MANIFEST_SCHEMA}, is_folder BOOLEAN"


def _file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path within it."""
    if path.startswith("file:"):
        path = "/" + path[len("file:"):].lstrip("/")
    if "://" not in path:
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))


def _list_folders(bucket: str) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def list_folders(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, root = _file_system(bucket)
        for folder in (f for batch in batches for f in batch["path"]):
            found = system.get_file_info(fs.FileSelector(f"{root.rstrip('/')}/{folder}".rstrip("/")))
            for part in (found[i : i + LISTED_AT_ONCE] for i in range(0, len(found), LISTED_AT_ONCE)):
                yield pd.DataFrame(
                    {
                        "path": [f"{folder}/{f.base_name}".lstrip("/") for f in part],
                        "length": [f.size or 0 for f in part],
                        "modification_time": pd.to_datetime([f.mtime_ns // 1000 for f in part], unit="us", utc=True),
                        "is_folder": [f.type == fs.FileType.Directory for f in part],
                    }
                )

    return list_folders


def landing_manifest(spark: SparkSession, bucket: str) -> DataFrame:
    """Every object under the bucket, at any depth: path relative to the
    bucket, byte length and modification time. Content is never read.

    Spark's file sources skip empty files and names starting with ``_`` or
    ``.``, but markers and empty uploads are objects too. So tasks list the
    folders themselves, one level of the bucket after the other, and no
    listing ever reaches the driver.
    """
    folders = spark.createDataFrame([("",)], "path STRING")
    objects = spark.createDataFrame([], MANIFEST_SCHEMA)
    while True:
        listed = folders.mapInPandas(_list_folders(bucket.rstrip("/")), _LISTED)
        listed = materialize(listed, "landing_listing")
        objects = objects.union(listed.where("NOT is_folder").drop("is_folder"))
        folders = listed.where("is_folder").select("path")
        if folders.isEmpty():
            return objects
        folders = folders.repartition("path")


def is_hidden(path: Column | str) -> Column:
    """Whether Spark's file readers skip an object: its name, or a folder's, starts with ``_`` or ``.``."""
    return (F.col(path) if isinstance(path, str) else path).rlike(r"(^|/)[_.]")


def read_hidden_lines(objects: DataFrame, bucket: str) -> DataFrame:
    """Text lines of objects (path) that Spark's readers skip, read by tasks: path, block_start and text."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, root = _file_system(bucket)
        for path in (p for batch in batches for p in batch["path"]):
            with system.open_input_stream(f"{root.rstrip('/')}/{path}") as raw:
                lines = io.TextIOWrapper(raw, "utf-8", errors="replace", newline="\n")
                while part := list(islice(lines, LISTED_AT_ONCE)):
                    yield pd.DataFrame({"path": path, "block_start": 0, "text": [line.removesuffix("\n") for line in part]})

    return objects.select("path").mapInPandas(read, "path STRING, block_start BIGINT, text STRING")


def clean_header(raw: Column) -> Column:
    """Header text without byte-order mark, quotes or line-end characters."""
    return F.regexp_replace(F.regexp_replace(raw, "^\ufeff", ""), "[\"\r\n]", "")


def header_names(raw: Column) -> Column:
    """Column names of a raw header line, in file order, white space trimmed."""
    return F.transform(F.split(clean_header(raw), ","), lambda c: F.trim(c))


def _strip_line_end(text: Column) -> Column:
    return F.regexp_replace(text, "\r$", "")


def _missing_to_null(value: Column) -> Column:
    return F.when(~value.isin(list(MISSING_FIELDS)), value)


def parse_fields(text: Column) -> Column:
    """The unquoted fields of one CSV line, as an array of strings.

    Lines without a quote character are split on commas; in the others,
    commas between quotes belong to the field.
    """
    found = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(_FIELD), F.lit(1))
    inner = lambda f: F.replace(F.substr(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))
    quoted = F.transform(found, lambda f: F.when(f.startswith('"'), inner(f)).otherwise(f))
    return F.when(F.instr(text, '"') > 0, quoted).otherwise(F.split(text, ",", -1))


def bind_by_header(
    lines: DataFrame, columns: Sequence[str] = PLAY_FILE_COLUMNS, carry: Sequence[str] = ()
) -> DataFrame:
    """Parse data lines (path, header, text) into typed play rows.

    Each column is taken from the field at its name's place in the file's
    header, NULL when the file lacks it. Empty fields and ``NA`` are NULL;
    user_id is a 64-bit integer (NULL when not a number). Columns of ``lines``
    named in ``carry`` are kept.
    """
    names = header_names(F.col("header"))
    fields = parse_fields(F.col("text"))
    staged = lines.select("path", names.alias("names"), fields.alias("fields"), *carry)
    out = []
    for name in columns:
        pos = F.array_position(F.col("names"), name)
        value = F.when(pos > 0, F.get(F.col("fields"), (pos - 1).cast("int")))
        value = _missing_to_null(value)
        if name == "user_id":
            value = value.try_cast("bigint")
        out.append(value.alias(name))
    return staged.select(*out, F.col("path").alias("source_file"), *carry)


def object_lines(objects: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a table of objects (path, content) into files and data lines.

    Returns ``(files, lines)``: files has one row per object with its raw
    header (NULL for an empty object); lines has one row per non-empty line
    after the header, with path, header and text.
    """
    split = objects.select(
        "path", F.split(F.coalesce(F.col("content"), F.lit("")), "\n").alias("all_lines")
    )
    first = _strip_line_end(F.element_at(F.col("all_lines"), 1))
    files = split.select("path", F.when(first != "", first).alias("header"))
    lines = (
        split.select(
            "path",
            first.alias("header"),
            F.posexplode("all_lines").alias("pos", "raw"),
        )
        .where(F.col("pos") > 0)
        .select("path", "header", _strip_line_end(F.col("raw")).alias("text"))
        .where(F.col("text") != "")
    )
    return files, lines


def file_lines(
    spark: SparkSession, bucket: str, select: Column | None = None
) -> tuple[DataFrame, DataFrame]:
    """Read play files of the bucket as (files, lines), like ``object_lines``.

    ``select`` is a condition on the relative ``path``; by default every play
    file (``landing/plays/**.csv``) is read. Spark reads the whole folder and
    keeps the lines of the chosen files, so names may hold any character.
    """
    select = is_play_file("path") if select is None else select
    play = materialize(landing_manifest(spark, bucket).where(select), "landing_files")
    raw = read_raw_lines(spark, bucket).where(select)
    raw = raw.union(read_hidden_lines(play.where(is_hidden("path")), bucket))
    files_with_header, lines = attach_headers(raw)
    files = play.select("path").join(files_with_header, "path", "left")
    return files, lines


def raw_line_columns(bucket: str) -> list[Column]:
    """Columns of a text scan that ``attach_headers`` needs: relative path,
    start of the file block and the line text."""
    return [
        _relative(F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))), bucket).alias("path"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("value").alias("text"),
    ]


def read_raw_lines(spark: SparkSession, bucket: str) -> DataFrame:
    """Text lines of the bucket's CSV files with path and block start, without those that Spark hides."""
    reader = spark.read.format("text").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv")
    return reader.load(bucket).select(*raw_line_columns(bucket))


def attach_headers(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw lines (path, block_start, text) of CSV files into
    ``(files, lines)``: each file's header, and its data lines with it.

    Lines get an id that grows with their place in the partition; a file's
    header is the line with the smallest id among those of its first block.
    """
    indexed = raw.withColumn("line_index", F.monotonically_increasing_id())
    firsts = (
        indexed.where(F.col("block_start") == 0)
        .groupBy("path")
        .agg(F.min(F.struct("line_index", "text")).alias("first"))
        .select(
            "path",
            F.col("first.line_index").alias("header_index"),
            _strip_line_end(F.col("first.text")).alias("header"),
        )
    )
    lines = (
        indexed.join(firsts, "path", "left")
        .where(F.col("header_index").isNull() | (F.col("line_index") != F.col("header_index")))
        .select("path", "header", _strip_line_end(F.col("text")).alias("text"))
        .where(F.col("text") != "")
    )
    return firsts.select("path", F.when(F.col("header") != "", F.col("header")).alias("header")), lines


def scan_play_files(spark: SparkSession, bucket: str, select: Column | None = None) -> DataFrame:
    """Every play file of the bucket as one table, each file bound by its own
    header: user_id, track_id, listen_time, device and source_file (the path
    relative to the bucket). Repeated lines are kept. ``select`` chooses the
    files by relative path, as in ``file_lines``."""
    _, lines = file_lines(spark, bucket, select)
    return bind_by_header(lines)


def scan_play_objects(objects: DataFrame) -> DataFrame:
    """``scan_play_files`` over a table of objects (path, content)."""
    _, lines = object_lines(objects.where(is_play_file("path")))
    return bind_by_header(lines)


def header_groups(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Play files grouped by cleaned header text: file count, data lines and
    the smallest path of each group."""
    play_files = files.where(is_play_file("path") & F.col("header").isNotNull())
    per_file = (
        lines.where(is_play_file("path"))
        .groupBy("path")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return (
        play_files.join(per_file, "path", "left")
        .groupBy(clean_header(F.col("header")).alias("header"))
        .agg(
            F.count(F.lit(1)).alias("file_count"),
            F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("row_count"),
            F.min("path").alias("first_path"),
        )
    )


def play_files_profile(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Per play file: header names joined by commas, data lines, missing
    values per play column (NULL when the file lacks the column) and lines
    repeating an earlier line field for field."""
    play_files = files.where(is_play_file("path"))
    names = header_names(F.col("header"))
    fields = parse_fields(F.col("text"))
    staged = lines.where(is_play_file("path")).select(
        "path", names.alias("names"), fields.alias("fields")
    )
    missing_aggs = []
    for name in ("user_id", "track_id", "listen_time"):
        pos = F.array_position(F.col("names"), name)
        value = F.when(pos > 0, F.get(F.col("fields"), (pos - 1).cast("int")))
        missing_aggs.append(
            F.count_if(F.coalesce(value, F.lit("")).isin(list(MISSING_FIELDS))).alias(f"m_{name}")
        )
    # Lines that repeat: per (file, unquoted fields) group, its size minus
    # one. The key joins the fields with a separator that cannot occur in
    # them, empty and absent trailing fields alike, so a quoted and an
    # unquoted spelling of the same line compare equal.
    key = F.regexp_replace(
        F.array_join(F.transform("fields", lambda x: F.coalesce(x, F.lit(""))), "\u0001"),
        "\u0001+$",
        "",
    )
    staged = staged.withColumn("line_key", key)
    distinct_lines = staged.groupBy("path", "names", "line_key").agg(
        F.count(F.lit(1)).alias("n"), *missing_aggs
    )
    per_file = distinct_lines.groupBy("path").agg(
        F.sum("n").alias("row_count"),
        F.sum(F.col("n") - 1).alias("repeated_rows"),
        *[F.sum(f"m_{c}").alias(f"m_{c}") for c in ("user_id", "track_id", "listen_time")],
    )
    header_list = F.array_join(header_names(F.col("header")), ",")
    profile = play_files.join(per_file, "path", "left")
    out = [
        "path",
        F.when(F.col("header").isNotNull(), header_list).alias("header"),
        F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count"),
    ]
    for name in ("user_id", "track_id", "listen_time"):
        has_col = F.array_contains(header_names(F.col("header")), name)
        out.append(
            F.when(has_col, F.coalesce(F.col(f"m_{name}"), F.lit(0)))
            .cast("bigint")
            .alias(f"missing_{name}")
        )
    out.append(F.coalesce(F.col("repeated_rows"), F.lit(0)).cast("bigint").alias("repeated_rows"))
    return profile.select(*out)
