"""WARC archives in which repeated payloads are stored once.

``mark_revisits`` shuffles record headers (never payloads) by payload digest
and points each repeat at the response that keeps the payload;
``write_archives`` writes the records with fresh headers, and
``read_archives`` reads them back and joins revisit records to their original
responses.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.store import save
from encore.session import run_folder

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
RECORD_ID = "urn:record:"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def payload_digest(payload: Column) -> Column:
    """Bare upper-case base32 SHA-1 of a binary column.

    The 40 hexadecimal digits are taken five at a time (20 bits), each group
    written as four digits to base 32.
    """
    digest = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(digest, 1 + 5 * i, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", BASE32)


def mark_revisits(records: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Decide which records keep their payload.

    ``records`` holds record_id (a unique whole number), uri and payload
    (binary; NULL counts as empty). Of records with equal payloads of at
    least ``min_bytes`` bytes, the one with the largest record_id is the
    ``response`` and the others are ``revisit`` records that refer to it;
    shorter payloads always stay. Adds payload_digest, record_type,
    refers_to and refers_to_uri; an empty table gives an empty result.
    """
    records = records.select("record_id", "uri", F.coalesce("payload", F.lit(b"")).alias("payload"))
    records = records.withColumn("payload_digest", payload_digest(F.col("payload")))
    headers = save(
        records.where(F.length("payload") >= min_bytes).select("record_id", "uri", "payload_digest"), "warc_headers"
    )
    # Saved, so that the join below can split a digest shared by many records.
    originals = save(
        headers.groupBy("payload_digest")
        .agg(F.max(F.struct("record_id", "uri")).alias("original"), F.count("*").alias("copies"))
        .where("copies > 1")
        .select("payload_digest", F.col("original.record_id").alias("refers_to"), F.col("original.uri").alias("refers_to_uri")),
        "warc_originals",
    )
    revisits = (
        headers.join(originals, "payload_digest")
        .where(F.col("record_id") != F.col("refers_to"))
        .select("record_id", "refers_to", "refers_to_uri")
    )
    kind = F.when(F.col("refers_to").isNull(), "response").otherwise("revisit")
    return records.join(revisits, "record_id", "left").withColumn("record_type", kind)


def _field(name: str, value: Column) -> Column:
    """One header line, or nothing where the value is NULL; line breaks in it are percent-encoded."""
    value = F.replace(F.replace(value, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))


def _uri(record_id: Column) -> Column:
    return F.concat(F.lit(f"<{RECORD_ID}"), record_id.cast("string"), F.lit(">"))


def write_archives(records: DataFrame, path: str, archive_bytes: int = 64 << 20) -> None:
    """Write records from ``mark_revisits`` as gzipped WARC files under ``path``.

    Revisit records hold HTTP headers only. Records are dealt evenly over as
    many files as keep each near ``archive_bytes`` before compression.
    """
    revisit = F.col("record_type") == "revisit"
    block = F.concat(F.encode(F.lit(HTTP_HEAD), "UTF-8"), F.when(revisit, F.lit(b"")).otherwise(F.col("payload")))
    head = F.concat(
        F.lit("WARC/1.1\r\n"),
        _field("WARC-Type", F.col("record_type")),
        _field("WARC-Record-ID", _uri(F.col("record_id"))),
        _field("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _field("WARC-Target-URI", F.col("uri")),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("payload_digest"))),
        _field("WARC-Profile", F.when(revisit, F.lit(PROFILE))),
        _field("WARC-Refers-To", F.when(revisit, _uri(F.col("refers_to")))),
        _field("WARC-Refers-To-Target-URI", F.when(revisit, F.col("refers_to_uri"))),
        _field("Content-Type", F.lit("application/http; msgtype=response")),
        _field("Content-Length", F.length("block").cast("string")),
        F.lit("\r\n"),
    )
    blocks = save(records.withColumn("block", block).drop("payload"), "warc_blocks")
    size = blocks.agg(F.sum(F.length("block"))).first()[0] or 0
    # A record ends with two line breaks, so they serve as the separator of the text writer.
    (
        blocks.select(F.concat(F.encode(head, "UTF-8"), F.col("block")).cast("string").alias("value"), "record_id")
        .repartition(1 + size // archive_bytes, "record_id")
        .select("value")
        .write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)
    )


RECORD_SCHEMA = pa.schema([
    ("record_id", pa.int64()), ("record_type", pa.string()), ("uri", pa.string()),
    ("refers_to", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary()),
])


def parse_records(data: bytes) -> Iterator[dict]:
    """The records of one uncompressed WARC file, by their stated lengths."""
    at = 0
    while (end := data.find(b"\r\n\r\n", at)) >= 0:
        lines = data[at:end].decode("utf-8").split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines[1:])
        length = int(fields["Content-Length"])
        block = data[end + 4 : end + 4 + length]
        if not lines[0].startswith("WARC/") or len(block) < length:
            raise ValueError(f"damaged WARC record at byte {at}")
        payload = block[block.index(b"\r\n\r\n") + 4 :]
        original = fields.get("WARC-Refers-To")
        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
        if original is None and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
            raise ValueError(f"payload of {fields['WARC-Record-ID']} does not match its digest")
        yield {
            "record_id": int(fields["WARC-Record-ID"].strip("<>").removeprefix(RECORD_ID)),
            "record_type": fields["WARC-Type"],
            "uri": fields.get("WARC-Target-URI"),
            "refers_to": original and int(original.strip("<>").removeprefix(RECORD_ID)),
            "payload_digest": digest,
            "payload": None if original else payload,
        }
        at = end + 4 + length + 4


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content in batch.column("content"):
            rows, size = [], 0
            for row in parse_records(zlib.decompress(content.as_buffer(), wbits=31)):
                rows.append(row)
                size += len(row["payload"] or b"")
                if size > 8 << 20:
                    yield pa.RecordBatch.from_pylist(rows, schema=RECORD_SCHEMA)
                    rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema=RECORD_SCHEMA)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the archives under ``path``: one row per record, in the columns of RECORD_SCHEMA.

    A revisit record has a NULL payload; ``payload_sizes`` resolves it. A
    task holds the files of one input split at a time.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    return files.mapInArrow(
        _read_files,
        "record_id long, record_type string, uri string, refers_to long, payload_digest string, payload binary",
    )


def payload_sizes(records: DataFrame) -> DataFrame:
    """Add payload_bytes, the length of the full payload, and drop the payload.

    Revisit records take it from the response that they refer to.
    """
    rows = save(records.withColumn("own_bytes", F.length("payload").cast("long")).drop("payload"), "warc_records")
    responses = rows.where("record_type = 'response'").select(
        F.col("record_id").alias("refers_to"), F.col("own_bytes").alias("original_bytes")
    )
    return rows.join(responses, "refers_to", "left").select(
        "record_id", F.coalesce("own_bytes", "original_bytes").alias("payload_bytes"), "payload_digest", "record_type", "refers_to", "uri"
    )


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the table of web pages and return the index read back from the archives.

    One row per page: page_id, payload_bytes, payload_digest, record_type,
    refers_to (the page whose record keeps the payload) and uri.
    """
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    records = pages.select(
        F.col("page_id").alias("record_id"), F.col("url").alias("uri"), F.encode("html", "UTF-8").alias("payload")
    )
    path = run_folder(spark, "warc")
    write_archives(mark_revisits(records), path)
    return payload_sizes(read_archives(spark, path)).withColumnRenamed("record_id", "page_id")
