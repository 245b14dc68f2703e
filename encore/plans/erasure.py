"""Erasing listeners on request from user records, plays and landing files.

Tables lose whole rows. Landing files are text that other systems have
written, so they lose only the listeners' records, and every other character
stays. A file is cut into records and put together again within its own row:
nothing is shuffled, however many files there are.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.session import run_folder
from encore.sinks.files import replace_table
from encore.sources import tables as t
from encore.sources.landing import header_names

log = logging.getLogger(__name__)

# One field, quoted or not. Quotes count only if they enclose the whole field, so a stray one cannot hide later records.
FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"(?=[,\r\n]|\z)|[^,\r\n]*+)'
# One record with its line ending; together, the matches are the whole text.
RECORD = rf"{FIELD}(?:,{FIELD})*+(?:\r\n|\r|\n|\z)"
LINE_END = r"[\r\n]+\z"
AROUND_NUMBER = r'^[\s"]+|[\s"]+\z'
ERASED_FILES = "path STRING, records_removed BIGINT, content STRING"


def _is_number_of(value: Column, user_ids: Sequence[int]) -> Column:
    """Whether text is one of the numbers, however written: ``42``, `` "42" ``, ``42.0``. Never NULL."""
    number = F.regexp_replace(value, AROUND_NUMBER, "").try_cast("decimal(38,18)")
    return F.coalesce(number.isin([Decimal(i) for i in user_ids]), F.lit(False))


def erase_from_rows(rows: DataFrame, user_ids: Sequence[int]) -> DataFrame:
    """``rows`` without those of the listeners; rows with a NULL user_id stay."""
    return rows.where(~F.coalesce(F.col("user_id").isin(list(user_ids)), F.lit(False)))


def erase_from_files(objects: DataFrame, user_ids: Sequence[int]) -> DataFrame:
    """Landing objects (path, content) without the listeners' records.

    Only objects whose path ends in ``.csv`` and whose header names user_id
    can change. Returns path, records_removed and content. Every record goes
    with its line ending; records without a user_id stay.
    """
    records = F.regexp_extract_all("content", F.lit(RECORD), F.lit(0))
    names = header_names(F.regexp_replace(F.get("records", F.lit(0)), LINE_END, ""))
    place = F.array_position(names, "user_id").cast("int")

    def others(place: Column) -> Column:
        def stays(record: Column, number: Column) -> Column:
            fields = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(f",({FIELD})"), F.lit(1))
            return (number == 0) | ~_is_number_of(F.get(fields, place - 1), user_ids)

        return F.when(place > 0, F.filter("records", stays))

    # As the variable of a lambda, the place is found once per file and not once per record.
    kept = F.get(F.transform(F.array(place), others), F.lit(0))
    cut = objects.select("path", "content", F.when(F.col("path").endswith(".csv"), records).alias("records"))
    cut = cut.withColumn("kept", kept)
    removed = F.coalesce(F.size("records") - F.size("kept"), F.lit(0)).cast("bigint")
    removed = F.when(F.col("kept").isNull(), F.lit(0).cast("bigint")).otherwise(removed)
    return cut.select(
        "path", removed.alias("records_removed"), F.coalesce(F.array_join("kept", ""), "content").alias("content")
    )


def erase_listeners(
    users: DataFrame, plays: DataFrame, objects: DataFrame, user_ids: Sequence[int], folder: str
) -> None:
    """Write ``users``, ``streams`` and ``landing_files`` without the listeners to ``folder``.

    What was written is read again, and an error raised if it still holds one
    of their records. The inputs stay as they are: put the new tables in their
    place once this has returned.
    """
    spark = users.sparkSession
    left = {}
    for name, rows in (("users", users), ("streams", plays)):
        replace_table(erase_from_rows(rows, user_ids), f"{folder}/{name}")
        written = spark.read.schema(rows.schema).parquet(f"{folder}/{name}")
        left[name] = written.where(F.col("user_id").isin(list(user_ids))).count()
    replace_table(erase_from_files(objects, user_ids), f"{folder}/landing_files")
    again = erase_from_files(spark.read.schema(ERASED_FILES).parquet(f"{folder}/landing_files"), user_ids)
    left["landing_files"] = again.agg(F.coalesce(F.sum("records_removed"), F.lit(0))).first()[0]
    log.info("records left after erasing %d listeners: %s", len(user_ids), left)
    if any(left.values()):
        raise RuntimeError(f"records of erased listeners are left: {left}")


def listener_erasure(spark: SparkSession, folder: str, user_ids: Sequence[int] = (42,)) -> DataFrame:
    """Erase listeners from all tables that hold them, and return the landing files without their records."""
    out = run_folder(spark, "listener_erasure")
    users, plays = t.read_users(spark, folder), t.read_streams(spark, folder)
    erase_listeners(users, plays, t.read_landing_files(spark, folder), user_ids, out)
    return spark.read.schema(ERASED_FILES).parquet(f"{out}/landing_files")
