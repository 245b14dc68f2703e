"""Crew-list API payloads: checks, one row per listed record, and sentences.

Bodies are JSON objects ``{"message", "number", "people": [{"craft", "name"}]}``.
Failed requests carry a NULL or non-object body, and some bodies are cut off;
those are reported, not raised. Parsing is JVM-side ``from_json``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAYLOAD_SCHEMA = "number INT, people ARRAY<STRUCT<craft: STRING, name: STRING>>"

# Sentence built per crew record, filled with name, craft and greeting, and
# the default greeting.
SENTENCE = "%s is currently in space flying on the %s! %s"
DEFAULT_GREETING = "Hello! :)"


def _is_object(body: F.Column) -> F.Column:
    """True when the body is a well-formed JSON object."""
    return F.coalesce(F.json_object_keys(body).isNotNull(), F.lit(False))


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Add ``parsed`` (body is a JSON object) and ``payload`` (its typed fields,
    NULL when not parsed)."""
    parsed = _is_object(F.col("body"))
    return payloads.withColumn("parsed", parsed).withColumn(
        "payload", F.when(parsed, F.from_json("body", PAYLOAD_SCHEMA))
    )


def json_records(payloads: DataFrame) -> DataFrame:
    """One row per element of each parsed body's ``people`` array, with its
    0-based position and the body's declared ``number``."""
    parsed = parse_payloads(payloads)
    return parsed.select(
        "request_id",
        F.col("payload.number").alias("number"),
        F.posexplode("payload.people").alias("position", "person"),
    ).select(
        "request_id",
        F.col("position").cast("int").alias("position"),
        "number",
        F.col("person.craft").alias("craft"),
        F.col("person.name").alias("name"),
    )


def format_records(records: DataFrame, greeting: str = DEFAULT_GREETING) -> DataFrame:
    """One sentence per crew record; NULL when its name or craft is missing."""
    line = F.when(
        F.col("name").isNotNull() & F.col("craft").isNotNull(),
        F.format_string(SENTENCE, "name", "craft", F.lit(greeting)),
    )
    return records.select("request_id", "position", line.alias("line"))


def payload_checks(payloads: DataFrame) -> DataFrame:
    """Per payload: parsed, declared count, listed records, and whether they agree."""
    parsed = parse_payloads(payloads)
    declared = F.col("payload.number")
    listed = F.when(
        F.col("payload.people").isNotNull(), F.size("payload.people")
    ).cast("int")
    return parsed.select(
        "request_id",
        "status_code",
        "parsed",
        declared.alias("declared"),
        listed.alias("listed"),
        F.coalesce(declared == listed, F.lit(False)).alias("consistent"),
    )
