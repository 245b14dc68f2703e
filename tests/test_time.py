"""Play time parsing on hand-made texts, including malformed ones."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from encore.functions.time import listen_hour, parse_listen_time

CASES = [
    ("2024-06-25 10:00:00", dt.datetime(2024, 6, 25, 10, 0, 0)),
    ("2024-06-25T10:00:00", dt.datetime(2024, 6, 25, 10, 0, 0)),
    ("2024-06-25T10:00:00Z", dt.datetime(2024, 6, 25, 10, 0, 0)),
    ("2024-06-25T10:00:00+02:00", dt.datetime(2024, 6, 25, 8, 0, 0)),
    ("2024-06-25T01:30:00+02:00", dt.datetime(2024, 6, 24, 23, 30, 0)),
    ("2024-06-29T19:09:50-05:00", dt.datetime(2024, 6, 30, 0, 9, 50)),
    ("2024-06-25 10:00:00.5", dt.datetime(2024, 6, 25, 10, 0, 0, 500000)),
    ("2024-06-25 10:00:00.123456", dt.datetime(2024, 6, 25, 10, 0, 0, 123456)),
    ("2024-06-25T10:00:00.250+01:00", dt.datetime(2024, 6, 25, 9, 0, 0, 250000)),
    ("  2024-06-25 10:00:00\t", dt.datetime(2024, 6, 25, 10, 0, 0)),
    ("2024-06-31 10:00:00", None),
    ("2024-02-30 10:00:00", None),
    ("2024-06-25 24:00:00", None),
    ("2024-06-25 10:60:00", None),
    ("2024-06-25 10:00:60", None),
    ("2024-06-25 10:00:00.1234567", None),
    ("2024-06-25 10:00", None),
    ("2024-06-1O 08:00:00", None),
    ("25/06/2024 21:14", None),
    ("unknown", None),
    ("0", None),
    ("", None),
    ("2024-06-25 10:00:00 +02:00", None),
    (None, None),
]


@pytest.fixture(scope="module")
def parsed(spark):
    df = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(CASES)], "i INT, listen_time STRING")
    ts = parse_listen_time("listen_time")
    rows = df.select("i", ts.alias("ts"), listen_hour(ts).alias("hour")).collect()
    return {r.i: (r.ts, r.hour) for r in rows}


@pytest.mark.parametrize("i", range(len(CASES)), ids=[repr(c[0]) for c in CASES])
def test_parse_listen_time(parsed, i):
    expected = CASES[i][1]
    assert parsed[i][0] == expected
    assert parsed[i][1] == (expected.hour if expected else None)


def test_parsed_type_is_timestamp_without_zone(spark):
    df = spark.createDataFrame([("2024-06-25 10:00:00",)], "listen_time STRING")
    assert df.select(parse_listen_time("listen_time")).schema[0].dataType.simpleString() == "timestamp_ntz"


def test_parse_does_not_depend_on_session_zone(spark):
    df = spark.createDataFrame([("2024-06-25T01:30:00+02:00",), ("2024-06-25 23:30:00",)], "listen_time STRING")
    results = []
    original = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "Asia/Tokyo", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append(
                [tuple(r) for r in df.select(parse_listen_time("listen_time"), F.hour(parse_listen_time("listen_time"))).collect()]
            )
    finally:
        spark.conf.set("spark.sql.session.timeZone", original)
    assert results[0] == results[1] == results[2]
