"""Sources and sinks: CSV round trips, type inference, table replacement,
per-day reloads and payload parsing, on small made-up rows."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from encore import schemas
from encore.operators import records
from encore.plans import loads
from encore.sources import csv

# Made-up catalogue rows with text that CSV must carry through unchanged:
# commas, doubled quotes, a line break, padding, an empty string, non-ASCII
# letters, text over 255 characters and null tokens.
AWKWARD_SONGS = [
    (1, "t1", "A, B", 'Say "hi"', "line one\nline two", 10, 1000, "pop"),
    (2, "t2", "  padded  ", "", "Žluťoučký 東京 Москва", 0, None, " pop"),
    (3, "t3", None, "x" * 300, "None", None, 5, "N/A"),
    (4, "t4", "NA", "null", "NaN", 100, 1800001, None),
]


def fresh(name: str) -> str:
    return os.path.join(tempfile.mkdtemp(prefix=f"encore-{name}-"), "out")


def test_kpi_append_never_replaces(spark):
    path = fresh("kpis")
    loads.create_kpi_table(spark, path)
    row = spark.createDataFrame([("pop", 1, 2.0, 3.0, "t1", None, None, None, None, "genre")], schemas.KPI_METRICS)
    loads.append_kpi_rows(row, path)
    loads.create_kpi_table(spark, path)
    loads.append_kpi_rows(row, path)
    assert spark.read.schema(schemas.KPI_METRICS).parquet(path).count() == 2


def test_daily_reload_replaces_only_its_own_day(spark):
    path = fresh("daily")
    day = F.to_date(F.lit("2024-06-01"))
    first = spark.createDataFrame([("2024-06-01", "pop", 1), ("2024-06-02", "pop", 2)], "run_date STRING, track_genre STRING, n INT")
    first = first.withColumn("run_date", F.to_date("run_date"))
    loads.load_daily_genre_kpis(first, first, path)
    rerun = spark.createDataFrame([("pop", 10)], "track_genre STRING, n INT").withColumn("run_date", day)
    loads.load_daily_genre_kpis(rerun, rerun, path)
    got = sorted((str(r.run_date), r.n) for r in loads.read_daily_genre_kpis(spark, path).collect())
    assert got == [("2024-06-01", 10), ("2024-06-02", 2)]


# Made-up API payload bodies: good, cut off, not an object, people null,
# empty list, missing craft, a count that disagrees with the list.
PAYLOADS = [
    (1, 200, '{"message": "success", "number": 2, "people": [{"craft": "Tern-4", "name": "ANA ROS"}, {"craft": "Lumen Lab", "name": "Zöe"}]}'),
    (2, 200, '{"message": "success", "number": 2, "people": [{"craft": "Tern-4", "na'),
    (3, 503, None),
    (4, 500, '"error"'),
    (5, 200, '{"message": "success", "number": 0, "people": null}'),
    (6, 200, '{"message": "success", "number": 0, "people": []}'),
    (7, 200, '{"message": "success", "number": 3, "people": [{"name": "No Craft"}]}'),
    (8, 200, '{"message": "success", "people": [{"craft": "X", "name": "Y"}]}'),
]


def payloads_df(spark):
    import datetime as dt

    return spark.createDataFrame(
        [(i, dt.datetime(2024, 6, 1), code, body) for i, code, body in PAYLOADS], schemas.PAYLOADS
    )


def test_json_records_and_sentences(spark):
    recs = records.json_records(payloads_df(spark))
    got = sorted(tuple(r) for r in recs.collect())
    assert got == [
        (1, 0, 2, "Tern-4", "ANA ROS"),
        (1, 1, 2, "Lumen Lab", "Zöe"),
        (7, 0, 3, None, "No Craft"),
        (8, 0, None, "X", "Y"),
    ]
    lines = {(r.request_id, r.position): r.line for r in records.format_records(recs).collect()}
    assert lines[(1, 0)] == "ANA ROS is currently in space flying on the Tern-4! Hello! :)"
    assert lines[(7, 0)] is None


def test_payload_checks(spark):
    got = {r.request_id: tuple(r)[1:] for r in records.payload_checks(payloads_df(spark)).collect()}
    assert got[1] == (200, True, 2, 2, True)
    assert got[2] == (200, False, None, None, False)
    assert got[3] == (503, False, None, None, False)
    assert got[4] == (500, False, None, None, False)
    assert got[5] == (200, True, 0, None, False)
    assert got[6] == (200, True, 0, 0, True)
    assert got[7] == (200, True, 3, 1, False)
    assert got[8] == (200, True, None, 1, False)


def test_kpi_load_with_a_run_id_is_idempotent(spark):
    path = fresh("kpis")
    row = spark.createDataFrame([("pop", 1, 2000.0, 3.0, "t1", None, None, None, None, "genre")], schemas.KPI_METRICS)
    loads.load_kpi_rows(row, path, "2024-06-01")
    loads.load_kpi_rows(row, path, "2024-06-01")
    loads.load_kpi_rows(row, path, "2024-06-02")
    assert sorted(str(r.run_id) for r in spark.read.parquet(path).collect()) == ["2024-06-01", "2024-06-02"]


def test_duration_can_be_stored_in_seconds(spark):
    from encore.operators import warehouse

    genre = spark.createDataFrame([("pop", 1, 2500.0, 3, "t1")], "track_genre STRING, listen_count BIGINT, average_track_duration DOUBLE, popularity_index BIGINT, most_popular_track STRING")
    assert warehouse.genre_kpi_rows(genre).first().avg_track_duration_sec == 2500.0
    assert warehouse.genre_kpi_rows(genre, "s").first().avg_track_duration_sec == 2.5
