"""KPIs on a small made-up service: a track listed under two genres, quotes
and null tokens in names, a two-artist string, a song with no genre, a
repeated play, a second day, an unknown track and user, a missing time,
an offset time and ties for the most played value."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from encore import schemas
from encore.operators import cleaning, ranking, warehouse

# Made-up users; user 4 plays nothing, user 2 is listed twice with two countries.
USERS = [
    (1, "Ada", 31, "GH", "2024-01-05"),
    (2, "Ben", 24, "US", "2024-02-11"),
    (2, "Ben", 24, "us", "2024-02-11"),
    (3, "Cy", 45, "DE", "2024-03-20"),
    (4, "Di", 19, "US", "2024-04-02"),
    (None, "Nobody", None, None, None),
]

# Made-up catalogue; t1 has two genres, t5 none, t6 is never played.
SONGS = [
    (0, "t1", "A", "Alb1", "One", 80, 200000, "pop"),
    (1, "t2", "B", "Alb2", 'Two, "live"', 90, 100000, "pop"),
    (2, "t1", "A", "Alb1", "One", 80, 200000, "rock"),
    (3, "t3", "A;B", "Alb3", "Three", 10, 300000, "rock"),
    (4, "t4", None, "N/A", "None", None, None, "jazz"),
    (5, "t5", "C", "Alb5", "Five", 70, 120000, None),
    (6, "t6", "D", "Alb6", "Six", 99, 180000, "folk"),
    (7, None, "E", "Alb7", "Seven", 1, 1000, "pop"),
]

# Made-up plays.
PLAYS = [
    (1, "t1", "2024-06-25 10:05:00", "f1"),
    (2, "t1", "2024-06-25 10:15:00", "f1"),
    (1, "t2", "2024-06-25 10:30:00", "f1"),
    (3, "t3", "2024-06-25 11:00:00", "f1"),
    (3, "t3", "2024-06-25 11:00:00", "f2"),
    (2, "t5", "2024-06-26 10:45:00", "f2"),
    (1, "t4", "2024-06-26T01:59:59+02:00", "f2"),
    (1, "t9", "2024-06-25 12:00:00", "f3"),
    (9, "t1", "2024-06-25 12:00:00", "f3"),
    (2, "t2", None, "f3"),
    (None, "t2", "2024-06-25 12:00:00", "f3"),
    (1, None, "2024-06-25 12:00:00", "f3"),
    (3, "t1 ", "2024-06-25 12:00:00", "f3"),
]


def test_most_played_ties_go_to_the_smaller_value(spark):
    counts = spark.createDataFrame(
        [("g", "ab", 2), ("g", "Ab", 2), ("g", "b", 1), ("h", None, 5), ("h", "z", 1)],
        "k STRING, v STRING, n BIGINT",
    )
    got = {r.k: (r.v, r.c) for r in ranking.top_value(counts.where(F.col("v").isNotNull()), ["k"], "v", count_out="c").collect()}
    assert got == {"g": ("Ab", 2), "h": ("z", 1)}


def test_nulled_tokens_are_filled_with_placeholders(spark):
    songs = cleaning.fill_missing(cleaning.nullify_text_tokens(spark.createDataFrame(SONGS, schemas.SONGS)))
    row = songs.where(F.col("id") == 4).first()
    assert (row.artists, row.album_name, row.track_name) == ("Unknown Artist", "Unknown Album", "Unknown Track")


def test_warehouse_rows_refuse_counts_beyond_int(spark):
    too_big = spark.createDataFrame([("pop", 2**31, 1.0, 5, "t1")], "track_genre STRING, listen_count BIGINT, average_track_duration DOUBLE, popularity_index BIGINT, most_popular_track STRING")
    with pytest.raises(Exception, match="does not fit INT"):
        warehouse.genre_kpi_rows(too_big).collect()


def test_report_plans_parse_play_times_once_and_read_few_columns(spark, small_dir):
    from encore.plans import reports

    for job in (reports.hourly_kpis, reports.daily_hourly_kpis, reports.genre_hour_kpis, reports.daily_genre_kpis):
        buffer = io.StringIO()
        with contextlib.redirect_stdout(buffer):
            job(spark, small_dir).explain()
        plan = buffer.getvalue()
        assert plan.count("RLIKE") == 1, job.__name__
        scans = [line for line in plan.splitlines() if "streams.parquet" in line]
        assert scans and all("source_file" not in line for line in scans), job.__name__


def test_genre_kpis_read_only_keys_of_the_plays(spark, small_dir):
    from encore.plans import reports

    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        reports.genre_kpis(spark, small_dir).explain()
    scans = [line for line in buffer.getvalue().splitlines() if "streams.parquet" in line]
    assert scans and all("listen_time" not in line and "source_file" not in line for line in scans)
