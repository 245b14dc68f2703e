"""Play files that arrive late, empty, nested or oddly named, and tables in many parts.

All file contents here are made up for the tests.
"""

from __future__ import annotations

import os
import time

import pytest
from pyspark.sql import functions as F

from encore.plans import daily_run
from encore.plans.reports import genre_kpis
from encore.sources import tables
from encore.sources.landing import parse_fields
from encore.streaming.landing import ingest_plays

HEADER = "user_id,track_id,listen_time\n"


def put(root, name, text, days_old=0):
    path = root / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text)
    stamp = time.time() - 86400 * days_old
    os.utime(path, (stamp, stamp))


def test_every_play_file_is_read_once(spark, tmp_path):
    names = ["top.csv", "2024-06-01/plays.csv", "2024-06-01/eu/plays.csv", "2024-06-02/my file+1.csv"]
    for i, name in enumerate(names):
        put(tmp_path / "bucket/landing/plays", name, f"{HEADER}{i},t,2024-06-01 10:00:00\n", days_old=10 * (i == 1))
    for _ in range(2):
        table, state = str(tmp_path / "plays"), str(tmp_path / "state")
        ingest_plays(spark, str(tmp_path / "bucket"), table, state).awaitTermination()
    rows = spark.read.parquet(table).collect()
    assert sorted((r.user_id, r.source_file) for r in rows) == [(i, f"landing/plays/{n}") for i, n in enumerate(names)]


def test_days_without_rows_do_not_stop_later_runs(spark, small_dir, tmp_path):
    songs, users = tables.read_songs(spark, small_dir), tables.read_users(spark, small_dir)
    track = songs.where("track_id IS NOT NULL AND track_genre IS NOT NULL").first().track_id
    user = users.first().user_id
    good = f"{HEADER}{user},{track},2024-06-01 10:00:00\n"
    days = [good, HEADER, f"{HEADER}{user},unknown,2024-06-01 10:00:00\n", good]
    paths = daily_run.RunPaths(kpi_table=str(tmp_path / "kpis"), checkpoint=str(tmp_path / "state"))
    counts = []
    for i, text in enumerate(days):
        put(tmp_path / "bucket/landing/plays", f"2024-06-0{i + 1}/plays.csv", text)
        counts.append(daily_run.daily_kpi_run(spark, str(tmp_path / "bucket"), songs, users, paths).count())
    assert counts[0] == counts[3] > 0 and counts[1] == counts[2] == 0


def test_quoted_and_plain_lines_have_the_same_fields(spark):
    fields = [f"f{i}" for i in range(12)] + [""]
    lines = [(",".join(fields),), (",".join(f'"{f}"' for f in fields),), ('a,"b,""c""",',)]
    got = [r[0] for r in spark.createDataFrame(lines, "text string").select(parse_fields(F.col("text"))).collect()]
    assert got == [fields, fields, ["a", 'b,"c"', ""]]


def test_a_backlog_of_files_is_loaded_in_few_rounds(spark, tmp_path):
    songs = spark.createDataFrame([(1, "t", "a", "pop", 1, 1)], "id long, track_id string, artists string, track_genre string, duration_ms long, popularity long")
    users = spark.createDataFrame([(i,) for i in range(7)], "user_id long")
    for i in range(7):  # the file of user 6 is the oldest
        put(tmp_path / "bucket/landing/plays", f"2024-06-01/plays-{i}.csv", HEADER + f"{i},t,2024-06-01 1{i}:00:00\n", days_old=i)
    put(tmp_path / "bucket/landing/plays", "2024-06-01/empty.csv", "", days_old=2.5)
    table, state = str(tmp_path / "kpis"), str(tmp_path / "state")
    daily_run.incremental_kpi_load(spark, str(tmp_path / "bucket"), songs, users, table, state, files_per_batch=2)
    rows = spark.read.parquet(table).collect()
    hours = sorted((r.batch_id, r.stream_hour) for r in rows if r.kpi_type == "hourly")
    assert hours == [(0, 15), (0, 16), (1, 13), (1, 14), (2, 12), (3, 10), (3, 11)]
    assert sorted((r.batch_id, r.listen_count) for r in rows if r.kpi_type == "genre") == [(0, 2), (1, 2), (2, 1), (3, 2)]
    assert len([f for f in os.listdir(f"{state}/source/commits") if f.isdigit()]) == 1
