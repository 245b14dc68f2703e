"""Loading landing files into the clean plays table: repeats, late files, failures. All files are made up for the tests."""

from __future__ import annotations

from datetime import datetime

import pytest

from encore.plans import plays_load
from encore.plans.plays_load import PlaysTable, load_plays

FIRST = {
    "landing/plays/2024-06-03/b.csv": "user_id,track_id,listen_time\n1,a,2024-06-03 10:00:00\n1,a,2024-06-03 10:00:00\n2,b,2024-06-02 23:59:59\n,zz,unknown\n",
    "landing/plays/2024-06-03/_a.csv": '﻿listen_time,"track_id",user_id\r\n2024-06-03T12:00:00+02:00,a,1\r\nsoon,a,2\r\n2024-06-03 10:00:00,NA,2\r\n2024-06-03 10:00:00,a,\r\n2024-06-03 10:00:00,"a",9\r\n',
    "landing/plays/2024-06-03/empty.csv": "",
    "archive/landing/plays/2024-06-01/c.csv": "user_id,track_id,listen_time\n1,a,2024-06-01 10:00:00\n",
}
LATER = {"landing/plays/2024-06-04/a-retry.csv": "user_id,track_id,listen_time\n1,a,2024-06-03 10:00:00\n2,a,2024-06-04 08:00:00"}
PLAY_1A, PLAY_2B = (1, "a", datetime(2024, 6, 3, 10)), (2, "b", datetime(2024, 6, 2, 23, 59, 59))


@pytest.fixture
def inputs(spark):
    songs = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "track_id string")
    users = spark.createDataFrame([(1,), (2,), (2,)], "user_id long")
    return songs, users


def objects(spark, files):
    return spark.createDataFrame(list(files.items()), "path string, content string")


def rows(table):
    return {tuple(r)[:3]: tuple(r)[3:] for r in table.plays().collect()}


def test_each_file_counts_once_and_each_line_somewhere(spark, inputs, tmp_path):
    table = PlaysTable(spark, str(tmp_path / "plays"))
    assert rows(table) == {}
    assert load_plays(objects(spark, FIRST), *inputs, table) == 9
    first = {PLAY_1A: (3, "landing/plays/2024-06-03/_a.csv"), PLAY_2B: (1, "landing/plays/2024-06-03/b.csv")}
    assert rows(table) == first
    aside = sorted((r.path.split("/")[-1], r.reason) for r in table.quarantine().collect())
    assert aside == [*[("_a.csv", r) for r in ("bad_time", "null_track", "null_user", "unknown_user")], ("b.csv", "unknown_track")]

    assert load_plays(objects(spark, FIRST), *inputs, table) == 0
    assert rows(table) == first and table.quarantine().count() == 5
    # A late repeat adds a copy; the day before, which it does not touch, stays as it is.
    assert load_plays(objects(spark, FIRST | LATER), *inputs, table) == 2
    later = {PLAY_1A: (4, first[PLAY_1A][1]), PLAY_2B: first[PLAY_2B], (2, "a", datetime(2024, 6, 4, 8)): (1, next(iter(LATER)))}
    assert rows(table) == later


def test_a_failed_load_is_repeated_without_counting_twice(spark, inputs, tmp_path, monkeypatch):
    table = PlaysTable(spark, str(tmp_path / "plays"))
    load_plays(objects(spark, LATER), *inputs, table)
    before = rows(table)
    publish = plays_load.overwrite_partitions

    def fail(*_):
        raise OSError("made up: storage is gone")

    monkeypatch.setattr(plays_load, "overwrite_partitions", fail)
    with pytest.raises(OSError):
        load_plays(objects(spark, FIRST), *inputs, table)
    assert rows(table) == before and table.quarantine().count() == 0
    monkeypatch.setattr(plays_load, "overwrite_partitions", publish)
    load_plays(objects(spark, FIRST), *inputs, table)
    assert rows(table)[PLAY_1A][0] == 4 and table.quarantine().count() == 5


def test_lost_lines_fail_the_load(spark, inputs, tmp_path, monkeypatch):
    table = PlaysTable(spark, str(tmp_path / "plays"))
    check = plays_load.check_lines
    monkeypatch.setattr(plays_load, "check_lines", lambda *a: check(*a).where("reason IS NULL OR reason <> 'bad_time'"))
    with pytest.raises(RuntimeError, match="9 lines were read, but 4 are in plays and 4 in quarantine"):
        load_plays(objects(spark, FIRST), *inputs, table)
    assert rows(table) == {}
