"""Erasing listeners from tables and landing files. All files and ids are made up for the tests."""

from __future__ import annotations

import pytest

from encore.plans import erasure
from encore.sources import tables as t

HEAD = "user_id,track_id,listen_time\n"
# Path, content, what is left of it, and the number of records removed.
FILES = [
    ("a.csv", HEAD + "42,a,x\n420,a,x\n142,b,x\n,c,x\n42,a,x\n", HEAD + "420,a,x\n142,b,x\n,c,x\n", 2),
    ("spellings.csv", HEAD + '"42",a,x\n 42,b,x\n42.0,c,x\n 042 ,d,x\n42.5,e,x\nNA,f,x\n', HEAD + "42.5,e,x\nNA,f,x\n", 4),
    ("archive/crlf.csv", '﻿"track_id","user_id"\r\n"a","42"\r\n"b","7"\r\n"c","42"', '﻿"track_id","user_id"\r\n"b","7"\r\n', 2),
    ("other_field.csv", "track_id,listen_time,user_id\n42,x,7\nb,x,42\n", "track_id,listen_time,user_id\n42,x,7\n", 1),
    ("comma.csv", 'track_id,user_id\n"a,42",7\n"a ""b"", c",42\n', 'track_id,user_id\n"a,42",7\n', 1),
    ("line_break.csv", 'track_id,user_id\n"a\n42,42",7\n"a\nb",42\nc,8\n', 'track_id,user_id\n"a\n42,42",7\nc,8\n', 1),
    ("stray_quote.csv", 'track_id,user_id\n"a,7\nb"c,42\n"d,42\ne,9\n', 'track_id,user_id\n"a,7\ne,9\n', 2),
    ("short.csv", "track_id,user_id\na\n\nb,42\n", "track_id,user_id\na\n\n", 1),
    ("no_user.csv", "track_id,device\n42,42\n", "track_id,device\n42,42\n", 0),
    ("notes.txt", HEAD + "42,a,x\n", HEAD + "42,a,x\n", 0),
    ("head_only.csv", "user_id", "user_id", 0),
    ("empty.csv", "", "", 0),
    ("null.csv", None, None, 0),
]


def test_only_the_listeners_records_leave_the_files(spark):
    objects = spark.createDataFrame([f[:2] for f in FILES], "path string, content string")
    erased = erasure.erase_from_files(objects, [42])
    assert {r.path: (r.content, r.records_removed) for r in erased.collect()} == {f[0]: f[2:] for f in FILES}
    assert erasure.erase_from_files(erased, [42]).where("records_removed <> 0").isEmpty()


def test_large_files_and_several_listeners(spark):
    lines = [f"{i % 50},t{i},2024-06-01 10:00:00\n" for i in range(200_000)]
    objects = spark.createDataFrame([("big.csv", HEAD + "".join(lines))], "path string, content string")
    row = erasure.erase_from_files(objects, [42, 7]).first()
    assert row.records_removed == 8_000
    assert row.content == HEAD + "".join(x for i, x in enumerate(lines) if i % 50 not in (42, 7))


def test_tables_lose_the_listener_and_nothing_else(spark, odd_dir, tmp_path):
    users, plays, files = t.read_users(spark, odd_dir), t.read_streams(spark, odd_dir), t.read_landing_files(spark, odd_dir)
    erasure.erase_listeners(users, plays, files, [42], str(tmp_path))
    for name, before in (("users", users), ("streams", plays)):
        after = spark.read.parquet(f"{tmp_path}/{name}")
        assert before.exceptAll(after).where("user_id IS NULL OR user_id <> 42").isEmpty()
        assert after.exceptAll(before).isEmpty() and after.where("user_id = 42").isEmpty()


def test_records_left_behind_fail_the_job(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(erasure, "erase_from_rows", lambda rows, _: rows)
    tables = (t.read_users(spark, small_dir), t.read_streams(spark, small_dir), t.read_landing_files(spark, small_dir))
    with pytest.raises(RuntimeError, match="are left"):
        erasure.erase_listeners(*tables, [42], str(tmp_path))
