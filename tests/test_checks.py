"""Data checks and profiling on small made-up tables."""

from __future__ import annotations

import datetime as dt

from encore import schemas
from encore.operators import files, profile, quality

# Made-up plays: a NULL track, an unknown track, a NULL user, an unknown user,
# a padded track id, a late play, a repeat across a re-upload and a blank id.
PLAYS = [
    (1, "t1", "2024-06-01 10:00:00", "landing/plays/2024-06-01/a.csv"),
    (1, None, "2024-06-01 10:00:00", "landing/plays/2024-06-01/a.csv"),
    (1, "t9", "2024-06-01 10:00:00", "landing/plays/2024-06-01/a.csv"),
    (None, "t1", "2024-06-01 10:00:00", "landing/plays/2024-06-01/a.csv"),
    (7, "t1", "2024-06-01 10:00:00", "landing/plays/2024-06-01/a.csv"),
    (2, "t1 ", "2024-06-01 10:00:00", "landing/plays/2024-06-01/a.csv"),
    (2, "t1", "2024-05-29T23:30:00-02:00", "landing/plays/2024-06-03/b.csv"),
    (2, "t1", "2024-05-29T23:30:00-02:00", "landing/plays/2024-06-03/b-retry.csv"),
    (2, "  ", "not a time", "misc/c.csv"),
]
SONGS = [(1, "t1", "A", "x", "y", 1, 1000, "pop"), (2, "t1", "A", "x", "y", 1, 1000, "rock")]
USERS = [(1, "a", 1, "US", "x"), (2, "b", 2, "DE", "x"), (2, "b", 3, "de", "x"), (2, "b", 3, "de", "x")]


def frames(spark):
    return (
        spark.createDataFrame(PLAYS, schemas.STREAMS),
        spark.createDataFrame(SONGS, schemas.SONGS),
        spark.createDataFrame(USERS, schemas.USERS),
    )


def test_orphan_plays_give_the_first_reason(spark):
    plays, songs, users = frames(spark)
    got = sorted(((r.user_id, r.track_id, r.reason) for r in quality.orphan_plays(plays, songs, users).collect()), key=repr)
    assert got == sorted(
        [
            (1, None, "null_track"),
            (1, "t9", "unknown_track"),
            (None, "t1", "null_user"),
            (7, "t1", "unknown_user"),
            (2, "t1 ", "unknown_track"),
            (2, "  ", "unknown_track"),
        ],
        key=repr,
    )


def test_file_reconciliation_counts_fan_out(spark):
    plays, songs, users = frames(spark)
    got = {r.source_file: (r.plays, r.matched_plays, r.enriched_rows) for r in quality.file_reconciliation(plays, songs, users).collect()}
    # t1 has two catalogue rows and user 2 three user rows.
    assert got["landing/plays/2024-06-01/a.csv"] == (6, 1, 2)
    assert got["landing/plays/2024-06-03/b.csv"] == (1, 1, 6)


def test_late_and_duplicate_plays(spark):
    plays, _, _ = frames(spark)
    late = sorted((r.source_file, r.lag_days) for r in quality.late_plays(plays).collect())
    # 23:30 at -02:00 is 01:30 UTC on May 30, four days before the folder date.
    assert late == [("landing/plays/2024-06-03/b-retry.csv", 4), ("landing/plays/2024-06-03/b.csv", 4)]
    dups = {(r.user_id, r.track_id): (r.copies, r.files) for r in quality.duplicate_plays(plays).collect()}
    assert dups == {(2, "t1"): (2, 2)}


def test_quarantine_statuses(spark):
    plays, _, _ = frames(spark)
    got = [r.status for r in quality.plays_quarantine(plays).orderBy("source_file", "user_id", "track_id").collect()]
    assert sorted(got) == sorted(["ok", "null_track", "ok", "null_user", "ok", "ok", "ok", "ok", "null_track"])


def test_user_conflicts_and_catalogue_duplicates(spark):
    _, songs, users = frames(spark)
    conflicts = [tuple(r) for r in quality.user_conflicts(users).collect()]
    assert conflicts == [(2, 2, ["DE", "de"])]
    dups = [tuple(r) for r in quality.catalogue_duplicates(songs).collect()]
    assert dups == [("t1", 2, ["pop", "rock"])]


def test_profiles(spark):
    plays, songs, users = frames(spark)
    tables = {"streams": plays, "users": users}
    dup = {r.table_name: r.duplicate_count for r in profile.duplicate_count(tables).collect()}
    assert dup == {"streams": 0, "users": 1}
    nulls = {(r.table_name, r.column_name): r.null_count for r in profile.null_counts(tables).collect()}
    assert nulls[("streams", "track_id")] == 1 and nulls[("streams", "user_id")] == 1
    summary = {r.column_name: (r.position, r.data_type, r.non_null_count, r.row_count) for r in profile.table_summary({"users": users}).collect()}
    assert summary["user_age"] == (3, "BIGINT", 4, 4)
    tokens = spark.createDataFrame([("N/A",), (" N/A",), ("",), (None,), ("ok",)], "v STRING")
    report = [tuple(r) for r in profile.null_token_report({"t": tokens}).collect()]
    assert report == [("t", "v", 2, 1, 1)]


def test_archive_keys_flag_clashing_base_names(spark):
    objects = spark.createDataFrame(
        [
            ("landing/plays/2024-06-01/plays-000-000.csv", dt.datetime(2024, 6, 1)),
            ("landing/plays/2024-06-02/plays-000-000.csv", dt.datetime(2024, 6, 2)),
            ("notes.txt", dt.datetime(2024, 6, 2)),
        ],
        "path STRING, modified_at TIMESTAMP",
    )
    got = {r.path: (r.archive_key, r.clash_count) for r in files.archive_keys(objects).collect()}
    assert got["landing/plays/2024-06-01/plays-000-000.csv"] == ("archive/plays-000-000.csv", 2)
    assert got["notes.txt"] == ("archive/notes.txt", 1)
