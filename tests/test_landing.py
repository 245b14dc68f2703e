"""Landing play files: header binding over objects and over real files,
checked against a plain-Python reading of the same made-up files."""

from __future__ import annotations

import csv
import io
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from encore.sources import landing

# Made-up landing objects covering the layouts uploads use: reordered
# header, extra column, quoted fields, byte-order mark, CRLF, NA values,
# missing final newline, a repeated last line, empty and header-only files.
OBJECTS = {
    "landing/plays/2024-06-01/plays-000-000.csv": "user_id,track_id,listen_time\n1,t1,2024-06-01 10:00:00\n2,t2,2024-06-01 11:00:00\n",
    "landing/plays/2024-06-01/plays-000-001.csv": "track_id,listen_time,user_id\nt3,2024-06-01 12:00:00,3\nt1,,NA\n",
    "landing/plays/2024-06-02/plays-000-000.csv": "user_id,track_id,listen_time,device\n4,t4,2024-06-02 09:00:00,web\n5,t5,2024-06-02 09:30:00,\n",
    "landing/plays/2024-06-02/plays-000-001.csv": '"user_id","track_id","listen_time"\n"6","t, six","2024-06-02 10:00:00"\n"7","t ""7""","NA"\n',
    "landing/plays/2024-06-03/plays-000-000.csv": "\ufeffuser_id,track_id,listen_time\r\n8,t8,2024-06-03 08:00:00\r\n9,t9,2024-06-03 09:00:00\r\n",
    "landing/plays/2024-06-03/plays-000-001.csv": "user_id,track_id,listen_time\n10,t10,2024-06-03 10:00:00\n10,t10,2024-06-03 10:00:00",
    "landing/plays/2024-06-04/plays-000-empty.csv": "",
    "landing/plays/2024-06-04/plays-000-header-only.csv": "user_id,track_id,listen_time\n",
    "landing/plays/2024-06-04/_SUCCESS-000": "",
    "landing/plays/notes-000.txt": "uploaded by the nightly sync\n",
    "archive/landing/plays/2024-05-31/plays-000-000.csv": "user_id,track_id,listen_time\n99,t99,2024-05-31 10:00:00\n",
}


def expected_rows(select):
    """Plain-Python reading: each file by its own header."""
    rows = []
    for path, content in OBJECTS.items():
        if not select(path) or not content:
            continue
        text = content.lstrip("\ufeff")
        reader = csv.reader(io.StringIO(text))
        lines = [r for r in reader]
        header = [h.strip() for h in lines[0]]
        for fields in lines[1:]:
            if not fields:
                continue
            rec = dict(zip(header, fields))

            def get(name):
                value = rec.get(name)
                return None if value in (None, "", "NA") else value

            user = get("user_id")
            rows.append((int(user) if user is not None else None, get("track_id"), get("listen_time"), get("device"), path))
    return sorted(rows, key=repr)


def is_play(path):
    return path.startswith("landing/plays/") and path.endswith(".csv")


@pytest.fixture(scope="module")
def objects(spark):
    return spark.createDataFrame(list(OBJECTS.items()), "path STRING, content STRING")


@pytest.fixture(scope="module")
def bucket():
    root = tempfile.mkdtemp(prefix="encore-bucket-")
    for path, content in OBJECTS.items():
        target = os.path.join(root, path)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "wb") as handle:
            handle.write(content.encode("utf-8"))
    return root


def test_objects_are_bound_by_their_own_header(objects):
    got = sorted((tuple(r) for r in landing.scan_play_objects(objects).collect()), key=repr)
    assert got == expected_rows(is_play)


def test_files_are_bound_by_their_own_header(spark, bucket):
    got = sorted((tuple(r) for r in landing.scan_play_files(spark, bucket).collect()), key=repr)
    assert got == expected_rows(is_play)


def test_files_split_across_many_partitions_keep_one_header_each(spark, bucket):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        got = sorted((tuple(r) for r in landing.scan_play_files(spark, bucket).collect()), key=repr)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert got == expected_rows(is_play)


def test_file_selection_by_path(spark, bucket):
    select = F.col("path").endswith(".csv") & ~F.col("path").startswith("archive/")
    got = sorted((tuple(r) for r in landing.scan_play_files(spark, bucket, select).collect()), key=repr)
    assert got == expected_rows(lambda p: p.endswith(".csv") and not p.startswith("archive/"))


def test_manifest_lists_every_object(spark, bucket):
    rows = {r.path: r.length for r in landing.landing_manifest(spark, bucket).collect()}
    assert rows == {p: len(c.encode("utf-8")) for p, c in OBJECTS.items()}


def test_header_groups(objects):
    got = {r.header: (r.file_count, r.row_count, r.first_path) for r in landing.header_groups(*landing.object_lines(objects)).collect()}
    assert got == {
        "user_id,track_id,listen_time": (5, 8, "landing/plays/2024-06-01/plays-000-000.csv"),
        "track_id,listen_time,user_id": (1, 2, "landing/plays/2024-06-01/plays-000-001.csv"),
        "user_id,track_id,listen_time,device": (1, 2, "landing/plays/2024-06-02/plays-000-000.csv"),
    }


def test_play_files_profile(objects):
    got = {r.path: tuple(r)[1:] for r in landing.play_files_profile(*landing.object_lines(objects)).collect()}
    assert got["landing/plays/2024-06-01/plays-000-001.csv"] == ("track_id,listen_time,user_id", 2, 1, 0, 1, 0)
    assert got["landing/plays/2024-06-02/plays-000-001.csv"] == ("user_id,track_id,listen_time", 2, 0, 0, 1, 0)
    assert got["landing/plays/2024-06-03/plays-000-001.csv"] == ("user_id,track_id,listen_time", 2, 0, 0, 0, 1)
    assert got["landing/plays/2024-06-04/plays-000-empty.csv"] == (None, 0, None, None, None, 0)
    assert got["landing/plays/2024-06-04/plays-000-header-only.csv"] == ("user_id,track_id,listen_time", 0, 0, 0, 0, 0)
    assert "landing/plays/notes-000.txt" not in got
    assert "archive/landing/plays/2024-05-31/plays-000-000.csv" not in got


def test_repeated_lines_compare_unquoted_fields(spark):
    # Made-up file: the same play spelled with and without quotes, and once more
    # with an empty trailing field.
    content = 'user_id,track_id,listen_time\n1,t1,2024-06-01 10:00:00\n"1","t1","2024-06-01 10:00:00"\n2,t2,\n"2","t2",""\n'
    objects = spark.createDataFrame([("landing/plays/2024-06-01/p.csv", content)], "path STRING, content STRING")
    row = landing.play_files_profile(*landing.object_lines(objects)).first()
    assert (row.row_count, row.repeated_rows, row.missing_listen_time) == (4, 2, 2)
