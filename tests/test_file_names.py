"""Play files of any name are read, once, and a retried run replaces its own rows. All files are made up for the tests."""

from __future__ import annotations

import pytest

from encore.plans import daily_run, loads
from encore.plans.daily_run import RunPaths
from encore.sources import landing
from encore.streaming.landing import ingest_plays

NAMES = ["b[1].csv", "b{x.csv", "_b.csv", ".c.csv", "a b+%41é.csv", "_deep/d.csv", "plain.csv"]


@pytest.fixture
def bucket(tmp_path):
    folder = tmp_path / "bucket/landing/plays/2024-06-03"
    for i, name in enumerate(NAMES):
        file = folder / name
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_text(f"track_id,user_id,listen_time\r\na,{i},2024-06-03 10:00:00\r\na,{i},2024-06-03 11:00:00")
    (folder / "_SUCCESS").write_text("")
    return str(tmp_path / "bucket")


def files(plays):
    return sorted((r.source_file.split("2024-06-03/")[1], r.user_id) for r in plays.collect())


WANT = sorted((name, i) for i, name in enumerate(NAMES) for _ in range(2))


def test_scans_read_files_of_any_name(spark, bucket):
    assert files(landing.scan_play_files(spark, bucket)) == WANT
    assert landing.landing_manifest(spark, bucket).count() == len(NAMES) + 1


def test_streams_read_files_of_any_name_once(spark, bucket, tmp_path):
    for _ in range(2):
        ingest_plays(spark, bucket, str(tmp_path / "plays"), str(tmp_path / "checkpoint")).awaitTermination()
        assert files(spark.read.parquet(str(tmp_path / "plays"))) == WANT


def test_a_run_that_fails_after_its_load_repeats_no_row(spark, bucket, tmp_path, monkeypatch):
    songs = spark.createDataFrame([(1, "a", "x", "y", "z", 5, 1000, "pop")], "id long, track_id string, artists string, album_name string, track_name string, popularity long, duration_ms long, track_genre string")
    users = spark.createDataFrame([(i, "n", 30, "DE", "") for i in range(9)], "user_id long, user_name string, user_age long, user_country string, created_at string")
    paths = RunPaths(str(tmp_path / "kpis"), str(tmp_path / "state"))
    load = daily_run.load_kpi_rows

    def load_then_fail(*args):
        load(*args)
        raise OSError("made up: lost after the load")

    monkeypatch.setattr(daily_run, "load_kpi_rows", load_then_fail)
    with pytest.raises(OSError):
        daily_run.daily_kpi_run(spark, bucket, songs, users, paths)
    monkeypatch.setattr(daily_run, "load_kpi_rows", load)
    daily_run.daily_kpi_run(spark, bucket, songs, users, paths)
    assert daily_run.daily_kpi_run(spark, bucket, songs, users, paths).count() == 0
    rows = loads.read_kpi_rows(spark, paths.kpi_table)
    assert len(rows.columns) == 10
    assert rows.where("kpi_type = 'genre'").agg({"listen_count": "sum"}).first()[0] == 2 * len(NAMES)
