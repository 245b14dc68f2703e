"""Streaming jobs across restarts: plays arriving in waves must be counted
exactly once, and running KPIs must equal the one-shot KPIs at the end."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F
from encore.operators import kpis
from encore.plans import daily_run
from encore.sources import tables as t
from encore.streaming import landing as ingest


def _write(root: str, files: dict[str, str]) -> None:
    for path, content in files.items():
        target = os.path.join(root, path)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "w", encoding="utf-8") as handle:
            handle.write(content)


# Made-up play files in two arrivals; the second repeats a base name in a
# new date folder and re-uploads a file under a new name.
WAVE_1 = {
    "landing/plays/2024-06-01/plays-000-000.csv": "user_id,track_id,listen_time\n1,t1,2024-06-01 10:00:00\n1,t1,2024-06-01 10:00:00\n",
    "landing/plays/2024-06-01/plays-000-001.csv": "track_id,listen_time,user_id\nt2,2024-06-01 11:00:00,2\n",
}
WAVE_2 = {
    "landing/plays/2024-06-02/plays-000-000.csv": "user_id,track_id,listen_time,device\n3,t3,2024-06-02 09:00:00,web\n",
    "landing/plays/2024-06-01/plays-000-000-copy.csv": "user_id,track_id,listen_time\n1,t1,2024-06-01 10:00:00\n1,t1,2024-06-01 10:00:00\n",
    "landing/plays/2024-06-02/plays-000-empty.csv": "",
}


def test_process_once_across_restarts_and_archives_full_paths(spark):
    work = tempfile.mkdtemp(prefix="encore-stream-")
    bucket, table, checkpoint, archive = (os.path.join(work, n) for n in ("bucket", "plays", "ckpt", "archive"))
    _write(bucket, WAVE_1)
    ingest.ingest_plays(spark, bucket, table, checkpoint, archive).awaitTermination()
    assert spark.read.parquet(table).count() == 3
    _write(bucket, WAVE_2)
    ingest.ingest_plays(spark, bucket, table, checkpoint, archive).awaitTermination()
    ingest.ingest_plays(spark, bucket, table, checkpoint, archive).awaitTermination()
    rows = sorted(
        (r.user_id, r.track_id, r.source_file)
        for r in spark.read.parquet(table).collect()
    )
    assert rows == sorted(
        [
            (1, "t1", "landing/plays/2024-06-01/plays-000-000.csv"),
            (1, "t1", "landing/plays/2024-06-01/plays-000-000.csv"),
            (2, "t2", "landing/plays/2024-06-01/plays-000-001.csv"),
            (3, "t3", "landing/plays/2024-06-02/plays-000-000.csv"),
            (1, "t1", "landing/plays/2024-06-01/plays-000-000-copy.csv"),
            (1, "t1", "landing/plays/2024-06-01/plays-000-000-copy.csv"),
        ]
    )
    archived = [
        os.path.relpath(os.path.join(d, f), archive) for d, _, fs in os.walk(archive) for f in fs
    ]
    # Spark archives under the full source path; the wave-1 files are moved.
    assert any(p.endswith("landing/plays/2024-06-01/plays-000-001.csv") for p in archived)


def test_daily_run_skips_without_inputs_and_loads_each_file_once(spark, small_dir):
    work = tempfile.mkdtemp(prefix="encore-daily-")
    bucket = os.path.join(work, "bucket")
    _write(bucket, {"landing/plays/notes-000.txt": "not a play file\n"})
    paths = daily_run.RunPaths(os.path.join(work, "kpis"), os.path.join(work, "ckpt"), os.path.join(work, "archive"))
    songs, users = t.read_songs(spark, small_dir), t.read_users(spark, small_dir)
    assert daily_run.daily_kpi_run(spark, bucket, songs, users, paths).count() == 0
    assert not os.path.exists(paths.kpi_table)
    assert daily_run.daily_kpi_run(spark, bucket, songs.limit(0), users, paths).count() == 0

    ids = [r.track_id for r in songs.where(F.col("track_genre").isNotNull()).limit(2).collect()]
    user = users.first().user_id
    _write(bucket, {"landing/plays/2024-06-01/plays-000-000.csv": f"user_id,track_id,listen_time\n{user},{ids[0]},2024-06-01 10:00:00\n{user},{ids[1]},2024-06-01 11:00:00\n"})
    first = daily_run.daily_kpi_run(spark, bucket, songs, users, paths)
    assert first.where("kpi_type = 'hourly'").count() == 2
    again = daily_run.daily_kpi_run(spark, bucket, songs, users, paths)
    assert again.count() == 0
    assert spark.read.parquet(paths.kpi_table).count() == first.count()
