"""The command line lists the jobs and writes a job's result."""

from __future__ import annotations

import os
import tempfile

from encore.__main__ import jobs, main


def test_main_writes_parquet(spark, small_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="encore-cli-"), "genre")
    main(["genre_kpis", small_dir, "--out", out])
    written = spark.read.parquet(out)
    assert written.columns == [
        "track_genre", "listen_count", "average_track_duration", "popularity_index", "most_popular_track"
    ]
    assert written.count() > 0
