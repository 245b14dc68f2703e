"""Reloading a landing day replaces its rows, also when nothing is left of it."""

from __future__ import annotations

from encore import schemas
from encore.plans import loads


def test_reloaded_day_without_plays_loses_its_rows(spark, tmp_path):
    # Made-up plays of two days.
    songs = spark.createDataFrame([(1, "a", "x", "al", "t", 5, 1000, "pop")], schemas.SONGS)
    users = spark.createDataFrame([(1, "n", 30, "US", "c")], schemas.USERS)
    plays = spark.createDataFrame(
        [(1, "a", "2024-06-01 10:00:00", f"landing/plays/2024-06-0{day}/p.csv") for day in (1, 2)], schemas.STREAMS
    )
    target = str(tmp_path / "kpis")
    days = spark.sql("SELECT explode(array(DATE'2024-06-01', DATE'2024-06-02')) AS run_date")
    loads.load_daily_genre_kpis(loads.daily_genre_kpis_by_file_date(plays, songs, users), days, target)
    assert loads.read_daily_genre_kpis(spark, target).count() == 2

    nothing = loads.daily_genre_kpis_by_file_date(plays.limit(0), songs, users)
    loads.load_daily_genre_kpis(nothing, days.where("run_date = DATE'2024-06-02'"), target)
    left = loads.read_daily_genre_kpis(spark, target).collect()
    assert [str(r.run_date) for r in left] == ["2024-06-01"]
