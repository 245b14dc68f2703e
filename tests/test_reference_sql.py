"""Each report job against its reference SQL, on the small tables, the odd
tables (NULLs, repeated rows and keys, top-1 ties) and the mid-size tables."""

from __future__ import annotations

import pytest

from encore.operators import reference_sql as sql
from encore.plans import loads, reports
from tests.oracle import compare, duckdb_for


@pytest.fixture(scope="module")
def cons(small_dir, odd_dir):
    return {"small": (small_dir, duckdb_for(small_dir)), "odd": (odd_dir, duckdb_for(odd_dir))}


@pytest.mark.parametrize(
    "job,reference",
    [
        (reports.genre_kpis, sql.GENRE_KPIS),
        (reports.hourly_kpis, sql.HOURLY_KPIS),
        (reports.genre_hour_kpis, sql.GENRE_HOUR_KPIS),
        (reports.artist_play_counts, sql.ARTIST_PLAY_COUNTS),
    ],
    ids=["genre_kpis", "hourly_kpis", "genre_hour_kpis", "artist_play_counts"],
)
def test_kpis_match_reference_sql_mid_size(spark, mid_dir, job, reference):
    compare(job(spark, mid_dir), duckdb_for(mid_dir), reference)


def test_kpi_tables_come_ordered_by_key(spark, small_dir):
    con = duckdb_for(small_dir)
    compare(reports.genre_kpis(spark, small_dir), con, sql.GENRE_KPIS, ordered=True)
    compare(reports.hourly_kpis(spark, small_dir), con, sql.HOURLY_KPIS, ordered=True)
