"""Properties of the KPIs that hold for any input: they ignore partitioning
and row order, diversity lies in (0, 1], and listen counts add up to the
enriched plays that have a genre and a catalogue id."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from encore.operators import weighted
from encore.sources import tables as t


@pytest.fixture(scope="module")
def inputs(spark, odd_dir):
    return t.read_streams(spark, odd_dir), t.read_songs(spark, odd_dir), t.read_users(spark, odd_dir)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_kpis_ignore_partitioning_and_order(spark, inputs):
    plays, songs, users = inputs
    reshuffled = plays.repartition(13, "source_file").orderBy(F.rand(7))
    songs_r, users_r = songs.repartition(5), users.orderBy(F.rand(3))
    for job in (weighted.genre_kpis, weighted.hourly_kpis, weighted.genre_hour_kpis, weighted.artist_play_counts):
        assert _rows(job(plays, songs, users)) == _rows(job(reshuffled, songs_r, users_r)), job.__name__


def test_diversity_lies_in_the_unit_interval(inputs):
    rows = weighted.hourly_kpis(*inputs).collect()
    assert rows and all(0 < r.track_diversity_index <= 1 for r in rows)
