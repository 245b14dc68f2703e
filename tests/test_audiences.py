"""Concurrent listeners, flows between tracks, suggestions and shared audiences on made-up plays."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from encore.operators import audience, concurrency, influence

PLAYS = "user_id long, track_id string, listen_time string"
DAY = datetime(2024, 6, 3)


def plays(spark, rows):
    return spark.createDataFrame([(u, t, at.isoformat(" ") if at else None) for u, t, at in rows], PLAYS)


def songs(spark, rows):
    return spark.createDataFrame(rows, "track_id string, duration_ms long, track_genre string")


def test_peaks_match_a_count_at_every_moment(spark):
    rng = random.Random(3)
    lengths = {"short": 40_000, "song": 200_000, "set": 5_400_000, "loop": 86_400_000}
    catalogue = [(t, ms, "pop") for t, ms in lengths.items()] + [("song", 1_000, "rock"), ("song", 90_000_000, "rock"), ("none", 0, "pop")]
    rows = [(rng.randint(1, 12), rng.choice(["short", "song", "song", "set", "none", "gone"]), DAY + timedelta(seconds=rng.randint(0, 30_000))) for _ in range(400)]
    rows += rows[:40] + [(5, "loop", DAY), (None, "set", DAY), (1, "set", None), (7, "set", DAY - timedelta(milliseconds=1))]
    spans = [(u, at, at + timedelta(milliseconds=lengths[t])) for u, t, at in rows if u and at and t in lengths]
    want = {}
    hours = {(s + timedelta(hours=i)).replace(minute=0, second=0, microsecond=0) for _, s, e in spans for i in range(26) if s + timedelta(hours=i - 1) < e}
    for moment in sorted({s for _, s, _ in spans} | hours):
        n = len({u for u, s, e in spans if s <= moment < e})
        hour = moment.replace(minute=0, second=0, microsecond=0)
        if n > want.get(hour, (0, None))[0]:
            want[hour] = (n, moment)
    got = concurrency.peak_concurrent_listeners(plays(spark, rows), songs(spark, catalogue)).collect()
    assert {r.hour_start: (r.peak_listeners, r.peak_at) for r in got} == want and len(got) == len(want)


def test_flow_equals_the_dense_solution(spark):
    rng = random.Random(9)
    rows = [(rng.randint(1, 9), rng.choice("abcdefGHéz"), DAY + timedelta(minutes=rng.randint(0, 3_000))) for _ in range(500)]
    rows += [(99, "alone", DAY), (98, "a", DAY), (98, "end", DAY + timedelta(minutes=30)), (98, "late", DAY + timedelta(minutes=61))]
    tracks = sorted({t for _, t, _ in rows})
    place = {t: i for i, t in enumerate(tracks)}
    moves = np.zeros((len(tracks), len(tracks)))
    for user in {u for u, _, _ in rows}:
        own = sorted((at, t.encode(), t) for u, t, at in rows if u == user)
        for (before, _, s), (at, _, t) in zip(own, own[1:]):
            if s != t and at - before <= timedelta(minutes=30):
                moves[place[s], place[t]] += 1
    counted = influence.next_plays(plays(spark, rows + rows[:50])).groupBy("source", "target").count().collect()
    assert {(r.source, r["target"]): r["count"] for r in counted} == {(tracks[i], tracks[j]): moves[i, j] for i, j in zip(*moves.nonzero())}

    out = moves.sum(1, keepdims=True)
    chances = np.where(out > 0, moves / np.maximum(out, 1), 1 / len(tracks))
    want = np.linalg.solve(np.eye(len(tracks)) - 0.85 * chances.T, np.full(len(tracks), 0.15 / len(tracks)))
    got = {r.track_id: r.score for r in influence.track_influence(plays(spark, rows)).collect()}
    np.testing.assert_allclose([got[t] for t in tracks], want, rtol=0.005)
    assert influence.track_influence(plays(spark, [])).count() == 0


def test_late_and_repeated_plays_extend_stored_audiences(spark, tmp_path):
    path = str(tmp_path / "audiences")
    catalogue = songs(spark, [("a", 1, "pop"), ("a", 1, "rock"), ("b", 1, "folk"), ("c", 1, None)])
    users = spark.createDataFrame([(i,) for i in range(1, 60)] * 2, "user_id long")
    first = plays(spark, [(i, "a", DAY) for i in range(1, 40)] + [(1, "c", DAY), (None, "b", DAY), (77, "b", DAY)])
    late = plays(spark, [(i, "b", DAY) for i in range(30, 60)] + [(5, "a", DAY), (5, "b", DAY + timedelta(days=9))])
    for load in (first, late, late):
        audience.add_daily_audiences(audience.daily_audiences(load, catalogue, users), path)
    stored = spark.read.schema(audience.SUMMARIES).parquet(path)
    overlap = lambda last: {tuple(r) for r in audience.genre_audience_overlap(stored, date(2024, 6, 3), last).collect()}
    assert overlap(date(2024, 6, 11)) == {("folk", "pop", 30, 39, 10), ("folk", "rock", 30, 39, 10), ("pop", "rock", 39, 39, 39)}
    assert ("folk", "pop", 31, 39, 11) in overlap(date(2024, 6, 12))


def test_large_audiences_are_estimated_closely(spark):
    users = spark.range(1, 120_001).withColumnRenamed("id", "user_id")
    heard = users.selectExpr("user_id", "IF(user_id <= 80000, 'a', 'b') AS track_id", "'2024-06-03 10:00:00' AS listen_time")
    both = users.where("user_id > 60000 AND user_id <= 80000").selectExpr("user_id", "'b' AS track_id", "'2024-06-04 10:00:00' AS listen_time")
    summaries = audience.daily_audiences(heard.union(both), songs(spark, [("a", 1, "pop"), ("b", 1, "rock")]), users)
    row = audience.genre_audience_overlap(summaries, date(2024, 6, 1), date(2024, 6, 30)).first()
    assert row.listeners_a == pytest.approx(80_000, rel=0.05) and row.listeners_b == pytest.approx(60_000, rel=0.05)
    assert row.shared_listeners == pytest.approx(20_000, abs=0.05 * 120_000)
