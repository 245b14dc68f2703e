"""Frequent track sequences against a plain enumeration of every listener's plays."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime, timedelta

from encore import schemas
from encore.operators.sequences import frequent_sequences


def enumerate_sequences(rows, least):
    histories = defaultdict(set)
    for user, track, time, _ in rows:
        if user is not None and track is not None and time != "unknown":
            histories[user].add((datetime.fromisoformat(time), track))
    users, times = defaultdict(set), defaultdict(int)
    for user, history in histories.items():
        plays = sorted(history)
        for start in range(len(plays)):
            for end in range(start + 1, len(plays)):
                if plays[end][0] - plays[end - 1][0] > timedelta(minutes=30):
                    break
                tracks = tuple(track for _, track in plays[start : end + 1])
                users[tracks].add(user)
                times[tracks] += 1
    return {k: (len(k), len(v), times[k]) for k, v in users.items() if len(v) >= least}


def found(rows):
    return {tuple(r.tracks): (r.length, r.listeners, r.times) for r in rows.collect()}


def test_sequences_equal_enumeration(spark):
    # Made-up plays: few tracks and pauses around 30 minutes, ties, repeated rows, and one heavy listener.
    rng = random.Random(5)
    rows = []
    for user in [1] * 12 + list(range(2, 14)):
        at = datetime(2024, 6, 1) + timedelta(minutes=rng.randrange(3000))
        for _ in range(12):
            rows.append((user, rng.choice("aaabcd"), str(at), "f"))
            at += timedelta(minutes=rng.choice([0, 3, 29, 30, 31]))
    rows += [*rows[:20], (None, "a", "2024-06-01 10:00:00", "f"), (3, None, "2024-06-01 10:00:00", "f"), (3, "a", "unknown", "f")]
    plays = spark.createDataFrame(rows, schemas.STREAMS)
    want = enumerate_sequences(rows, 3)
    assert max(map(len, want)) >= 4
    assert found(frequent_sequences(plays, share=0, least=3)) == want
    assert found(frequent_sequences(plays, share=0.5)) == enumerate_sequences(rows, 7)


def test_no_plays_have_no_sequences(spark):
    assert frequent_sequences(spark.createDataFrame([], schemas.STREAMS)).collect() == []
