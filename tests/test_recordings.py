"""Recordings under several spellings against a comparison of all rows. All names are made up for the tests."""

from __future__ import annotations

import random
import re

from encore.operators import recordings

UNKNOWN = {"", "na", "n/a", "nan", "null", "none"}


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def linked(a: tuple, b: tuple) -> bool:
    if a[1] is not None and a[1] == b[1]:
        return True
    names = [[None if n is None else " ".join(n.lower().split()) for n in row[2:]] for row in (a, b)]
    if any(artist is None or artist in UNKNOWN or not title for artist, title in names):
        return False
    (artist_a, title_a), (artist_b, title_b) = names
    n = edits(artist_a, artist_b) + edits(title_a, title_b)
    shorter = min(len(artist_a + title_a), len(artist_b + title_b))
    return n <= 2 and 10 * n <= shorter and re.sub("[^0-9]", "", title_a) == re.sub("[^0-9]", "", title_b)


def test_recordings_match_a_comparison_of_all_rows(spark):
    rng = random.Random(12)
    artists = ["The Björk Trio", "Ana", "中村 綾", "Various Artists", "N/A", "", None, "Q"]
    titles = ["Midnight Rain Over Lisbon", "Part 1", "Part 2", "Intro", "Étude in E", "X", "", None, "Song Number 14 (Live)"]

    def changed(name):
        for _ in range(rng.choice([0, 0, 1, 1, 2, 3]) if name else 0):
            at, letter = rng.randrange(len(name) + 1), rng.choice("aé 1綾")
            name = name[:at] + rng.choice([letter, "", letter + name[at : at + 1]]) + name[at + 1 :]
        return rng.choice([name, name.upper(), f"  {name} "]) if name else name

    rows = [(i * 7 % 401, rng.choice([None, f"t{rng.randint(0, 900)}"]), changed(rng.choice(artists)), changed(rng.choice(titles))) for i in range(400)]
    group = {r[0]: r[0] for r in rows}
    for i, a in enumerate(rows):
        for b in rows[:i]:
            if group[a[0]] != group[b[0]] and linked(a, b):
                old, new = max(group[a[0]], group[b[0]]), min(group[a[0]], group[b[0]])
                group = {k: new if v == old else v for k, v in group.items()}
    songs = spark.createDataFrame(rows, "id long, track_id string, artists string, track_name string")
    got = {r.id: r.recording_id for r in recordings.catalogue_recordings(songs).collect()}
    assert len(set(group.values())) < 350  # the names do vary
    assert got == group


def test_long_chains_reach_their_smallest_row(spark):
    nodes = spark.range(300)
    links = spark.createDataFrame([((i * 7) % 200, ((i + 1) * 7) % 200) for i in range(199)], "a long, b long")
    roots = {r.id: r.root for r in recordings.smallest_reachable(nodes, links).collect()}
    assert roots == {i: 0 if i < 200 else i for i in range(300)}
    assert recordings.smallest_reachable(nodes.limit(0), links.limit(0)).count() == 0
