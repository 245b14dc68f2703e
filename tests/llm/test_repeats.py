"""Runs of repeated words against a search of every period. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from fractions import Fraction

import pytest

from encore.llm import repeats


def runs_by_trying_every_period(words: list[str]) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(24, 3 * period):
                found.setdefault((start, end + period), period)
            start = max(end, start + 1)
    return sorted((s, e - s, p) for (s, e), p in found.items())


def made_up_texts() -> list[list[str]]:
    rng = random.Random(4)
    texts = []
    for _ in range(250):
        words = [rng.choice("abcdefgh"[: rng.choice([1, 2, 3, 8])]) for _ in range(rng.randint(0, 160))]
        for _ in range(rng.randint(0, 2) if words else 0):
            start, period = rng.randrange(len(words)), rng.randint(1, 40)
            for i in range(start, rng.randint(start, len(words))):
                words[i] = words[start + (i - start) % period]
        texts.append(words)
    # Texts with very many squares: a Fibonacci word, a text without cubes, and one word with breaks.
    one, two = "a", "ab"
    while len(two) < 700:
        one, two = two, two + one
    texts += [list(two), [str(bin(i).count("1") % 2) for i in range(512)], (["x"] * 60 + ["y"]) * 9]
    return texts


def test_runs_match_brute_force(spark):
    texts = made_up_texts()
    rows = [(i, "\t" + " \n".join(words) + "\r\n", "x") for i, words in enumerate(texts)]
    rows += [(-1, None, None), (-2, "   \x1c", "x"), (-1, None, None)]  # white space beyond ASCII is part of a word
    documents = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    collapsed = repeats.collapse_runs(documents).cache()
    got = {r.doc_id: r for r in collapsed.collect()}
    digests = {r.doc_id: r for r in repeats.run_digests(collapsed).collect()}
    assert collapsed.count() == len(rows)
    for i, words in enumerate(texts):
        want = runs_by_trying_every_period(words)
        assert [tuple(r) for r in got[i].runs] == want
        gone = {j for start, length, period in want for j in range(start + period, start + length)}
        text = " ".join(w for j, w in enumerate(words) if j not in gone)
        assert got[i].text == text
        best = max(want, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]), default=(None, None, None))
        listed = "".join(f"{s},{length},{p}\n" for s, length, p in want)
        assert tuple(digests[i]) == (
            i, len(want), *best, 1000 * best[1] // best[2] if want else None,
            hashlib.sha256(listed.encode()).hexdigest(), hashlib.sha256(text.encode()).hexdigest(),
        )
    assert (got[-1].runs, got[-1].text) == ([], "")
    assert got[-2].text == "   \x1c"


def test_long_texts_and_empty_tables(spark):
    long = "again and " * 200_000
    documents = spark.createDataFrame([(1, long), (2, "short")], "doc_id long, text string")
    got = {r.doc_id: (r.runs, r.text) for r in repeats.collapse_runs(documents).collect()}
    assert [tuple(r) for r in got[1][0]] == [(0, 400_000, 2)] and got[1][1] == "again and"
    assert got[2] == ([], "short")
    assert repeats.run_digests(repeats.collapse_runs(documents.limit(0))).count() == 0


def test_stricter_runs_only(spark):
    documents = spark.createDataFrame([(1, "a " * 30 + "b " * 50)], "doc_id long, text string")
    assert [r.start for r in repeats.collapse_runs(documents, min_words=40).first().runs] == [30]
    with pytest.raises(ValueError):
        repeats.collapse_runs(documents, min_words=5)
