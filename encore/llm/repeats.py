"""Runs of repeated words within documents, such as a phrase said over and over.

A run is a stretch of words in which every word equals the one ``period``
words before it. Runs are found by catching squares while a text grows word by
word. Whenever a block of 2^k words is complete, a catcher waits for the same
words to come again: at each appended word it compares the text's last 2^k
words with its block, until the distance has reached 2^(k+1). What it catches
is a square, the block and its copy ``period`` words on. Squares of one period
caught by neighbouring blocks belong to one run, which is then extended by
single words at both ends.

Catchers don't depend on each other, so numpy advances all those of one block
size together, over many documents at a time. A stretch that repeats three
times holds a whole aligned block of every size up to its period, so none is
missed; catching takes n log n steps for a text of n words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 24
MIN_REPEATS = 3
# The smallest blocks, in words. They catch every period below 2 * BLOCK: after its first
# period, a run of MIN_WORDS words and MIN_REPEATS periods still has 2 * BLOCK words.
BLOCK = 8
TEXT_WORDS = 1 << 18  # words searched at a time; a longer document is searched alone
COMPARED = 1 << 20  # words compared at a time when runs are extended

RUNS = "array<struct<start: long, length: long, period: long>>"


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of two neighbouring windows as the hash of both together."""
    x = left * np.uint64(0x9E3779B97F4A7C15) + right
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(29)
    return x


def _caught(windows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Squares caught by the blocks of ``size`` words, joined where neighbouring blocks agree.

    ``windows`` has the hash of the ``size`` words from each position on.
    Returns the first word, the end and the period of each stretch.
    """
    blocks = -(-len(windows) // size)
    padded = np.zeros((blocks + 2) * size, np.uint64)
    padded[: len(windows)] = windows
    rows = padded.reshape(-1, size)
    own = rows[:blocks, :1]
    # Column j holds what the catchers see at the j-th word after the start of their waiting time.
    waits = [(size, rows[1 : blocks + 1])]
    if size == BLOCK:
        waits.append((0, rows[:blocks]))
    starts, ends, periods = [], [], []
    for shift, seen in waits:
        # Column by column, so that neighbouring blocks with one period follow each other.
        column, block = np.nonzero((seen == own).T)
        real = column + shift > 0
        column, block = column[real], block[real]
        if not len(block):
            continue
        first = np.flatnonzero(np.r_[True, (np.diff(column) != 0) | (np.diff(block) != 1)])
        last = np.r_[first[1:], len(block)] - 1
        starts.append(block[first] * size)
        periods.append(column[first] + shift)
        ends.append(block[last] * size + size + periods[-1])
    return tuple(np.concatenate(x) if x else np.zeros(0, np.int64) for x in (starts, ends, periods))


def _agreement(words: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """How many words from each x on equal those from y on, where x < y; ``words`` ends in a unique one."""
    same = np.zeros(len(x), np.int64)
    going, width = np.arange(len(x)), 8
    while len(going):
        still = []
        step = max(1, COMPARED // width)
        for part in (going[i : i + step] for i in range(0, len(going), step)):
            ahead = same[part, None] + np.arange(width)
            last = len(words) - 1
            differs = words[np.minimum(x[part, None] + ahead, last)] != words[np.minimum(y[part, None] + ahead, last)]
            whole = ~differs.any(1)
            same[part] += np.where(whole, width, differs.argmax(1))
            still.append(part[whole])
        going, width = np.concatenate(still), 2 * width
    return same


def find_runs(words: np.ndarray, longest: int, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> np.ndarray:
    """The maximal runs among ``words`` (hashes): rows of start, end and smallest period, by start.

    The first and the last word must be unique. No run is longer than ``longest`` words.
    """
    n = len(words)
    backwards = words[::-1]
    covered = np.zeros(n, np.int64)  # the furthest end of the known runs that hold each word
    found = []
    windows, size = words, 1
    while size < BLOCK or size * min_repeats <= longest:
        if size >= BLOCK:
            start, end, period = _caught(windows, size)
            # Within a run of a shorter period, a square is only a multiple of that.
            new = covered[start] < end
            start, end, period = start[new], end[new], period[new]
            end = end + _agreement(words, end - period, end)
            start = start - _agreement(backwards, n - start - period, n - start)
            enough = end - start >= np.maximum(min_words, min_repeats * period)
            runs = np.stack([start, end, period], 1)[enough]
            for s, e, _ in runs.tolist():
                np.maximum(covered[s:e], e, out=covered[s:e])
            found.append(runs)
        if len(windows) <= size:
            break
        windows, size = _joined(windows[:-size], windows[size:]), 2 * size
    runs = np.concatenate(found) if found else np.zeros((0, 3), np.int64)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # Multiples of a run's period show up as the same stretch.
    return runs[np.r_[True, (np.diff(runs[:, :2], axis=0) != 0).any(1)][: len(runs)]]


def _search(split: list[list[bytes]], min_words: int, min_repeats: int) -> Iterator[tuple[list[dict], str]]:
    """The runs of each document, and its text without the repeats."""
    sizes = np.array([len(words) for words in split])
    first = np.cumsum(sizes + 1) - sizes  # one unique word ahead of each document
    hashes = np.arange(sizes.sum() + len(split) + 1).astype(np.uint64)
    hashes = _joined(hashes, hashes)
    for at, words in zip(first.tolist(), split):
        hashes[at : at + len(words)] = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    runs = find_runs(hashes, sizes.max(initial=0), min_words, min_repeats)
    owner = np.searchsorted(first, runs[:, 0], side="right") - 1
    bounds = np.searchsorted(owner, np.arange(len(split) + 1)).tolist()
    for i, words in enumerate(split):
        own = runs[bounds[i] : bounds[i + 1]]
        rows = []
        if len(own):
            kept = np.ones(len(words), bool)
            for start, end, period in (own - [first[i], first[i], 0]).tolist():
                kept[start + period : end] = False
                rows.append({"start": start, "length": end - start, "period": period})
            rows.sort(key=lambda r: (r["start"], r["period"]))
            words = [words[j] for j in np.flatnonzero(kept)]
        yield rows, b" ".join(words).decode()


def collapse_runs(documents: DataFrame, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> DataFrame:
    """Find the runs of repeated words in each text, and drop all but their first period.

    ``documents`` needs doc_id and text; other columns are ignored. Words are
    separated by ASCII white space and numbered from 0. A run has at least
    ``min_words`` words and ``min_repeats`` periods, cannot be extended, and
    carries its smallest period; runs may overlap. Returns one row per row:
    doc_id, runs (start, length and period of each, by start and period) and
    text, the words that are left, joined by single spaces. A NULL text counts
    as empty: no runs, and an empty text. Repeated rows are searched each.
    """
    if min_words < MIN_WORDS or min_repeats < MIN_REPEATS:
        raise ValueError(f"runs are found from {MIN_WORDS} words and {MIN_REPEATS} periods on")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, split, size = [], [], 0
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                words = (text or "").encode().split()
                if split and size + len(words) > TEXT_WORDS:
                    yield frame(ids, split)
                    ids, split, size = [], [], 0
                ids.append(doc_id)
                split.append(words)
                size += len(words)
            if split:
                yield frame(ids, split)

    def frame(ids: list[int], split: list[list[bytes]]) -> pd.DataFrame:
        runs, texts = zip(*_search(split, min_words, min_repeats))
        return pd.DataFrame({"doc_id": ids, "runs": runs, "text": texts})

    return documents.select("doc_id", "text").mapInPandas(search, f"doc_id long, runs {RUNS}, text string")


def run_digests(collapsed: DataFrame) -> DataFrame:
    """Per document of ``collapse_runs``: its number of runs, the run with most periods, and digests of runs and text.

    start, length, period and exponent_milli (a thousand times length over
    period, rounded down) belong to that run, the first one on ties, and are
    NULL without runs.
    """
    more = lambda best, r: F.when(r.length * best.period > best.length * r.period, r).otherwise(best)
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    best = collapsed.withColumn("best", F.aggregate("runs", F.get("runs", F.lit(0)), more))
    return best.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        *[F.col(f"best.{c}").alias(c) for c in ("start", "length", "period")],
        F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )
