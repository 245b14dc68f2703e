"""Packing documents into as few token sequences of a fixed length as possible.

Only the number of pieces of each length reaches the driver, at most one
figure per possible length. ``plan_sequences`` packs those figures by linear
grouping: long pieces fall into groups of equal numbers whose lengths are
rounded up, so that only a few sizes remain; a small linear program chooses
how to combine these sizes; the actual pieces then take the places, and short
pieces fill the gaps by best fit. Tasks look up the places of their pieces.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from encore.llm.blocks import text_blocks
from encore.llm.store import save
from encore.llm.vocab import Vocabulary, byte_chars, in_tokenizer_dir

CAPACITY = 2048
GROUPS = 200  # sizes left after rounding, at most
SMALL = 4  # pieces under capacity / SMALL only fill gaps
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")
BLOCK_BYTES = 1 << 20  # text encoded at a time


class TokenEncoder:
    """A fast encoder for a byte-level vocabulary whose ids follow the rank of their merges."""

    def __init__(self, vocab: Vocabulary):
        value = {c: b for b, c in enumerate(byte_chars())}
        self.special = vocab.special
        ranks = {bytes(map(value.__getitem__, t)): i for t, i in vocab.ids.items() if t not in self.special}
        self.words = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=self.special)
        self.one_word = tiktoken.Encoding("one_word", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> list[int]:
        """The ids of a text.

        Very long white space would exceed the stack of the pattern matcher,
        so it is taken out as the one word that it is. Its last character
        belongs to the word that follows, if any.
        """
        ids, at = [], 0
        for space in LONG_SPACE.finditer(text):
            end = space.end()
            if end < len(text) and not text.startswith(tuple(self.special), end):
                end -= 1
            ids += self.words.encode(text[at : space.start()], allowed_special="all")
            ids += self.one_word.encode(text[space.start() : end])
            at = end
        return ids + self.words.encode(text[at:], allowed_special="all")


def token_pieces(documents: DataFrame, vocab: Vocabulary, capacity: int = CAPACITY, end_id: int = 0) -> DataFrame:
    """Tokenize whole documents and cut those longer than a sequence.

    ``documents`` needs doc_id and text (NULL counts as empty); other columns
    are ignored. Each document ends with ``end_id``. A long document is cut
    into full pieces, of which the first may be shorter. Returns doc_id,
    piece (from 0), start (tokens before it), length and token_ids (binary:
    little-endian unsigned 32-bit ids).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TokenEncoder(vocab)
        for batch in batches:
            for part, texts in text_blocks(batch, "text", BLOCK_BYTES):
                rows = []
                for doc_id, text in zip(part.column("doc_id").to_pylist(), texts):
                    ids = np.array([*encoder.encode(text or ""), end_id], "<u4")
                    starts = [0, *range(len(ids) % capacity or capacity, len(ids), capacity)]
                    for piece, (a, b) in enumerate(zip(starts, [*starts[1:], len(ids)])):
                        rows.append((doc_id, piece, a, b - a, ids[a:b].tobytes()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()))],
                    ["doc_id", "piece", "start", "length", "token_ids"],
                )

    return documents.select("doc_id", "text").mapInArrow(
        run, "doc_id long, piece int, start long, length long, token_ids binary"
    )


def combine_sizes(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Combinations of a few sizes, and how often to use each, that need the fewest sequences.

    Solves the linear program by adding the combination with the best price
    until none pays. Returns a column per combination (items of each size)
    and fractional counts that meet the demand exactly.
    """
    k = len(sizes)
    columns = np.diag(capacity // sizes).astype(float)
    before = np.arange(capacity + 1) - sizes[:, None]  # the room left ahead of an item of each size
    while True:
        counts = np.linalg.solve(columns, demand)
        price = np.linalg.solve(columns.T, np.ones(k))
        # The most valuable content for each room, with one item more at each step.
        value, added = np.zeros(capacity + 1), []
        for _ in range(capacity // int(sizes.min())):
            gain = np.where(before >= 0, value[before] + price[:, None], -1)
            best = gain.argmax(0)
            most = gain[best, np.arange(capacity + 1)]
            added.append(np.where(most > value, best, -1))
            value = np.maximum(most, value)
        if value[capacity] <= 1 + 1e-6:
            return columns.astype(int), np.maximum(counts, 0)
        new, room = np.zeros(k), capacity
        for best in reversed(added):
            if best[room] >= 0:
                new[best[room]] += 1
                room -= sizes[best[room]]
        step = np.linalg.solve(columns, new)
        ratio = np.where(step > 1e-9, np.maximum(counts, 0) / np.where(step > 1e-9, step, 1), np.inf)
        columns[:, int(ratio.argmin())] = new


class Sequences:
    """Sequences under construction, kept as runs of equal ones: (lengths in order, how many)."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.by_gap: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)

    def add(self, items: tuple[int, ...], count: int) -> None:
        if count:
            self.by_gap[self.capacity - sum(items)].append((items, count))

    def best_fit(self, length: int, count: int) -> None:
        """Place ``count`` pieces of one length, each where it leaves the least room."""
        gap = length
        while count:
            while gap < self.capacity and not self.by_gap.get(gap):
                gap += 1
            items, there = self.by_gap[gap].pop() if self.by_gap.get(gap) else ((), count)
            each = (self.capacity - sum(items)) // length
            full = min(there, count // each)
            self.add(items + (length,) * each, full)
            count -= full * each
            there -= full
            if there and count:
                self.add(items + (length,) * count, 1)
                there, count = there - 1, 0
            if items:
                self.add(items, there)


def take(stock: list[list[int]], count: int) -> list[list[int]]:
    """Remove ``count`` pieces from a stock of [length, number] entries."""
    taken = []
    while count:
        length, there = stock.pop()
        taken.append([length, min(there, count)])
        if there > count:
            stock.append([length, there - count])
        count -= taken[-1][1]
    return taken


def plan_sequences(lengths: dict[int, int], capacity: int = CAPACITY) -> list[tuple[tuple[int, ...], int]]:
    """Pack pieces given as {length: number}; returns runs of equal sequences."""
    done = Sequences(capacity)
    large = [[n, lengths[n]] for n in sorted(lengths) if n >= capacity // SMALL]
    if large:
        quota = -(-sum(count for _, count in large) // GROUPS)
        stocks: dict[int, list[list[int]]] = {}
        while large:  # groups of equal numbers, from the longest; those that round to one size are one group
            group = take(large, min(quota, sum(count for _, count in large)))
            stocks[group[0][0]] = group[::-1] + stocks.get(group[0][0], [])
        sizes = list(stocks)
        demand = [sum(count for _, count in stocks[size]) for size in sizes]
        columns, counts = combine_sizes(np.array(sizes), np.array(demand, float), capacity)
        for column, count in zip(columns.T.tolist(), np.floor(counts + 1e-6).astype(int).tolist()):
            for size, times in zip(sizes, column):
                if times:
                    count = min(count, sum(n for _, n in stocks[size]) // times)
            places = [take(stocks[size], count) for size, times in zip(sizes, column) for _ in range(times)]
            while count:
                run = min(place[0][1] for place in places)
                done.add(tuple(place[0][0] for place in places), run)
                for place in places:
                    place[0][1] -= run
                    if not place[0][1]:
                        place.pop(0)
                count -= run
        large = [entry for stock in stocks.values() for entry in stock]
    small = [[n, lengths[n]] for n in lengths if n < capacity // SMALL]
    for length, count in sorted(large + small, reverse=True):
        done.best_fit(length, count)
    return [run for runs in done.by_gap.values() for run in runs]


def place_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give every piece a sequence_id and an offset in it.

    ``pieces`` needs doc_id, piece and length (1 to ``capacity``); further
    columns are kept. Pieces of one length are numbered within buckets by
    hash, so a very common length is shared among tasks, and the numbers do
    not depend on how rows are partitioned. Repeated rows get places of their
    own; an empty table gives an empty result.
    """
    counts = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}  # one row per length at most
    starts, sequence, offsets = [], [], []
    used: dict[int, int] = defaultdict(int)
    base = 0
    for items, count in plan_sequences(counts, capacity):
        at = 0
        for length in items:
            starts.append((length << 40) + used[length])
            sequence.append(base)
            offsets.append(at)
            used[length] += count
            at += length
        base += count
    order = np.argsort(np.array(starts, np.int64))
    starts, sequence, offsets = (np.array(x, np.int64)[order] for x in (starts, sequence, offsets))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        key = (length.to_numpy(np.int64) << 40) + number.to_numpy(np.int64)
        run = np.searchsorted(starts, key, "right") - 1
        return pd.DataFrame({"sequence_id": sequence[run] + key - starts[run], "offset": offsets[run]})

    buckets = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pieces = pieces.withColumn("_bucket", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(buckets)))
    before = W.partitionBy("length").orderBy("_bucket").rowsBetween(W.unboundedPreceding, -1)
    sizes = pieces.groupBy("length", "_bucket").agg(F.count("*").alias("_n"))
    sizes = sizes.select("length", "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    own = W.partitionBy("length", "_bucket").orderBy("doc_id", "piece")
    numbered = pieces.withColumn("_row", F.row_number().over(own) - 1).join(sizes, ["length", "_bucket"])
    placed = numbered.withColumn("_place", place("length", F.col("_row") + F.col("_before")))
    return placed.select(*[c for c in pieces.columns if c != "_bucket"], "_place.sequence_id", "_place.offset")


def pack_documents(documents: DataFrame, vocab: Vocabulary, capacity: int = CAPACITY) -> DataFrame:
    """Tokenize documents and place all their pieces: one row per piece.

    Columns: doc_id, piece, start, length, ids_crc32 (a checksum of the ids),
    sequence_id and offset.
    """
    pieces = token_pieces(documents, vocab, capacity)
    keys = save(pieces.select("doc_id", "piece", "start", "length", F.crc32("token_ids").alias("ids_crc32")), "pieces")
    return place_pieces(keys, capacity)


def packed_documents(spark: SparkSession, folder: str, tokenizer_path: str | None = None) -> DataFrame:
    """Pack the table of documents into sequences of 2048 tokens."""
    vocab = Vocabulary.load(tokenizer_path or in_tokenizer_dir("byte_bpe_50k.json"))
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), vocab)
