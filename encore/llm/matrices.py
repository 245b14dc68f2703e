"""Packed token matrices for training, with segment bounds and restarting positions.

Each task packs the documents of its own input split in blocks, so tokens are
never shuffled. Within a block, pieces go by falling length into the sequence
that they fill best, found by a segment tree over the room left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from encore.llm.packing import CAPACITY, token_pieces
from encore.llm.vocab import Vocabulary, in_tokenizer_dir

BLOCK_PIECES = 8192
COLUMNS = pa.schema([
    ("doc_ids", pa.list_(pa.int64())), ("starts", pa.list_(pa.int64())), ("cu_seqlens", pa.list_(pa.int32())),
    ("input_ids", pa.binary()), ("position_ids", pa.binary()),
])
SCHEMA = "doc_ids array<long>, starts array<long>, cu_seqlens array<int>, input_ids binary, position_ids binary"


class RoomTree:
    """A segment tree over room sizes that finds the smallest room of at least a given size."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.open: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, room: int, sequence: int) -> None:
        self.open[room].append(sequence)
        self._change(room, 1)

    def _change(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.counts[node] += by
            node //= 2

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return the fullest sequence with room for ``size``, and its room."""
        node = size + self.leaves
        while not self.counts[node]:
            while node & 1:  # a right child: nothing further right below this parent
                node //= 2
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.counts[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._change(room, -1)
        return self.open[room].pop(), room


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """The pieces of each sequence, as places in ``lengths``."""
    tree, sequences = RoomTree(capacity), []
    for piece in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[piece])
        found = tree.take(length)
        if found is None:
            found = len(sequences), capacity
            sequences.append([])
        sequences[found[0]].append(piece)
        tree.add(found[1] - length, found[0])
    return sequences


def packed_matrices(documents: DataFrame, vocab: Vocabulary, capacity: int = CAPACITY, pad_id: int = 0) -> DataFrame:
    """Tokenize documents and pack them: one row of a token matrix per row.

    ``documents`` needs doc_id and text (NULL counts as empty); other columns
    are ignored. Documents longer than ``capacity`` are cut without loss; each
    ends with token 0. Per sequence: doc_ids and starts (the document of each
    segment, and its tokens before that segment), cu_seqlens (segment bounds,
    from 0), input_ids (``capacity`` ids, little-endian unsigned 32-bit,
    padded) and position_ids (unsigned 16-bit, from 0 in each segment and in
    the padding; so ``capacity`` is 65,536 at most). An empty table gives no rows.
    """
    if capacity > 1 << 16:
        raise ValueError("positions have 16 bits: capacity must be 65,536 at most")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_PIECES):
                waiting.append(batch.slice(at, BLOCK_PIECES))
                if sum(b.num_rows for b in waiting) >= BLOCK_PIECES:
                    yield from pack(pa.Table.from_batches(waiting))
                    waiting = []
        if waiting:
            yield from pack(pa.Table.from_batches(waiting))

    def pack(pieces: pa.Table) -> Iterator[pa.RecordBatch]:
        doc_ids, starts = (pieces[c].to_pylist() for c in ("doc_id", "start"))
        ids = [np.frombuffer(x.as_buffer(), "<u4") for x in pieces["token_ids"]]
        lengths = np.array([len(x) for x in ids], np.int64)
        rows = []
        for sequence in best_fit_decreasing(lengths, capacity):
            bounds = np.append(0, np.cumsum(lengths[sequence]))
            matrix_row = np.full(capacity, pad_id, "<u4")
            matrix_row[: bounds[-1]] = np.concatenate([ids[i] for i in sequence])
            sizes = np.diff(np.append(bounds, capacity))
            positions = np.arange(capacity) - np.repeat(bounds, sizes)
            rows.append({
                "doc_ids": [doc_ids[i] for i in sequence], "starts": [starts[i] for i in sequence], "cu_seqlens": bounds.tolist(),
                "input_ids": matrix_row.tobytes(), "position_ids": positions.astype("<u2").tobytes(),
            })
            if len(rows) == 1000:
                yield pa.RecordBatch.from_pylist(rows, schema=COLUMNS)
                rows = []
        yield pa.RecordBatch.from_pylist(rows, schema=COLUMNS)

    return token_pieces(documents, vocab, capacity).mapInArrow(run, SCHEMA)


def document_matrices(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the table of documents into rows of 2048 tokens."""
    vocab = Vocabulary.load(in_tokenizer_dir("byte_bpe_50k.json"))
    return packed_matrices(spark.read.parquet(f"{folder}/documents.parquet"), vocab)
