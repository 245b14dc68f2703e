"""Quality scores of documents, learned from documents labelled good or poor.

Words get their meaning from the company they keep. Every word has a sparse
random index vector, and its word vector is the sum of the index vectors of
the words near it, over all documents. A document is the average of its words'
vectors. A small two-layer network turns that into a score, whose temperature
is set on labelled documents kept out of the fit, so scores are probabilities.

Words are hashed to a fixed number of rows, so the table of word vectors has
the same size for any corpus. Rare words share rows; the more of them do, the
closer a row comes to the mean over all words, which is subtracted.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.store import save

ROWS = 1 << 16  # word vectors
WIDTH = 64  # numbers in a vector
NON_ZERO = 4  # of them set in an index vector
NEAR = 2  # words to either side that count as near
LABELLED = 50_000  # at most so many labelled documents are learned from
HIDDEN = 32
PASSES = 40
LEARNING_RATE = 0.003
DECAY = 0.001  # of the weights
REPEAT = 0  # the row of words that repeat what is before them
MEAN_WORDS = 5  # words of no quality that each text counts with, since few words tell little
ROWS_SENT = 1 << 12  # word vectors summed up by one task
BLOCK_WORDS = 1 << 17  # words handled at a time, which bounds a task's memory
THRESHOLD = 0.3

# A word is a run of letters and digits, or of other marks.
WORD = re.compile(r"\w+|[^\w\s]+")


def index_vectors() -> np.ndarray:
    """The random index vector of each row: NON_ZERO times 1 or -1, else 0."""
    rng = np.random.default_rng(7)
    vectors = np.zeros((ROWS + 1, WIDTH), np.int8)  # the last one stands for the gap between documents
    places = rng.random((ROWS, WIDTH)).argpartition(NON_ZERO, axis=1)[:, :NON_ZERO]
    np.put_along_axis(vectors[:ROWS], places, rng.choice(np.array([-1, 1], np.int8), places.shape), 1)
    return vectors


class Words:
    """Turns texts into the rows of their words, remembering the rows of words seen before.

    What repeats the word before it, or the two words before it, counts as one
    special word, so that stammering texts look alike in every language.
    """

    def __init__(self) -> None:
        self.rows: dict[str, int] = {}

    def __call__(self, text: str | None) -> np.ndarray:
        words = WORD.findall(text or "")
        if len(self.rows) > 1_000_000:
            self.rows.clear()
        new = set(words).difference(self.rows)
        self.rows.update((w, zlib.crc32(w.encode()) % ROWS) for w in new)
        rows = np.fromiter(map(self.rows.__getitem__, words), np.int64, len(words))
        once, twice = rows[1:] == rows[:-1], rows[2:] == rows[:-2]
        again = np.zeros(len(rows), bool)
        again[1:] = once
        again[3:] |= twice[1:] & twice[:-1]
        rows[again] = REPEAT
        return rows


def _blocks(texts: Iterator[str | None], words: Words) -> Iterator[list[np.ndarray]]:
    """The rows of the words of many texts at a time; a longer text comes alone."""
    block, size = [], 0
    for text in texts:
        rows = words(text)
        if block and size + len(rows) > BLOCK_WORDS:
            yield block
            block, size = [], 0
        block.append(rows)
        size += len(rows)
    if block:
        yield block


def add_contexts(sums: np.ndarray, counts: np.ndarray, block: list[np.ndarray], index: np.ndarray) -> None:
    """Add to each word's sum the index vectors of the words near it."""
    gap = np.full(NEAR, ROWS)
    rows = np.concatenate([gap, *(x for words in block for x in (words, gap))])
    for start in range(NEAR, len(rows) - NEAR, BLOCK_WORDS):
        here = np.arange(start, min(start + BLOCK_WORDS, len(rows) - NEAR))
        here = here[rows[here] < ROWS]
        if not len(here):
            continue
        here = here[np.argsort(rows[here], kind="stable")]
        near = sum(index[rows[here + d]] for d in range(-NEAR, NEAR + 1) if d)
        first = np.flatnonzero(np.diff(rows[here], prepend=-1))
        words = rows[here[first]]
        sums[words] += np.add.reduceat(near, first, dtype=np.int32)
        counts[words] += np.diff(np.r_[first, len(here)])


def _partial_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """This task's sums, in pieces of ROWS_SENT rows of which only words that occurred are sent."""
    index, words = index_vectors(), Words()
    sums, counts = np.zeros((ROWS, WIDTH), np.int32), np.zeros(ROWS, np.int64)
    for block in _blocks((t for b in batches for t in b["text"]), words):
        add_contexts(sums, counts, block, index)
    for piece in range(0, ROWS, ROWS_SENT):
        seen = piece + np.flatnonzero(counts[piece : piece + ROWS_SENT])
        if len(seen):
            packed = [zlib.compress(x.tobytes(), 1) for x in (seen, counts[seen], sums[seen])]
            yield pd.DataFrame([[piece, *packed]], columns=["piece", "words", "counts", "sums"])


def _total_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Add up the sums of all tasks, one at a time."""
    totals: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        for piece, words, counts, sums in batch[["piece", "words", "counts", "sums"]].itertuples(index=False):
            total = totals.setdefault(piece, (np.zeros(ROWS_SENT, np.int64), np.zeros((ROWS_SENT, WIDTH), np.int64)))
            at = np.frombuffer(zlib.decompress(words), np.int64) - piece
            total[0][at] += np.frombuffer(zlib.decompress(counts), np.int64)
            total[1][at] += np.frombuffer(zlib.decompress(sums), np.int32).reshape(-1, WIDTH)
    for piece, (counts, sums) in totals.items():
        mean = (sums / np.maximum(counts, 1)[:, None]).astype(np.float32)
        yield pd.DataFrame({"piece": [piece], "counts": [counts.tobytes()], "vectors": [mean.tobytes()]})


def word_vectors(documents: DataFrame) -> np.ndarray:
    """The vector of each row of words, from the contexts of all words in ``documents``: ROWS times WIDTH numbers.

    Words whose contexts are like everyone's have a vector near 0, words with
    unusual contexts one of length 1.
    """
    partial = documents.select("text").mapInPandas(_partial_sums, "piece long, words binary, counts binary, sums binary")
    total = partial.repartition(ROWS // ROWS_SENT, "piece").mapInPandas(_total_sums, "piece long, counts binary, vectors binary")
    counts, vectors = np.zeros(ROWS), np.zeros((ROWS, WIDTH), np.float32)
    for row in total.collect():  # ROWS numbers and vectors in all
        counts[row.piece : row.piece + ROWS_SENT] = np.frombuffer(row.counts, np.int64)
        vectors[row.piece : row.piece + ROWS_SENT] = np.frombuffer(row.vectors, np.float32).reshape(-1, WIDTH)
    vectors -= (counts @ vectors / max(counts.sum(), 1)).astype(np.float32)
    vectors[counts == 0] = 0
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)


def pool(block: list[np.ndarray], vectors: np.ndarray) -> np.ndarray:
    """The average word vector of each text and MEAN_WORDS zeros."""
    out = np.zeros((len(block), WIDTH), np.float32)
    for i, words in enumerate(block):
        for start in range(0, len(words), BLOCK_WORDS):
            out[i] += vectors[words[start : start + BLOCK_WORDS]].sum(0)
        out[i] /= len(words) + MEAN_WORDS
    return out


@dataclass(frozen=True)
class Network:
    """Two layers of weights over scaled inputs, and a temperature."""

    mean: np.ndarray
    scale: np.ndarray
    weights: tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        a, b, c, d = self.weights
        return np.maximum((x - self.mean) / self.scale @ a + b, 0) @ c + d

    def scores(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -30, 30)))


def fit(x: np.ndarray, y: np.ndarray) -> Network:
    """Fit the network to inputs and labels (0 or 1) by Adam; the last fifth of the rows sets the temperature."""
    rng = np.random.default_rng(11)
    held = len(y) // 5
    train, trial = slice(0, len(y) - held), slice(len(y) - held, None)
    rate = (y.sum() + 1) / (len(y) + 2)
    weights = [rng.normal(0, (2 / WIDTH) ** 0.5, (WIDTH, HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), np.log(rate / (1 - rate))]
    mean = x[train].mean(0) if len(y) else np.zeros(WIDTH)
    scale = x[train].std(0) + 1e-3 if len(y) else np.ones(WIDTH)
    z, labels = (x[train] - mean) / scale, y[train]
    first, second = ([np.zeros_like(w) for w in weights] for _ in range(2))
    step = 0
    for _ in range(PASSES if len(np.unique(labels)) > 1 else 0):
        for rows in np.array_split(rng.permutation(len(labels)), -(-len(labels) // 128)):
            a, b, c, d = weights
            hidden = np.maximum(z[rows] @ a + b, 0)
            error = (1 / (1 + np.exp(-np.clip(hidden @ c + d, -30, 30))) - labels[rows]) / len(rows)
            back = np.outer(error, c) * (hidden > 0)
            slopes = [z[rows].T @ back + DECAY * a, back.sum(0), hidden.T @ error + DECAY * c, error.sum()]
            step += 1
            for i, slope in enumerate(slopes):
                first[i] = 0.9 * first[i] + 0.1 * slope
                second[i] = 0.999 * second[i] + 0.001 * slope**2
                rise = first[i] / (1 - 0.9**step)
                weights[i] = weights[i] - LEARNING_RATE * rise / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
    network = Network(mean, scale, tuple(weights))
    if len(np.unique(y[trial])) < 2:
        return network
    logits = network.logits(x[trial])
    loss = lambda t: np.logaddexp(0, np.where(y[trial] == 1, -1, 1) * logits / t).mean()
    return Network(mean, scale, tuple(weights), min(np.geomspace(0.25, 16, 61), key=loss))


@dataclass(frozen=True)
class QualityModel:
    vectors: np.ndarray
    network: Network


def learn(documents: DataFrame, labels: DataFrame, limit: int = LABELLED) -> QualityModel:
    """Learn from all texts what words mean, and from the labelled ones what quality is.

    ``labels`` has doc_id and quality (1 good, 0 poor); other values are left
    out. Of more than ``limit`` labelled documents, those with the smallest
    hashes of doc_id are used. Without both labels, every score is their
    smoothed share.
    """
    vectors = word_vectors(documents)
    shared = documents.sparkSession.sparkContext.broadcast(vectors)

    def pooled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = Words()
        for batch in batches:
            rows = [pool([words(t)], shared.value)[0] for t in batch["text"]]
            yield pd.DataFrame({"hash": batch["hash"], "quality": batch["quality"], "vector": rows})

    chosen = labels.where("quality IN (0, 1)").select("doc_id", "quality", F.xxhash64("doc_id").alias("hash"))
    chosen = save(chosen.orderBy("hash").limit(limit), "quality_labels")
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # at most ``limit`` rows
    rows = rows.mapInPandas(pooled, "hash long, quality int, vector array<float>").toPandas().sort_values("hash")
    x = np.array(rows["vector"].tolist(), np.float64).reshape(-1, WIDTH)
    return QualityModel(vectors, fit(x, rows["quality"].to_numpy(np.float64)))


def score(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Score every text from 0 to 1, the likelihood that it is good: doc_id and score.

    ``documents`` needs doc_id and text; other columns are ignored. A NULL
    text or one without words is scored as the average of no words, so all of
    them have the same score.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = Words()
        for batch in batches:
            pooled = [pool(block, shared.value.vectors) for block in _blocks(iter(batch["text"]), words)]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": shared.value.network.scores(np.concatenate(pooled))})

    return documents.select("doc_id", "text").mapInPandas(scored, "doc_id long, score double")


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept out of learning, one in five."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score the table of documents, learning from the labels of those not held out."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out())
    scores = score(documents, learn(documents, labels))
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
