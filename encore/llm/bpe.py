"""Byte-pair encoding and decoding of whole texts with a word vocabulary.

Each task numbers the distinct words that it meets and encodes them together
through an index from every adjacent pair to all of its positions. The pairs
are applied in the order of their rank; each merge enters the new pairs that
it makes into the index. Documents are then put together from their words.
"""

from __future__ import annotations

import heapq
import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from encore.llm.blocks import text_blocks
from encore.llm.vocab import Vocabulary, byte_chars, in_tokenizer_dir

# How the word vocabulary splits normalised text; white space is dropped.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
# The same for lower-case ASCII text, where the built-in engine is faster.
ASCII_WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^ \t\n\r\f\va-z0-9]+")
KNOWN_WORDS = 1_000_000  # distinct words remembered between blocks


class PairIndexEncoder:
    """Encodes many words at once by merging pairs over all words in rank order."""

    def __init__(self, vocab: Vocabulary):
        ids, end = vocab.ids, vocab.word_end
        self.size = max(ids.values()) + 1
        chars = byte_chars()
        self.inner = np.array([ids[c] for c in chars], np.int64)
        self.last = np.array([ids[c + end] for c in chars], np.int64)
        merges = vocab.merges
        codes = np.array([ids[a] * self.size + ids[b] for a, b in merges], np.int64)
        self.merged = np.array([ids[a + b] for a, b in merges], np.int64)
        self.rank_order = np.argsort(codes)
        self.codes = codes
        self.sorted_codes = codes[self.rank_order]

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge rank of each pair, or -1 for pairs that never merge."""
        code = left * self.size + right
        at = np.minimum(np.searchsorted(self.sorted_codes, code), len(self.sorted_codes) - 1)
        return np.where(self.sorted_codes[at] == code, self.rank_order[at], -1)

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in one array, and the number of ids of each word."""
        data = [w.encode("utf-8") for w in words]
        lengths = np.array([len(d) for d in data], np.int64)
        ends = np.cumsum(lengths)
        raw = np.frombuffer(b"".join(data), np.uint8)
        token = self.inner[raw]
        token[ends - 1] = self.last[raw[ends - 1]]
        word = np.repeat(np.arange(len(words)), lengths)
        # Neighbours within a word; the extra last place stands for "none".
        none = len(raw)
        token = np.append(token, -1)
        following = np.arange(1, none + 2)
        following[ends - 1] = none
        before = np.arange(-1, none)
        before[ends - lengths] = none
        before = np.append(before, none)

        index: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def enter(places: np.ndarray) -> None:
            places = places[(places != none) & (following[places] != none)]
            rank = self.ranks(token[places], token[following[places]])
            places, rank = places[rank >= 0], rank[rank >= 0]
            order = np.argsort(rank, kind="stable")
            places, rank = places[order], rank[order]
            starts = np.flatnonzero(np.diff(rank, prepend=-1))
            for r, a, b in zip(rank[starts].tolist(), starts.tolist(), [*starts[1:].tolist(), len(rank)]):
                if r not in index:
                    index[r] = []
                    heapq.heappush(active, r)
                index[r].append(places[a:b])

        enter(np.arange(none))
        while active:
            r = heapq.heappop(active)
            found = index.pop(r)
            places = np.unique(np.concatenate(found)) if len(found) > 1 else np.sort(found[0])
            left, right = divmod(int(self.codes[r]), self.size)
            # Entries are out of date where another merge has taken a side since.
            places = places[(token[places] == left) & (token[following[places]] == right)]
            if not len(places):
                continue
            # One merge in each word at a time, the leftmost, since it may change what comes next there.
            first = np.diff(word[places], prepend=-1) != 0
            later, places = places[~first], places[first]
            gone = following[places]
            token[places] = self.merged[r]
            token[gone] = -1
            following[places] = following[gone]
            before[following[places]] = places
            enter(np.concatenate([before[places], places, later]))
        kept = token[:-1] >= 0
        return token[:-1][kept], np.bincount(word[kept], minlength=len(words))


def _has_unassigned(text: str) -> bool:
    """Whether a text holds characters that newer Unicode tables than this Python's may call letters."""
    return not text.isascii() and any(unicodedata.category(c) == "Cn" for c in set(text))


class TextEncoder:
    """Encodes blocks of texts, remembering the words that it has encoded."""

    def __init__(self, vocab: Vocabulary):
        self.pairs = PairIndexEncoder(vocab)
        self.special = vocab.special
        self.split = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.library = Tokenizer.from_str(vocab.source)
        self.bytes = {c: b for b, c in enumerate(byte_chars())}
        self.forget()

    def forget(self) -> None:
        self.numbers: defaultdict[str, int] = defaultdict()
        self.numbers.default_factory = self.numbers.__len__
        # Special tokens come first, each a word of its own that has one id.
        self.ids = np.array([self.special[t] for t in self.special], "<u4")
        self.lengths = np.ones(len(self.special), np.int64)
        for token in self.special:
            self.numbers[f" {token}"]

    def words(self, text: str) -> list[str]:
        if text.isascii():
            return ASCII_WORDS.findall(text.lower())
        if _has_unassigned(text):
            text = self.library.normalizer.normalize_str(text)
            pieces = self.library.pre_tokenizer.pre_tokenize_str(text)
            return [bytes(map(self.bytes.__getitem__, piece)).decode("utf-8") for piece, _ in pieces]
        # Lower case goes letter by letter, so a final sigma gets no form of its own.
        return WORDS.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())

    def text_words(self, text: str) -> list[str]:
        if self.split is None or not any(t in text for t in self.special):
            return self.words(text)
        parts = self.split.split(text)
        return [w for i, part in enumerate(parts) for w in ([f" {part}"] if i % 2 else self.words(part))]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        if len(self.numbers) > KNOWN_WORDS:
            self.forget()
        known = len(self.numbers)
        words = [self.text_words(text) for text in texts]
        counts = np.array([len(w) for w in words], np.int64)
        code = np.fromiter(map(self.numbers.__getitem__, chain.from_iterable(words)), np.int64, counts.sum())
        if len(self.numbers) > known:
            ids, lengths = self.pairs.encode(list(self.numbers)[known:])
            self.ids = np.concatenate([self.ids, ids.astype("<u4")])
            self.lengths = np.concatenate([self.lengths, lengths])
        size = self.lengths[code]
        ends = np.cumsum(size)
        starts = np.cumsum(self.lengths) - self.lengths
        place = np.arange(size.sum()) + np.repeat(starts[code] - ends + size, size)
        return np.split(self.ids[place], np.append(0, ends)[np.cumsum(counts)[:-1]])


def encode(documents: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Encode every whole text: doc_id and token_ids.

    ``documents`` needs doc_id and text; other columns are ignored and a NULL
    text counts as empty. token_ids is binary, the ids one after another as
    little-endian unsigned 32-bit numbers, and empty for an empty text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            for part, texts in text_blocks(batch, "text"):
                encoder = encoder or TextEncoder(vocab)
                ids = [x.tobytes() for x in encoder.encode([t or "" for t in texts])]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(ids, pa.binary())], ["doc_id", "token_ids"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, token_ids binary")


def decode(encoded: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Add text: the tokens of each row's token_ids, special ones too, with spaces between."""
    schema = encoded.drop("text").schema.add("text", "string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = {i: t for t, i in (vocab.ids | vocab.special).items()}
        for batch in batches:
            for part, rows in text_blocks(batch, "token_ids"):
                texts = [" ".join(map(names.__getitem__, np.frombuffer(r, "<u4").tolist())) for r in rows]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], [*part.schema.names, "text"])

    return encoded.drop("text").mapInArrow(run, schema)


def round_trip(spark: SparkSession, folder: str, tokenizer_path: str | None = None) -> DataFrame:
    """Encode and decode all documents and return a digest of both results.

    Per document: doc_id, n_tokens, ids_sha256 (of the ids as little-endian
    unsigned 32-bit numbers) and decoded_sha256 (of the decoded text).
    """
    vocab = Vocabulary.load(tokenizer_path or in_tokenizer_dir("word_bpe_49k.json"))
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    return decode(encode(documents, vocab), vocab).select(
        "doc_id",
        (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
