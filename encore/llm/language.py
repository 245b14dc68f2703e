"""Language identification with one character language model per language.

Interpolated Kneser-Ney models of characters within words are learned from a
bounded sample of labelled documents. They are stored in two arrays sorted by
hash, n-grams and contexts, with a column per language, so one search serves
all languages. Whole texts are scored; each task scores a distinct word once.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from encore.llm.store import save

ORDER = 4
DISCOUNT = 0.75
SAMPLE = 2000  # documents per language to learn from, about
TRIAL = 10  # one document in so many sets the rejection bound instead
SLACK = 1.6  # how far above the worst sample document a text's cross-entropy may be
UNKNOWN = 1e-5  # probability of a character that no sample holds
DECISIVE = 20  # characters' worth of evidence behind the score
BLOCK_CHARS = 4 << 20  # text scored at a time, which bounds a task's memory
KNOWN_WORDS = 2_000_000
# Runs of word characters; those that are no letters are digits, other numerals such as fractions, and underscores.
WORD = re.compile(r"\w+")
BASE = np.uint64(0x9E3779B97F4A7C15)


def letter_runs(text: str) -> list[str]:
    """The runs of letters in a text, in order."""
    runs = []
    for word in WORD.findall(text):
        if word.isalpha():
            runs.append(word)
        else:
            runs += "".join(c if c.isalpha() else " " for c in word).split()
    return runs


@dataclass(frozen=True)
class LanguageModels:
    """Scores per n-gram and language, and bounds on the cross-entropy of accepted texts."""

    languages: list[str]
    grams: np.ndarray
    gram_scores: np.ndarray
    contexts: np.ndarray
    context_scores: np.ndarray
    bounds: np.ndarray

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Natural log probability of each word, its end included, in each language."""
        joined = " " + " ".join(words) + " "
        x = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64) + np.uint64(1)
        spaces = np.flatnonzero(x == ord(" ") + 1)
        at = np.arange(1, len(x))
        word = np.searchsorted(spaces, at) - 1
        reach = at - spaces[word] + 1  # characters back to the start of the word, its mark included
        hashes = [np.zeros(len(x), np.uint64)]
        for k in range(ORDER):  # of the k + 1 characters up to each place
            ahead = np.zeros(len(x), np.uint64)
            ahead[1:] = hashes[-1][:-1]
            hashes.append(ahead * BASE + x)
        scores = np.zeros((len(at), len(self.languages)))
        open_ = np.arange(len(at))
        for k in range(ORDER, 0, -1):
            here = open_[reach[open_] >= k]
            found, row = _find(self.grams, hashes[k][at[here]])
            scores[here[found]] += self.gram_scores[row[found]]
            missed = here[~found]
            if k > 1:
                known, row = _find(self.contexts, hashes[k - 1][at[missed] - 1])
                scores[missed[known]] += self.context_scores[row[known]]
            else:
                scores[missed] += np.log(UNKNOWN)
            open_ = np.concatenate([open_[reach[open_] < k], missed])
        return np.add.reduceat(scores, np.append(0, spaces[1:-1])) if words else scores


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    row = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return keys[row] == wanted, row


def _hash(text: str) -> int:
    h = 0
    for c in text:
        h = (h * int(BASE) + ord(c) + 1) & 0xFFFFFFFFFFFFFFFF
    return h


def kneser_ney(counts: dict[str, int]) -> tuple[dict[str, float], dict[str, float]]:
    """Log probabilities of seen n-grams and log weights of backing off from contexts.

    ``counts`` has the longest n-gram that ends at each character: ORDER
    characters, or fewer from the start of a word. Shorter ones count the
    different characters that they follow.
    """
    levels: dict[int, Counter] = defaultdict(Counter)
    for gram, n in counts.items():
        levels[len(gram)][gram] += n
    for k in range(max(levels, default=1), 1, -1):
        for gram in levels[k]:
            levels[k - 1][gram[1:]] += 1
    probability: dict[str, float] = {}
    weight: dict[str, float] = {}
    for k in sorted(levels):
        total, kinds = Counter(), Counter()
        for gram, n in levels[k].items():
            total[gram[:-1]] += n
            kinds[gram[:-1]] += 1
        for context in total:
            weight[context] = DISCOUNT * kinds[context] / total[context]
        for gram, n in levels[k].items():
            lower = probability.get(gram[1:], UNKNOWN) if k > 1 else UNKNOWN
            probability[gram] = (n - DISCOUNT) / total[gram[:-1]] + weight[gram[:-1]] * lower
    return {g: float(np.log(p)) for g, p in probability.items()}, {c: float(np.log(w)) for c, w in weight.items() if c}


def _count_grams(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    words: dict[str, Counter] = defaultdict(Counter)
    for frame in frames:
        for lang, text in zip(frame["lang"], frame["text"]):
            words[lang].update(letter_runs(text.lower()))
    for lang, counter in words.items():
        grams: Counter = Counter()
        for word, n in counter.items():
            marked = f" {word} "
            for i in range(1, len(marked)):
                grams[marked[max(0, i - ORDER + 1) : i + 1]] += n
        yield pd.DataFrame({"lang": lang, "gram": list(grams), "n": list(grams.values())})


def learn(labelled: DataFrame, sample: int = SAMPLE) -> LanguageModels:
    """Learn a model for each language of ``labelled`` (doc_id, text, lang; rows with NULLs are left out).

    About ``sample`` whole documents per language are used, chosen by a hash
    of doc_id; their n-grams, a bounded number, meet on the driver. Every
    tenth document of each language's sample is not learned from but sets the
    bound on what is accepted; a language with too few documents for that
    takes the widest bound of the others. An empty table gives models that
    know no language.
    """
    labelled = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("doc_id", "text", "lang")
    sizes = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}  # one row per language
    languages = sorted(sizes)
    if not languages:
        none = np.zeros((1, 0))
        return LanguageModels([], np.zeros(1, np.uint64), none, np.zeros(1, np.uint64), none, np.zeros(0))
    share = F.create_map(*[F.lit(v) for lang in languages for v in (lang, min(1.0, sample / sizes[lang]))])[F.col("lang")]
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1e6
    chosen = labelled.withColumn("draw", draw / share).where("draw < 1")
    order = F.row_number().over(W.partitionBy("lang").orderBy("draw", "doc_id"))
    trials = save(chosen.select("doc_id", "lang", "draw").distinct().withColumn("trial", order % TRIAL == 2), "language_trials")
    chosen = chosen.join(F.broadcast(trials.select("doc_id", "lang", "trial")), ["doc_id", "lang"])  # bounded by the sample
    learning = chosen.where("NOT trial")
    grams = learning.select("lang", "text").mapInPandas(_count_grams, "lang string, gram string, n long")
    table = grams.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    models = [kneser_ney(dict(zip(t["gram"], t["n"]))) for lang in languages for t in [table[table["lang"] == lang]]]

    def scores(gram: str) -> list[float]:
        out = []
        for probability, weight in models:
            total, rest = 0.0, gram
            while rest and rest not in probability:
                total += weight.get(rest[:-1], 0.0)
                rest = rest[1:]
            out.append(total + (probability[rest] if rest else float(np.log(UNKNOWN))))
        return out

    def arrays(keys: set[str], values) -> tuple[np.ndarray, np.ndarray]:
        names = list(keys) or [""]
        hashes = np.array([_hash(k) for k in names], np.uint64)
        order = np.argsort(hashes)
        return hashes[order], np.array([values(k) for k in names], np.float64)[order]

    found = arrays({g for p, _ in models for g in p}, scores)
    contexts = arrays({c for _, w in models for c in w}, lambda c: [w.get(c, 0.0) for _, w in models])
    free = LanguageModels(languages, *found, *contexts, np.full(len(languages), np.inf))
    trial = identify(chosen.where("trial"), free).groupBy("lang_pred").agg(F.max("cross_entropy").alias("worst"))
    worst = {r.lang_pred: r.worst for r in trial.collect() if r.worst is not None}
    widest = max(worst.values(), default=np.inf)
    bounds = np.array([SLACK * worst.get(lang, widest) for lang in languages])
    return LanguageModels(languages, *found, *contexts, bounds)


class _Scorer:
    """Scores texts, remembering the words that it has seen."""

    def __init__(self, models: LanguageModels):
        self.models = models
        self.forget()

    def forget(self) -> None:
        self.numbers: defaultdict[str, int] = defaultdict()
        self.numbers.default_factory = self.numbers.__len__
        self.scores = np.zeros((0, len(self.models.languages)))
        self.sizes = np.zeros(0, np.int64)

    def __call__(self, texts: list[str | None]) -> pd.DataFrame:
        if len(self.numbers) > KNOWN_WORDS:
            self.forget()
        out = []
        codes = [np.fromiter(map(self.numbers.__getitem__, letter_runs((t or "").lower())), np.int64) for t in texts]
        if len(self.numbers) > len(self.scores):
            new = list(self.numbers)[len(self.scores) :]
            self.scores = np.concatenate([self.scores, self.models.word_scores(new)])
            self.sizes = np.concatenate([self.sizes, [len(w) + 1 for w in new]])
        for code in codes:
            if not len(code) or not self.models.languages:
                out.append(("und", 0.0, None, False))
                continue
            entropy = -self.scores[code].sum(0) / self.sizes[code].sum()
            best = int(entropy.argmin())
            score = 1 / np.exp(DECISIVE * (entropy[best] - entropy)).sum()
            out.append((self.models.languages[best], score, entropy[best], bool(entropy[best] <= self.models.bounds[best])))
        return pd.DataFrame(out, columns=["lang_pred", "score", "cross_entropy", "accepted"])


def identify(documents: DataFrame, models: LanguageModels) -> DataFrame:
    """Add the language of each whole text: lang_pred, score, cross_entropy and accepted.

    The language is the one with the lowest cross-entropy per character; on a
    tie, the first by name. accepted is false for texts unlike any language.
    A NULL text or one without letters is ``und`` with score 0, not accepted.
    Columns of ``documents`` with the names of the added ones are replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(models)  # bounded by the sample

    @F.pandas_udf("lang_pred string, score double, cross_entropy double, accepted boolean")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scorer = _Scorer(shared.value)
        for batch in batches:
            block = np.cumsum([len(text or "") for text in batch]) // BLOCK_CHARS
            parts = [scorer(part.tolist()) for _, part in batch.groupby(block)]
            yield pd.concat(parts, ignore_index=True)

    columns = [c for c in documents.columns if c not in ("lang_pred", "score", "cross_entropy", "accepted")]
    return documents.withColumn("_found", predict("text")).select(*columns, "_found.*")


def held_out() -> Column:
    """Whether a document is kept from learning, to measure accuracy: a third of them."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document from models of the documents not held out.

    Columns: doc_id, held_out, lang_pred, score and accepted.
    """
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    models = learn(documents.where(~held_out()))
    found = identify(documents.select("doc_id", "text"), models)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "accepted")
