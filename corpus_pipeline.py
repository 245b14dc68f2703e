"""The corpus pipeline: from raw documents to packed token sequences.

Each stage works on all documents that the one before has kept:

1. ``language`` drops documents in no known language.
2. ``lines`` deletes later copies of repeated passages, and documents of
   which nothing else is left.
3. ``near_copies`` keeps one document of each group of near copies.
4. ``packing`` places the tokens of what remains in sequences.

``TOKENIZER_DIR`` names the folder with the vocabulary ``byte_bpe_50k.json``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm import language, lines, near_copies, packing
from encore.llm.store import save
from encore.llm.vocab import Vocabulary, in_tokenizer_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are unlike every language of the labelled ones."""
    found = language.identify(docs, language.learn(docs))
    return found.where("accepted").select(docs.columns)


def delete_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete later copies of passages; a document that loses all its text goes."""
    cleaned = lines.remove_repeated_lines(docs)
    left = (F.col("lines_removed") == 0) | F.col("text").rlike(r"\S")
    return cleaned.where(left).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near copies."""
    return docs.join(near_copies.near_copies(docs).where("kept").select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place all documents in sequences of 2048 tokens."""
    vocab = Vocabulary.load(in_tokenizer_dir("byte_bpe_50k.json"))
    return packing.pack_documents(docs, vocab)


STAGES = [
    ("language", keep_known_languages),
    ("lines", delete_repeated_passages),
    ("near_copies", keep_one_of_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table of documents, each written and read again for the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = save(stage(spark, docs, sf_dir), f"stage_{name}")
    return docs
