"""The stages of the corpus pipeline on the small table of documents, with a few documents made up for the test."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from encore.llm.store import save

needs_vocabularies = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


@needs_vocabularies
def test_each_stage_works_on_what_the_one_before_kept(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    one_line = docs.where("lang IS NOT NULL AND n_chars BETWEEN 1500 AND 6000 AND instr(text, '\n') = 0").orderBy("doc_id").first()
    model = one_line or docs.where("lang IS NOT NULL AND n_chars BETWEEN 1500 AND 6000").orderBy("doc_id").first()
    words = model.text.split()
    near = " ".join([*words[:-1], "changed"])
    made_up = [
        (-1, " ".join(words), model.lang, "made up", None),
        (-2, near, model.lang, "made up", None),
        (-3, "⠁⠃⠉ 1234 %%%% ", None, "made up", None),
        (-4, None, None, None, None),
    ]
    docs = docs.union(spark.createDataFrame(made_up, docs.schema))
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = save(stage(spark, docs, small_dir), f"test_{name}")
        assert after.schema.names == docs.schema.names
        ids = [r.doc_id for r in after.select("doc_id").collect()]
        before = {r.doc_id for r in docs.select("doc_id").collect()}
        assert len(ids) == len(set(ids)) and set(ids) <= before
        kept[name], docs = set(ids), after

    assert not kept["language"] & {-3, -4} and {-1, -2} <= kept["language"]
    assert len(kept["near_copies"] & {-1, -2, model.doc_id}) == 1
    # Most documents are clean, and stay.
    assert len(kept["near_copies"]) > 0.7 * len(before)

    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, small_dir).collect()
    assert {p.doc_id for p in pieces} == kept["near_copies"]
    filled = {}
    for piece in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert piece.offset == filled.get(piece.sequence_id, 0)
        filled[piece.sequence_id] = piece.offset + piece.length
    assert max(filled.values()) <= 2048
