"""Vectors of different lengths under one label. All vectors are made up for the tests."""

from __future__ import annotations

import numpy as np

from encore.llm import vectors


def test_vectors_link_only_at_equal_length(spark):
    rng = np.random.default_rng(3)
    rows = []
    for i in range(600):
        size = 8 if i % 2 else 16
        base = np.random.default_rng(i // 6).normal(size=16)[:size]
        rows.append((i, (base + rng.normal(scale=0.001, size=size)).tolist(), "x"))
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vectors.near_vectors(table).collect()}
    assert got == {i: (2, i // 6 * 6 + i % 2, i % 6 < 2) for i in range(600)}
