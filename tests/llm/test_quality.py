"""Quality scores on held-out documents. All texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np

from encore.llm import quality


def made_up_documents(n: int) -> list[tuple[int, str, int]]:
    """Plain sentences (1), and texts of shouted or decorated words (0), mostly of words seen once."""
    rng = random.Random(8)
    syllables = ["ka", "lo", "mi", "ter", "sun", "ve", "dra", "po"]
    common = ["the", "of", "and", "to", "is"]
    word = lambda: rng.choice(common) if rng.random() < 0.4 else "".join(rng.choices(syllables, k=rng.randint(2, 5)))
    rows = []
    for i in range(n):
        good = rng.random() < 0.7
        words = [word() for _ in range(rng.randint(15, 80))]
        rows.append((i, " ".join(words) + "." if good else " ".join(w + rng.choice(["***", " |", "!!"]) for w in words), int(good)))
    return rows


def test_held_out_documents_are_told_apart(spark):
    rows = made_up_documents(700)
    documents = spark.createDataFrame([(i, t, "x") for i, t, _ in rows], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows if i % 5], "doc_id long, quality int")
    labels = labels.union(spark.createDataFrame([(0, None), (5, 7)], labels.schema))  # neither good nor poor
    scores = {r.doc_id: r.score for r in quality.score(documents, quality.learn(documents, labels)).collect()}
    assert len(scores) == len(rows) and all(0 <= s <= 1 for s in scores.values())
    held = [(scores[i], q) for i, _, q in rows if i % 5 == 0]
    assert np.mean([(s >= 0.5) == (q == 1) for s, q in held]) > 0.95


def test_word_vectors_do_not_depend_on_partitions(spark):
    documents = spark.createDataFrame([(i, t) for i, t, _ in made_up_documents(60)], "doc_id long, text string")
    few, many = (quality.word_vectors(documents.repartition(n)) for n in (1, 7))
    np.testing.assert_allclose(few, many, atol=1e-6)


def test_contexts_are_summed_over_near_words():
    index = quality.index_vectors()
    words = quality.Words()
    a, b, c, d = (int(words(w)[0]) for w in ("one", "two", "three", "four"))
    sums, counts = np.zeros((quality.ROWS, quality.WIDTH), np.int32), np.zeros(quality.ROWS, np.int64)
    quality.add_contexts(sums, counts, [words("one two three four"), words("two")], index)
    near = lambda *rows: sum(index[r].astype(int) for r in rows)
    assert (sums[a] == near(b, c)).all() and (sums[b] == near(a, c, d)).all() and (sums[d] == near(b, c)).all()
    assert counts[[a, b, c, d]].tolist() == [1, 2, 1, 1]
    assert words("so so so, no, no, no, no").tolist().count(quality.REPEAT) == 7


def test_missing_texts_labels_and_rows(spark):
    rows = [(1, None), (2, ""), (3, " \n"), (4, "word " * 300_000), (4, "again")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, quality int")
    scores = [r.score for r in quality.score(documents, quality.learn(documents, none)).collect()]
    assert scores == [0.5] * 5
    one = spark.createDataFrame([(4, 1)], none.schema)
    assert len({r.score for r in quality.score(documents, quality.learn(documents, one)).where("doc_id < 4").collect()}) == 1
    empty = documents.limit(0)
    assert quality.score(empty, quality.learn(empty, none)).count() == 0
