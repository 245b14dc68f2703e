"""One large group of variants of a text against a comparison of all pairs. All texts are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa

from encore.llm import near_copies


def bag(text: str) -> Counter:
    words = text.split()
    return Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))


def groups_by_all_pairs(texts: list[str]) -> list[int]:
    bags, group = [bag(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(bags):
        for j, b in enumerate(bags[:i]):
            if group[i] != group[j] and (a & b).total() >= 0.8 * (a | b).total():
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return group


def test_groups_of_many_variants(spark):
    rng = random.Random(6)
    base = [f"w{rng.randint(0, 400)}" for _ in range(220)]
    other = base[:130] + [f"v{i}" for i in range(90)]  # shares bands with the base, but is no near copy
    texts = []
    for _ in range(260):
        words = list(rng.choice([base, base, other]))
        for _ in range(rng.choice([0, 1, 2, 4, 7, 10])):
            words[rng.randrange(len(words))] = f"x{rng.random()}"
        texts.append(" ".join(words))
    want = groups_by_all_pairs(texts)
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.group_id for r in near_copies.near_copies(documents).collect()}
    assert len(set(want)) > 5
    wrong = [i for i, g in enumerate(want) if got[i] != g]
    assert len(wrong) <= 2 and all(got[i] == i for i in wrong)


def test_no_near_copies_and_no_rows(spark):
    documents = spark.createDataFrame([(1, "one two three four five six"), (2, None), (3, "seven")], "doc_id long, text string")
    rows = near_copies.near_copies(documents).collect()
    assert sorted((r.doc_id, r.group_id, r.kept) for r in rows) == [(i, i, True) for i in (1, 2, 3)]
    assert near_copies.near_copies(documents.limit(0)).count() == 0


def test_near_copies_unlike_their_hub(spark, monkeypatch):
    """All documents share all bands, and the first, the hub of every band, is like none of the others."""
    sign = near_copies._sign

    def in_all_bands(batches):
        for part in sign(batches):
            yield part.assign(bands=[list(range(near_copies.BANDS))] * len(part))

    monkeypatch.setattr(near_copies, "_sign", in_all_bands)
    monkeypatch.setattr(near_copies, "BLOCK_MEMBERS", 3)
    texts = [" ".join(f"t{i // 2}w{j}" for j in range(60)) + f" end{i}" for i in range(1, 12)]
    documents = spark.createDataFrame(list(enumerate(texts, 1)), "doc_id long, text string")
    got = {r.doc_id: r.group_id for r in near_copies.near_copies(documents).collect()}
    assert got == {i: max(1, i - i % 2) for i in range(1, 12)}


def test_alike_members_are_connected_without_all_pairs():
    n = 40
    bits = [[7] * (near_copies.REGISTERS // 16)] * n
    members = [{"doc_id": i, "group": i, "first": i % 2 == 0, "bits": b} for i, b in enumerate(bits)]
    whole = [[m | {"elements": np.arange(9 + i // 20 * 9, dtype=np.uint64).tobytes()} for i, m in enumerate(members)]]
    member = pa.struct([("doc_id", pa.int64()), ("group", pa.int64()), ("first", pa.bool_()), ("bits", pa.list_(pa.int64()))])
    with_elements = pa.struct([*member, ("elements", pa.binary())])
    for threshold, cells, links in (
        (None, pa.array([members], pa.list_(member)), n - 1),
        (0.8, pa.array(whole, pa.list_(with_elements)), n - 2),
    ):
        for two in (False, True):
            batch = pa.RecordBatch.from_arrays([pa.array([two]), cells], ["two", "members"])
            pairs = [p for out in near_copies._connecting(threshold)(iter([batch])) for p in out.to_pylist()]
            assert len(pairs) == links
            group = list(range(n))
            for pair in pairs:
                old, new = group[pair["a"]], group[pair["b"]]
                group = [new if g == old else g for g in group]
            assert len(set(group)) == n - links
