"""Merkle manifests against trees built in plain Python. All rows are made up for the tests."""

from __future__ import annotations

import hashlib

import pytest

from encore.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, root string, tree string"


def digest(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf(row: tuple) -> str:
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]])


def grow(digests: list[str], fan_out: int) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and per leaf what stands left and right of it on each level."""
    proofs = [[] for _ in digests]
    below = [[i] for i in range(len(digests))]
    while len(digests) > 1:
        parents, leaves = [], []
        for start in range(0, len(digests), fan_out):
            run = digests[start : start + fan_out]
            for i in range(len(run)):
                for one in below[start + i]:
                    proofs[one].append(("".join(run[:i]), "".join(run[i + 1 :])))
            parents.append(digest(*run))
            leaves.append(sum(below[start : start + fan_out], []))
        digests, below = parents, leaves
    return digests[0], proofs


@pytest.mark.parametrize("fan_out", [2, 3, 8])
def test_manifest_matches_plain_trees(spark, fan_out):
    sizes = {None: 3, "": 1, "de": 8, "en": 131, "é": 2, "zh": 65}
    rows, number = [], 0
    for lang, size in sizes.items():
        for _ in range(size):
            number += 1
            text = None if number % 7 == 0 else "Ää same text" * (number % 3)
            rows.append((number * 37 % 1009, None if number % 5 == 0 else "s", lang, len(text or "") or None, text, "clash", "clash"))
    documents = spark.createDataFrame(rows, SCHEMA)
    got = {r.doc_id: r for r in manifest.build_manifest(documents, carry=["tree"], fan_out=fan_out).collect()}
    assert len(got) == len(rows)

    order = sorted(sizes, key=lambda lang: (lang is not None, (lang or "").encode()))
    members = {lang: sorted((r for r in rows if r[2] == lang), key=lambda r: r[0]) for lang in order}
    trees = {lang: grow([leaf(r) for r in members[lang]], fan_out) for lang in order}
    root, ways = grow([trees[lang][0] for lang in order], fan_out)
    for lang, way in zip(order, ways):
        for row, proof in zip(members[lang], trees[lang][1]):
            one = got[row[0]]
            assert (one.leaf, one.subroot, one.root, one.tree) == (leaf(row), trees[lang][0], root, "clash")
            assert [(s.left.hex(), s.right.hex()) for s in one.steps] == proof + way


def test_changed_rows_do_not_fold_to_the_root(spark):
    rows = [(i, "s", "en", 1, f"text {i}", "", "") for i in range(20)]
    documents = spark.createDataFrame(rows, SCHEMA)
    proofs = manifest.build_manifest(documents).drop("leaf")
    claimed = [(*r[:4], r[4] + "!" * (i == 4), "", "") for i, r in enumerate(rows)]
    claims = spark.createDataFrame(claimed, SCHEMA).select("doc_id", manifest.leaf_digest().alias("leaf"))
    checked = proofs.join(claims, "doc_id").withColumn("folded", manifest.folded_root("leaf"))
    assert [r.doc_id for r in checked.collect() if r.folded != r.root] == [4]


def test_one_row_and_no_rows(spark):
    documents = spark.createDataFrame([(5, None, None, None, None, None, None)], SCHEMA)
    (row,) = manifest.build_manifest(documents).collect()
    assert row.leaf == row.subroot == row.root == digest("1:5----") and row.steps == []
    assert manifest.build_manifest(documents.limit(0)).count() == 0
