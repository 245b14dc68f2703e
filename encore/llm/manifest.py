"""A Merkle manifest of a table of documents, with a proof for every row.

Each row is a leaf, a digest of its columns. Leaves stand in one tree per
group, in the order of their id, and the roots of these trees are the leaves
of a last one. A tree grows level by level: every node computes the indices of
its siblings and joins the nodes of its level on them. The node in slot 0 of a
run then knows all digests of the run and emits the parent.

What stands left and right of a node on its way to the root is the same for
all of its children, so it is handed down from the roots to the leaves. With
it, a single row is enough to recompute the root.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from encore.llm.store import save

FAN_OUT = 8
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
# The digests left and right of a node in its run, as bytes one after another.
STEP = "struct<left: binary, right: binary>"
# monotonically_increasing_id keeps the row number within a partition in this many bits.
ROW_BITS = 33


def leaf_digest(columns: Sequence[str | Column] = LEAF_COLUMNS) -> Column:
    """SHA-256 of the columns: each as its number of bytes, a colon and its text, or ``-`` if NULL."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def _in_order(leaves: DataFrame, order: str) -> DataFrame:
    """Add each leaf's place in its tree by ``order``, from 0, and n, the leaves of the tree.

    Rows are sorted in ranges, so a tree of any size is shared among tasks;
    only the row counts of each range and tree are summed up in order.
    """
    ranges = leaves.repartitionByRange("tree", order).sortWithinPartitions("tree", order)
    ranges = save(ranges.withColumn("at", F.monotonically_increasing_id()), "manifest_ranges")
    ranges = ranges.withColumn("part", F.shiftright("at", ROW_BITS))
    pieces = ranges.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("rows"))
    tree = W.partitionBy("tree")
    before = F.sum("rows").over(tree.orderBy("part").rowsBetween(W.unboundedPreceding, W.currentRow)) - F.col("rows")
    pieces = pieces.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("rows").over(tree).alias("n"))
    return ranges.join(pieces, ["tree", "part"]).withColumn("place", F.col("at") + F.col("shift")).drop("part", "at", "shift")


def _text(digests: Column | str) -> Column:
    """Digests, one after another, as hexadecimal text."""
    return F.lower(F.hex(digests))


def _beside(nodes: DataFrame, fan_out: int) -> DataFrame:
    """Add to each node (tree, place, digest and more) the digests left and right of it in its run."""
    slot = F.col("place") % fan_out
    if fan_out == 2:
        asking = nodes.withColumn("sibling", F.col("place").bitwiseXOR(F.lit(1)))
    else:
        offsets = F.sequence(F.lit(1), F.lit(fan_out - 1))
        siblings = F.transform(offsets, lambda o: F.col("place") - slot + (slot + o) % fan_out)
        asking = nodes.withColumn("sibling", F.explode(siblings))
    siblings = nodes.select("tree", F.col("place").alias("sibling"), F.col("digest").alias("other"))
    runs = asking.select("tree", "place", "sibling").join(siblings, ["tree", "sibling"])
    runs = runs.groupBy("tree", "place").agg(F.array_sort(F.collect_list(F.struct("sibling", "other"))).alias("others"))  # under fan_out each
    side = lambda keep: F.aggregate(F.filter("others", keep), F.lit(b""), lambda all, s: F.concat(all, s.other))
    left, right = side(lambda s: s.sibling < F.col("place")), side(lambda s: s.sibling > F.col("place"))
    runs = runs.select("tree", "place", F.struct(left.alias("left"), right.alias("right")).alias("beside"))
    alone = F.struct(F.lit(b"").alias("left"), F.lit(b"").alias("right"))
    return nodes.join(runs, ["tree", "place"], "left").withColumn("beside", F.coalesce("beside", alone))


def _levels(leaves: DataFrame, fan_out: int) -> list[DataFrame]:
    """The levels of all trees from the leaves (tree, place, n, digest and more) up; n is a tree's nodes on the level, 1 at its root."""
    levels, nodes = [], leaves
    width = leaves.agg(F.max("n")).first()[0] or 0
    while width > 1:
        grown = _beside(nodes.where("n > 1"), fan_out)
        levels.append(save(grown.unionByName(nodes.where("n = 1"), allowMissingColumns=True), "manifest_level"))
        first = levels[-1].where((F.col("n") > 1) & (F.col("place") % fan_out == 0))
        whole = F.unhex(F.sha2(_text(F.concat("digest", "beside.right")), 256))
        nodes = first.select("tree", *[F.ceil(F.col(c) / fan_out).alias(c) for c in ("place", "n")], whole.alias("digest"))
        width = -(-width // fan_out)
    return [*levels, save(nodes.withColumn("beside", F.lit(None).cast(STEP)), "manifest_level")]


def _ways_up(levels: list[DataFrame], roots: DataFrame, fan_out: int) -> DataFrame:
    """The leaves, each with its tree's row in ``roots`` and the steps up to the root put ahead of those there."""
    above = None
    for level in reversed(levels):
        columns = level.drop("n", "beside").columns + roots.drop("tree").columns
        ways = level.where("n = 1").join(roots, "tree").select(columns)
        if above is not None:
            parents = save(above.drop("digest"), "manifest_ways").withColumnRenamed("place", "parent")
            children = level.where("n > 1").withColumn("parent", F.floor(F.col("place") / fan_out))
            children = children.join(parents, ["tree", "parent"])
            ways = ways.union(children.withColumn("steps", F.concat(F.array("beside"), "steps")).select(columns))
        above = ways
    return above


def build_manifest(
    documents: DataFrame,
    columns: Sequence[str] = LEAF_COLUMNS,
    group: str = "lang",
    order: str = "doc_id",
    carry: Sequence[str] = (),
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Digests and proofs that tie every row to one root.

    ``order`` must be unique and not NULL. Groups stand in binary order of
    their text, NULL first and apart from the empty text. While a tree has
    several nodes, each run of ``fan_out`` of them becomes a parent, the
    SHA-256 of their digests as hexadecimal text; the last run may be shorter.
    Returns one row per row: the ``order`` column, leaf, subroot (of its
    group), root, steps (what stands left and right of it on each level, from
    the leaf up) and the columns named in ``carry``. An empty table has no rows.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    kept = F.struct(*[F.col(c).alias(f"carry{i}") for i, c in enumerate([order, *carry])])
    digest = F.unhex(leaf_digest(columns)).alias("digest")
    leaves = documents.select(tree.alias("tree"), F.col(order).alias("order"), digest, kept.alias("kept"))
    levels = _levels(save(_in_order(leaves, "order").drop("order"), "manifest_leaves"), fan_out)

    subroots = levels[0].where("n = 1").select("tree", "digest")
    for level in levels[1:]:
        subroots = subroots.union(level.where("n = 1").select("tree", "digest"))
    subroots = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    top = _levels(save(_in_order(subroots, "name"), "manifest_subroots"), fan_out)
    root = top[-1].select("tree", F.col("digest").alias("root"), F.array().cast(f"array<{STEP}>").alias("steps"))
    trees = _ways_up(top, root, fan_out).select(F.col("name").alias("tree"), F.col("digest").alias("subroot"), "root", "steps")

    proven = _ways_up(levels, save(trees, "manifest_trees"), fan_out)
    names = [order, "leaf", "subroot", "root", "steps", *carry]
    digests = [_text(c) for c in ("digest", "subroot", "root")]
    return proven.select("kept.carry0", *digests, "steps", *[f"kept.carry{i + 1}" for i in range(len(carry))]).toDF(*names)


def proof_digest(steps: str = "steps") -> Column:
    """SHA-256 of all digests of a proof, from the leaf up and left to right."""
    return F.sha2(F.array_join(F.transform(steps, lambda s: _text(F.concat(s.left, s.right))), ""), 256)


def folded_root(leaf: str | Column, steps: str = "steps") -> Column:
    """The root that follows from a leaf's digest and its proof; it differs from the true one if the row was changed."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(steps, start, lambda digest, s: F.sha2(F.concat(_text(s.left), digest, _text(s.right)), 256))
