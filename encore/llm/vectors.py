"""Near copies among embeddings by p-stable hashing and exact cosine checks.

Quantised random projections put unit vectors into buckets, in several
tables. Vectors that share a bucket are compared exactly. Large buckets are
cut into blocks that are compared two at a time, so no task holds a whole
bucket, and links are counted where they are found rather than listed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.components import components
from encore.llm.store import save

COSINE = 0.98
# A pair at the threshold shares a bucket of some table with a probability above 0.999.
TABLES = 20
PROJECTIONS = 6
WIDTH = 1.0
BLOCK = 1024
SEED = 17


def _codes(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """The bucket of each vector in each table."""
    for batch in batches:
        out = pd.Series([None] * len(batch), dtype=object)
        sizes = batch.map(len).to_numpy()
        for size in np.unique(sizes):
            rng = np.random.default_rng(SEED + int(size))
            directions = rng.normal(size=(int(size), TABLES * PROJECTIONS))
            shift = rng.uniform(0, WIDTH, TABLES * PROJECTIONS)
            here = np.flatnonzero(sizes == size)
            steps = np.floor((_unit_rows(batch.iloc[here]) @ directions + shift) / WIDTH).astype(np.int64)
            factors = rng.integers(1, 1 << 62, PROJECTIONS) | 1
            codes = (steps.reshape(len(here), TABLES, PROJECTIONS) * factors).sum(2)
            out.iloc[here] = pd.Series(list(codes), index=here)
        yield out


def _unit_rows(vectors: pd.Series) -> np.ndarray:
    rows = np.stack(vectors.to_list()).astype(np.float64)
    rows /= np.abs(rows).max(1, keepdims=True)  # keeps squares within range
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _compare(group: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Links within a block, or between two blocks, of one bucket.

    Returns per vector how many vectors it links to that share no earlier
    table's bucket, and a vector of its connected part.
    """
    table = int(group["table"].iloc[0])
    side = group["side"].to_numpy()
    rows, codes = _unit_rows(group["embedding"]), np.stack(group["codes"].to_list())
    ids, weight = group["vec_id"].to_numpy(), group["weight"].to_numpy()
    linked = rows @ rows.T >= threshold
    np.fill_diagonal(linked, False)
    if (side == 1).any():  # pairs within one block are compared elsewhere
        linked &= side[:, None] != side[None, :]
    new = linked.copy()
    for earlier in range(table):
        new &= codes[:, earlier][:, None] != codes[:, earlier][None, :]
    part = np.arange(len(ids))
    while True:
        least = np.minimum(part, np.where(linked, part[None, :], len(ids)).min(1))
        least = least[least]
        if (least == part).all():
            break
        part = least
    found = linked.any(1)
    return pd.DataFrame({"vec_id": ids[found], "links": (new @ weight)[found], "to": ids[part][found]})


def _by_group(threshold: float):
    keys = ["label", "size", "table", "code", "first", "second"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rest = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            changed = (rest[keys] != rest[keys].shift()).any(axis=1).to_numpy()
            starts = np.flatnonzero(changed)
            for a, b in zip(starts[:-1], starts[1:]):
                yield _compare(rest.iloc[a:b], threshold)
            rest = rest.iloc[starts[-1] :] if len(starts) else rest  # may go on in the next batch
        if rest is not None and len(rest):
            yield _compare(rest, threshold)

    return run


def near_vectors(vectors: DataFrame, threshold: float = COSINE) -> DataFrame:
    """Link vectors of one label whose cosine is at least ``threshold``.

    ``vectors`` holds a unique vec_id, embedding and label; other columns are
    ignored. Vectors that are NULL, zero or hold NULL or non-finite numbers,
    and those with a NULL label, link with nothing, nor do vectors of
    different lengths. Returns vec_id, n_links, component_id (the smallest
    vec_id reachable by links) and kept (whether that is its own).
    """
    vectors = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"), "label")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    # Equal vectors are compared once, with their number as weight.
    same = save(usable.groupBy("label", "embedding").agg(F.min("vec_id").alias("first"), F.count("*").alias("weight")), "vector_values")
    copies = save(
        usable.join(same.where("weight > 1"), ["label", "embedding"]).select("vec_id", "first", "weight"), "vector_copies"
    )
    codes = F.pandas_udf(_codes, "array<long>")
    coded = save(same.withColumnRenamed("first", "vec_id").withColumn("codes", codes("embedding")), "vector_codes")

    placed = coded.select("vec_id", "label", F.size("embedding").alias("size"), F.posexplode("codes").alias("table", "code"))
    buckets = save(placed.groupBy("label", "size", "table", "code").agg(F.count("*").alias("n")).where("n > 1"), "vector_buckets")
    placed = placed.join(buckets, ["label", "size", "table", "code"])
    blocks = F.ceil(F.col("n") / BLOCK)
    own = F.pmod(F.xxhash64("vec_id"), blocks)
    placed = placed.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
    placed = placed.select(
        "vec_id", "size", "table", "code", F.least("own", "other").alias("first"), F.greatest("own", "other").alias("second"),
        (F.col("own") > F.col("other")).cast("int").alias("side"),
    )
    keys = ["label", "size", "table", "code", "first", "second"]
    rows = placed.join(coded, "vec_id").repartition(*keys).sortWithinPartitions(*keys)
    found = save(rows.mapInPandas(_by_group(threshold), "vec_id long, links long, to long"), "vector_links")

    links = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    pairs = found.select(F.col("vec_id").alias("a"), F.col("to").alias("b")).union(copies.select("first", "vec_id"))
    groups = components(pairs).withColumnRenamed("node", "vec_id")
    counted = vectors.select("vec_id").join(copies, "vec_id", "left").withColumn("value", F.coalesce("first", "vec_id"))
    counted = counted.join(links.withColumnRenamed("vec_id", "value"), "value", "left").join(groups, "vec_id", "left")
    component = F.coalesce("component", "vec_id")
    return counted.select(
        "vec_id",
        (F.coalesce("links", F.lit(0)) + F.coalesce("weight", F.lit(1)) - 1).cast("long").alias("n_links"),
        component.alias("component_id"),
        (component == F.col("vec_id")).alias("kept"),
    )


def near_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Link the near copies in the table of embeddings."""
    return near_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
