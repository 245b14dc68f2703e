"""Near-duplicate documents by weighted Jaccard similarity of word shingles.

Signatures follow BagMinHash. A shingle's weight is how often it occurs, and
each shingle runs a Poisson process over every binary range of weights. The
points arrive in ascending order and fall on random registers, which keep
their earliest; a point counts if its place in the range lies below the
weight. A process ends once it has passed the last register's value, so few
points are drawn. Two documents agree on a register with a probability equal
to their weighted Jaccard similarity.

Documents that share a band of registers may be similar. Most are united by
comparing them with a hub: first every document meets the hub of its largest
band, then the hubs of all its bands. What hubs leave apart is compared in
full: every two documents that share a band and are in different groups. For
that, tasks hold a block or two of members at a time. They pass on only as many
pairs as it takes to connect the members that are alike, never all pairs.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from encore.llm.components import components
from encore.llm.store import Scratch, save

SIMILARITY = 0.8
SHINGLE = 5
BANDS = 32
ROWS = 6
REGISTERS = BANDS * ROWS
# Documents as similar as SIMILARITY differ in more than this many four-bit registers with a probability of 0.0001.
FAR = 56
BLOCK_CHARS = 1 << 20  # text handled at a time, which bounds a task's memory
KNOWN_WORDS = 2_000_000
BLOCK_MEMBERS = 512  # members of a band that meet the same number of others at a time
BLOCK_BYTES = 16 << 20  # elements in such a block, about


def _mix(x: np.ndarray) -> np.ndarray:
    """A well-mixed hash of 64-bit numbers (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _unit(x: np.ndarray) -> np.ndarray:
    """Hashes as numbers above 0 and at most 1."""
    return ((x >> np.uint64(11)).astype(np.float64) + 1) / (1 << 53)


class Shingler:
    """Turns texts into shingle hashes with weights, remembering the hashes of words."""

    def __init__(self) -> None:
        self.forget()

    def forget(self) -> None:
        self.numbers: defaultdict[str, int] = defaultdict()
        self.numbers.default_factory = self.numbers.__len__
        self.hashes = np.zeros(0, np.uint64)

    def __call__(self, texts: list[str | None]) -> list[tuple[np.ndarray, np.ndarray]]:
        if len(self.numbers) > KNOWN_WORDS:
            self.forget()
        codes = [np.fromiter(map(self.numbers.__getitem__, (t or "").lower().split()), np.int64) for t in texts]
        if len(self.numbers) > len(self.hashes):
            new = np.array(list(self.numbers)[len(self.hashes) :], object)
            self.hashes = np.concatenate([self.hashes, pd.util.hash_array(new, categorize=False)])
        out = []
        for code in codes:
            words = self.hashes[code]
            size = min(SHINGLE, len(words))
            shingles = np.zeros(len(words) - size + 1 if size else 0, np.uint64)
            for i in range(size):
                shingles = _mix(shingles + words[i : len(words) - size + 1 + i])
            out.append(np.unique(shingles, return_counts=True))
        return out


def signatures(bags: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """One row of REGISTERS hashes per bag of (shingles, weights); bags must not be empty."""
    doc = np.repeat(np.arange(len(bags)), [len(s) for s, _ in bags])
    shingle = np.concatenate([s for s, _ in bags])
    weight = np.concatenate([w for _, w in bags]).astype(np.float64)
    # The ranges [0, 1), [1, 2), [2, 4), ... that reach into each weight.
    parts = []
    level, low, high = 0, 0.0, 1.0
    here = np.arange(len(doc))
    while len(here):
        parts.append((here, np.full(len(here), level), np.full(len(here), low), np.full(len(here), high - low)))
        level, low, high = level + 1, high, 2 * high
        here = here[weight[here] > low]
    at, level, low, width = (np.concatenate(p) for p in zip(*parts))
    state = _mix(shingle[at] + np.uint64(0x9E3779B97F4A7C15) * (level + 1).astype(np.uint64))
    doc, weight = doc[at], weight[at]
    time = np.zeros(len(at))
    first = np.full(len(bags) * REGISTERS, np.inf)
    value = np.zeros(len(bags) * REGISTERS, np.uint64)
    while len(at):
        state = _mix(state + np.uint64(0x9E3779B97F4A7C15))
        time = time - np.log(_unit(state)) / width
        place = _mix(state ^ np.uint64(0xD1B54A32D192ED03))
        inside = low + width * (1 - _unit(place)) < weight
        register = doc * REGISTERS + (_mix(place) % np.uint64(REGISTERS)).astype(np.int64)
        hit = np.flatnonzero(inside & (time < first[register]))
        hit = hit[np.argsort(-time[hit], kind="stable")]  # the earliest is written last
        first[register[hit]] = time[hit]
        value[register[hit]] = place[hit]
        limit = first.reshape(-1, REGISTERS).max(1)
        going = np.flatnonzero(time < limit[doc])
        state, time, doc, weight, low, width = (x[going] for x in (state, time, doc, weight, low, width))
        at = going
    return value.reshape(-1, REGISTERS)


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows in blocks of about BLOCK_CHARS; a longer text comes alone."""
    for batch in batches:
        block = batch["text"].str.len().cumsum() // BLOCK_CHARS
        for _, part in batch.groupby(block.to_numpy()):
            yield part


def _sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each text's bands, hashes that differ from band to band, and the last bits of its registers."""
    shingler = Shingler()
    for part in _blocks(batches):
        bags = shingler(part["text"].tolist())
        full = [i for i, (s, _) in enumerate(bags) if len(s)]
        if not full:
            continue
        rows = signatures([bags[i] for i in full])
        bands = np.tile(np.arange(BANDS, dtype=np.uint64), (len(full), 1))
        for i in range(ROWS):
            bands = _mix(bands + rows.reshape(-1, BANDS, ROWS)[:, :, i])
        four = (rows & np.uint64(15)).astype(np.uint8)
        bits = (four[:, ::2] << 4 | four[:, 1::2]).view(np.int64)
        yield pd.DataFrame({"doc_id": part["doc_id"].to_numpy()[full], "bands": list(bands.view(np.int64)), "bits": list(bits)})


def _elements(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each text's shingles as distinct numbers, repeats told apart by their count."""
    shingler = Shingler()
    for part in _blocks(batches):
        sets = []
        for shingles, weights in shingler(part["text"].tolist()):
            repeat = np.arange(weights.sum()) - np.repeat(np.cumsum(weights) - weights, weights)
            sets.append(np.sort(_mix(np.repeat(shingles, weights) + repeat.astype(np.uint64))).tobytes())
        yield pd.DataFrame({"doc_id": part["doc_id"], "elements": sets})


@F.pandas_udf(DoubleType())
def similarity(a: pd.Series, b: pd.Series) -> pd.Series:
    """Weighted Jaccard similarity of two sorted sets of elements."""
    out = []
    for x, y in zip(a, b):
        x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
        both = len(np.intersect1d(x, y, assume_unique=True))
        out.append(both / (len(x) + len(y) - both))
    return pd.Series(out)


def _near(a: str, b: str) -> Column:
    """Whether two documents may be similar enough, by four bits of each register."""
    differ = F.lit(0)
    for i in range(REGISTERS // 16):
        x = F.col(a)[i].bitwiseXOR(F.col(b)[i])
        for shift in (1, 2):
            x = x.bitwiseOR(F.shiftrightunsigned(x, shift))
        differ = differ + F.bit_count(x.bitwiseAND(F.lit(0x1111111111111111)))
    return differ <= FAR


def _side(df: DataFrame, column: str, a: str, b: str) -> DataFrame:
    return df.select(F.col("doc_id").alias(a), F.col(column).alias(b))


def _maybe_near(pairs: DataFrame, signed: DataFrame, tables: Scratch) -> DataFrame:
    """The pairs (a, b) whose registers are alike enough."""
    pairs = tables.save(pairs.distinct(), "near_pairs")
    pairs = pairs.join(_side(signed, "bits", "a", "x"), "a").join(_side(signed, "bits", "b", "y"), "b")
    return pairs.where(_near("x", "y")).select("a", "b")


def _links(pairs: DataFrame, documents: DataFrame, threshold: float, tables: Scratch) -> DataFrame:
    """The pairs (a, b) that are similar enough, compared exactly over whole texts."""
    pairs = tables.save(pairs.distinct(), "near_pairs")
    wanted = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
    sets = tables.save(documents.join(wanted, "doc_id", "left_semi").mapInPandas(_elements, "doc_id long, elements binary"), "near_sets")
    compared = pairs.join(_side(sets, "elements", "a", "x"), "a").join(_side(sets, "elements", "b", "y"), "b")
    return tables.save(compared.where(similarity("x", "y") >= threshold).select("a", "b"), "near_links")


def _placed(members: DataFrame, links: DataFrame, tables: Scratch) -> DataFrame:
    """The members of bands with the group that the links so far put them in."""
    groups = tables.save(components(links), "near_groups").toDF("doc_id", "group")
    placed = members.join(groups, "doc_id", "left").withColumn("group", F.coalesce("group", "doc_id"))
    return tables.save(placed, "near_placed")


def _unlike(bits: np.ndarray, group: np.ndarray, first: np.ndarray, two: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The members to compare, left and right, and which of these pairs may be similar enough and are in different groups.

    With ``two`` blocks, told apart by ``first``, the members of one meet those of the other.
    """
    left, right = (np.flatnonzero(first), np.flatnonzero(~first)) if two else (np.arange(len(bits)),) * 2
    differ = np.zeros((len(left), len(right)), np.uint8)
    for word in bits.T:
        x = word[left][:, None] ^ word[right]
        x |= x >> np.uint64(1)
        x |= x >> np.uint64(2)
        differ += np.bitwise_count(x & np.uint64(0x1111111111111111))
    return left, right, (differ <= FAR) & (group[left][:, None] != group[right])


def _forest(left: np.ndarray, right: np.ndarray, linked: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Fewer than ``n`` of the linked pairs, which connect the same members as all of them."""
    near = np.zeros((n, n), bool)
    near[np.ix_(left, right)] = linked
    near |= near.T
    fresh, a, b = near.any(1), [], []
    while fresh.any():
        start = int(fresh.argmax())
        fresh[start], reached = False, [start]
        while reached:
            i = reached.pop()
            others = np.flatnonzero(near[i] & fresh)
            fresh[others] = False
            a.append(np.full(len(others), i))
            b.append(others)
            reached += others.tolist()
    return np.concatenate(a), np.concatenate(b)


def _similar(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray, wanted: np.ndarray, threshold: float) -> np.ndarray:
    """Which of the wanted pairs are similar enough, by their whole sets of elements."""
    sizes = np.array([len(s) for s in sets])
    distinct, codes = np.unique(np.concatenate(sets), return_inverse=True)
    codes = np.split(codes, np.cumsum(sizes)[:-1])
    linked, mark = np.zeros_like(wanted), np.zeros(len(distinct), np.int64)
    others = np.concatenate([codes[j] for j in right])
    starts = np.cumsum(sizes[right]) - sizes[right]
    for row in np.flatnonzero(wanted.any(1)):
        mark[codes[left[row]]] = 1
        both = np.add.reduceat(mark[others], starts)
        linked[row] = wanted[row] & (both / (sizes[left[row]] + sizes[right] - both) >= threshold)
        mark[codes[left[row]]] = 0
    return linked


def _connecting(threshold: float | None = None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function of rows of members that returns pairs (a, b) which connect those that may be similar enough.

    With a threshold, members have elements, and only pairs that are in fact similar enough connect.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for two, cell in zip(batch.column("two").to_pylist(), batch.column("members")):
                doc_id, group, first, bits, *elements = cell.values.flatten()
                doc_id, group, first = (x.to_numpy(zero_copy_only=False) for x in (doc_id, group, first))
                bits = bits.flatten().to_numpy().view(np.uint64).reshape(len(doc_id), -1)
                left, right, linked = _unlike(bits, group, first, two)
                if threshold is not None and linked.any():
                    sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in elements[0]]
                    linked = _similar(sets, left, right, linked, threshold)
                if linked.any():
                    a, b = _forest(left, right, linked, len(doc_id))
                    yield pa.RecordBatch.from_arrays([pa.array(doc_id[a]), pa.array(doc_id[b])], ["a", "b"])

    return run


def _cells(members: DataFrame, key: str, *columns: str) -> DataFrame:
    """The members of each key in rows of one or two blocks, such that every two members meet in a row.

    ``members`` needs the key, the number of its blocks, doc_id, group, bits and ``columns``. No task holds
    all members of a large key.
    """
    dealt = members.withColumn("own", F.pmod(F.xxhash64("doc_id"), "blocks"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    member = F.struct("doc_id", "group", (F.col("own") < F.col("other")).alias("first"), "bits", *columns)
    cells = dealt.groupBy(key, F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    return cells.agg(F.collect_list(member).alias("members")).select((F.col("low") < F.col("high")).alias("two"), "members")


def _links_apart(placed: DataFrame, signed: DataFrame, documents: DataFrame, threshold: float, tables: Scratch) -> DataFrame:
    """Links (a, b) that connect all similar documents which share a band and are in different groups.

    Documents whose registers are alike in a band, directly or through others,
    form a family. Whole texts are compared within families, so each text
    travels once per block of its family and not once per pair.
    """
    bits = signed.select("doc_id", "bits")
    mixed = placed.groupBy("band").agg(F.count("*").alias("n"), F.min("group").alias("low"), F.max("group").alias("high"))
    mixed = mixed.where("low < high").select("band", F.ceil(F.col("n") / BLOCK_MEMBERS).alias("blocks"))
    members = placed.select("band", "doc_id", "group").join(mixed, "band").join(bits, "doc_id")
    alike = tables.save(_cells(members, "band").mapInArrow(_connecting(), "a long, b long"), "near_apart")

    others = tables.save(components(alike), "near_components").toDF("doc_id", "family")
    families = tables.save(others.union(others.select("family", "family").distinct()), "near_families")
    sets = documents.join(families, "doc_id", "left_semi").mapInPandas(_elements, "doc_id long, elements binary")
    sets = tables.save(sets, "near_sets")
    members = families.join(placed.select("doc_id", "group").distinct(), "doc_id").join(bits, "doc_id").join(sets, "doc_id")
    blocks = F.greatest(F.ceil(F.count("*") / BLOCK_MEMBERS), F.ceil(F.sum(F.length("elements")) / BLOCK_BYTES))
    sizes = families.join(sets, "doc_id").groupBy("family").agg(blocks.alias("blocks"))
    cells = _cells(members.join(sizes, "family"), "family", "elements")
    return tables.save(cells.mapInArrow(_connecting(threshold), "a long, b long"), "near_links")


def near_copies(documents: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """Group documents that are near copies of each other, directly or through others.

    ``documents`` needs a unique doc_id and text; other columns are ignored.
    Returns doc_id, group_id (the smallest doc_id of the group) and kept
    (whether the document is that one). Equal texts always share a group; a
    NULL text counts as empty, and texts without words match equal texts only.
    An empty table has no groups.
    """
    documents = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    keys = save(documents.select("doc_id", F.xxhash64("text").alias("p"), F.xxhash64(F.lit(1), "text").alias("q")), "text_keys")
    firsts = save(keys.groupBy("p", "q").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1"), "text_firsts")
    copies = save(keys.join(firsts, ["p", "q"]).where("doc_id > first").select("first", "doc_id"), "text_copies")

    tables = Scratch()
    signed = tables.save(documents.mapInPandas(_sign, "doc_id long, bands array<long>, bits array<long>"), "near_signatures")
    members = signed.select("doc_id", "bands").join(copies, "doc_id", "left_anti").select(F.explode("bands").alias("band"), "doc_id")
    shared = tables.save(members.groupBy("band").agg(F.count("*").alias("n")).where("n > 1"), "near_bands")
    members = tables.save(members.join(shared, "band"), "near_members")
    # A good hub is a member that meets most others over all bands, such as the original of many variants.
    largest = F.max(F.struct("n", "band")).alias("largest")
    met = members.groupBy("doc_id").agg(F.sum("n").alias("met"), largest)
    members = members.join(met, "doc_id").select("band", "doc_id", "met", (F.col("band") == F.col("largest.band")).alias("home"))
    members = tables.save(members, "near_members")

    links = copies.toDF("a", "b")
    for at_home in (True, False):
        placed = _placed(members, links, tables)
        best = F.max(F.struct("met", (-F.col("doc_id")).alias("id"), "group")).alias("best")
        hubs = placed.groupBy("band").agg(best).select("band", (-F.col("best.id")).alias("hub"), F.col("best.group").alias("hub_group"))
        hubs = tables.save(hubs, "near_hubs")
        met = (placed.where("home") if at_home else placed).join(hubs, "band").where(F.col("group") != F.col("hub_group"))
        met = met.select(F.least("doc_id", "hub").alias("a"), F.greatest("doc_id", "hub").alias("b"))
        links = links.union(_links(_maybe_near(met, signed, tables), documents, threshold, tables))
    links = links.union(_links_apart(_placed(members, links, tables), signed, documents, threshold, tables))
    groups = save(components(links), "near_groups").toDF("doc_id", "group")
    tables.clear()
    joined = keys.select("doc_id").join(groups, "doc_id", "left")
    group = F.coalesce("group", "doc_id")
    return joined.select("doc_id", group.alias("group_id"), (group == F.col("doc_id")).alias("kept"))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group the near copies in the table of documents: doc_id, group_id and kept."""
    return near_copies(spark.read.parquet(f"{folder}/documents.parquet"))
