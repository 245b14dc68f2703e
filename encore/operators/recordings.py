"""Catalogue rows that are one recording under several track ids or spellings.

Names that differ by up to two edits are found without comparing all rows.
Two edits leave at least one of three parts of a text as it was. So every row
is filed under the parts of one name together with the whole other name, and
under halves of both names for one edit in each. Only rows that share such a
key are compared. Titles with different digits are never the same recording,
so the digits belong to every key too, which keeps numbered tracks apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.session import materialize

EDITS = 2
# One edit for so many characters of the shorter row's names.
CHARACTERS_PER_EDIT = 10
UNKNOWN_ARTISTS = ("", "na", "n/a", "nan", "null", "none")


def plain_name(name: str) -> Column:
    """A name in lower case, trimmed, with single spaces."""
    return F.lower(F.trim(F.regexp_replace(name, r"\s+", " ")))


def _thirds(text: Column) -> Column:
    """Parts that texts at most two edits apart have in common: the first, last or, one place off, middle third.

    Parts are measured by the shorter of two texts, which may be this one or
    one up to two characters shorter.
    """

    def parts(n: Column) -> Column:
        third = F.floor(n / 3).cast("int")
        part = lambda kind, start, length: F.concat_ws(":", F.lit(kind), n, F.substr(text, start, length))
        middle = [part("middle", third + 1 + shift, n - 2 * third) for shift in (-1, 0, 1)]
        return F.array(part("first", F.lit(1), third), part("last", F.length(text) - third + 1, third), *middle)

    return F.flatten(F.transform(F.sequence(F.greatest(F.lit(1), F.length(text) - EDITS), F.length(text)), parts))


def _halves(text: Column) -> Column:
    """Parts that texts one edit apart have in common: the first or the last half."""

    def parts(n: Column) -> Column:
        half = F.floor(n / 2).cast("int")
        part = lambda kind, start, length: F.concat_ws(":", F.lit(kind), n, F.substr(text, start, length))
        return F.array(part("first", F.lit(1), half), part("last", F.length(text) - (n - half) + 1, n - half))

    return F.flatten(F.transform(F.sequence(F.greatest(F.lit(1), F.length(text) - 1), F.length(text)), parts))


def similar_names(names: DataFrame) -> DataFrame:
    """Pairs a, b of ids whose names nearly agree. ``names`` has id, artist and title, each pair of names once."""
    artist, title = F.col("artist"), F.col("title")
    digits = F.regexp_replace(title, "[^0-9]", "")
    key = lambda kind, *parts: F.xxhash64(F.lit(kind), digits, *parts)
    both = F.flatten(F.transform(_halves(artist), lambda a: F.transform(_halves(title), lambda t: key("both", a, t))))
    keys = F.array_distinct(
        F.concat(
            F.transform(_thirds(title), lambda t: key("title", artist, t)),
            F.transform(_thirds(artist), lambda a: key("artist", a, title)),
            both,
        )
    )
    long_enough = names.where(F.length("artist") + F.length("title") >= CHARACTERS_PER_EDIT)
    filed = materialize(long_enough.select("id", F.explode(keys).alias("key")), "name_keys")
    shared = filed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key")
    filed = materialize(filed.join(shared, "key"), "name_keys")
    pairs = filed.withColumnRenamed("id", "a").join(filed.withColumnRenamed("id", "b"), "key").where("a < b")
    pairs = materialize(pairs.select("a", "b").distinct(), "name_pairs")
    for side in "ab":
        pairs = pairs.join(names.select(F.col("id").alias(side), F.struct("artist", "title", digits.alias("digits")).alias(f"name_{side}")), side)
    edits = F.levenshtein("name_a.artist", "name_b.artist") + F.levenshtein("name_a.title", "name_b.title")
    length = lambda side: F.length(f"name_{side}.artist") + F.length(f"name_{side}.title")
    near = (edits <= EDITS) & (edits * CHARACTERS_PER_EDIT <= F.least(length("a"), length("b")))
    return pairs.where(near & (F.col("name_a.digits") == F.col("name_b.digits"))).select("a", "b")


def smallest_reachable(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """For each node (id) the smallest id that links (a, b) lead to: id and root.

    In each round a node takes the smallest root among its neighbours, and
    then that root's own, which halves the way that is left.
    """
    both = materialize(links.union(links.select("b", "a")).distinct(), "recording_links")
    roots = materialize(nodes.select("id", F.col("id").alias("root")), "recording_roots")
    while True:
        seen = both.join(roots, F.col("b") == F.col("id")).select(F.col("a").alias("id"), "root")
        nearest = seen.union(roots).groupBy("id").agg(F.min("root").alias("root"), F.max("root").alias("largest"))
        nearest = materialize(nearest, "recording_roots")
        if nearest.where("root < largest").isEmpty():
            return roots
        next_roots = nearest.select(F.col("id").alias("root"), F.col("root").alias("further"))
        roots = materialize(nearest.select("id", "root").join(next_roots, "root").select("id", F.col("further").alias("root")), "recording_roots")


def catalogue_recordings(songs: DataFrame) -> DataFrame:
    """The recording of each catalogue row: id and recording_id, the smallest id of its rows.

    Rows are one recording if they share a track id, or if artists and title
    nearly agree: together at most two edits, one for every ten characters,
    and the same digits in the title. Rows without a known artist or a title
    are only joined by track id.
    """
    rows = materialize(songs.select("id", "track_id", plain_name("artists").alias("artist"), plain_name("track_name").alias("title")), "catalogue_names")
    named = rows.where(~F.col("artist").isin(*UNKNOWN_ARTISTS) & (F.col("title") != ""))
    names = materialize(named.groupBy("artist", "title").agg(F.min("id").alias("id")), "catalogue_names")
    same_name = named.join(names.withColumnRenamed("id", "first"), ["artist", "title"]).select("id", "first")
    tracks = rows.where("track_id IS NOT NULL").groupBy("track_id").agg(F.min("id").alias("first"))
    same_track = rows.join(tracks, "track_id").select("id", "first")
    links = same_name.union(same_track).where("id <> first").toDF("a", "b").union(similar_names(names))
    return smallest_reachable(rows, links).select("id", F.col("root").alias("recording_id"))
