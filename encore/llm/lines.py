"""Removal of repeated runs of lines from documents.

The corpus is one sequence of line numbers per document, and its suffixes are
ranked by prefix doubling: from the ranks by the first 2^m lines follow those
by the first 2^(m+1), as ranks of pairs. Suffixes that agree on at least
``min_words`` words of whole lines form an interval of the suffix array with a
long common prefix; all but its first member start a later copy. The copies
that overlap make up the maximal repeated runs, which are deleted.

Blank lines are not part of the sequence: they neither count nor keep the lines
around them apart, and those within or after a deleted run go with it. So every line holds a
word at least and no run needs more than ``min_words`` lines to qualify; the
doubling ends after log2(min_words) rounds however long the repeated runs are.
Lines that occur once take no part in it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from encore.llm.store import save

MIN_WORDS = 50


def number_rows(df: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Number rows from 0 in the order of ``keys``, which must be unique, without gathering them in one task."""
    parts = save(df.repartitionByRange(*keys).withColumn("_part", F.spark_partition_id()), "ranges")
    before = W.orderBy("_part").rowsBetween(W.unboundedPreceding, -1)
    sizes = parts.groupBy("_part").agg(F.count("*").alias("_rows"))  # one row per partition
    sizes = sizes.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    within = F.row_number().over(W.partitionBy("_part").orderBy(*keys))
    numbered = parts.withColumn("_row", within).join(F.broadcast(sizes), "_part")
    return numbered.select(*df.columns, (F.col("_before") + F.col("_row") - 1).alias(name))


def _written_lines(text: Column) -> Column:
    """The lines of a text that are not blank: line, and place among all lines, from 0."""
    lines = F.transform(F.split(text, "\n"), lambda line, place: F.struct(line.alias("line"), place.alias("place")))
    return F.filter(lines, lambda x: x.line.rlike(r"\S"))


def _repeated_lines(documents: DataFrame) -> DataFrame:
    """Lines that occur more than once: doc_id, pos (among lines not blank), words and rank, the line's place in hash order."""
    lines = documents.select("doc_id", F.posexplode(_written_lines(F.col("text"))).alias("pos", "written"))
    lines = lines.select("doc_id", "pos", F.col("written.line").alias("line"))
    words = F.regexp_count("line", F.lit(r"\S+")).cast("long")
    lines = lines.select("doc_id", "pos", words.alias("words"), F.xxhash64("line").alias("a"), F.xxhash64(F.lit(1), "line").alias("b"))
    lines = save(lines, "lines")
    repeated = lines.groupBy("a", "b").agg(F.count("*").alias("n")).where("n > 1").select("a", "b")
    ranks = save(number_rows(repeated, ["a", "b"], "rank"), "line_ranks")
    return lines.join(ranks, ["a", "b"]).select("doc_id", "pos", "words", "rank")


def _windows(rows: DataFrame, min_words: int) -> DataFrame:
    """The shortest stretches of at least ``min_words`` words from each line on, and up to each line.

    ``rows`` has the runs of repeated lines (doc_id, run, pos, before: words
    in the run ahead of the line, words). Returns doc_id, start and length.
    """
    ends = rows.select("doc_id", "run", F.lit(None).cast("int").alias("query"), "pos", F.col("before").alias("at"))
    last = rows.groupBy("doc_id", "run").agg(F.max("pos").alias("pos"), F.sum("words").alias("at"))
    ends = ends.union(last.select("doc_id", "run", F.lit(None).cast("int"), F.col("pos") + 1, "at"))
    forward = rows.select("doc_id", "run", F.col("pos").alias("query"), F.lit(None).cast("int").alias("pos"), (F.col("before") + min_words).alias("at"))
    backward = rows.select(
        "doc_id", "run", (F.col("pos") + 1).alias("query"), F.lit(None).cast("int").alias("pos"),
        (F.col("before") + F.col("words") - min_words).alias("at"),
    )
    # The nearest line border at or after (before) the wanted number of words.
    nearest = F.last("pos", ignorenulls=True)
    w = W.partitionBy("doc_id", "run")
    border_first = F.col("query").isNotNull()
    after = ends.union(forward).withColumn("border", nearest.over(w.orderBy(F.desc("at"), border_first)))
    ahead = ends.union(backward).withColumn("border", nearest.over(w.orderBy("at", border_first)))
    found = after.select("doc_id", F.col("query").alias("start"), F.col("border").alias("end"), "query").union(
        ahead.select("doc_id", F.col("border").alias("start"), F.col("query").alias("end"), "query")
    )
    found = found.where("query IS NOT NULL AND start IS NOT NULL AND end IS NOT NULL")
    return found.select("doc_id", "start", (F.col("end") - F.col("start")).alias("length")).distinct()


def repeated_runs(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Later copies of repeated line runs: doc_id, start and end (from 0, among lines that are not blank; end is exclusive).

    Copies count as later by doc_id, then by position. The spans of a document
    neither touch nor overlap.
    """
    rows = _repeated_lines(documents)
    by_doc = W.partitionBy("doc_id").orderBy("pos")
    rows = rows.withColumn("run", F.col("pos") - F.row_number().over(by_doc))  # equal for neighbouring lines
    ahead = W.partitionBy("doc_id", "run").orderBy("pos").rowsBetween(W.unboundedPreceding, -1)
    rows = save(rows.withColumn("before", F.coalesce(F.sum("words").over(ahead), F.lit(0).cast("long"))), "line_runs")
    windows = _windows(rows, min_words).withColumn("level", F.length(F.bin("length")) - 1)
    windows = save(windows, "line_windows")

    ranks = rows.select("doc_id", "run", "pos", "rank")
    keys = None
    for level in range(min_words.bit_length()):
        first = ranks.select("doc_id", F.col("pos").alias("start"), F.col("rank").alias("head"))
        second = ranks.select("doc_id", F.col("pos").alias("middle"), F.col("rank").alias("tail"))
        here = windows.where(F.col("level") == level).withColumn("middle", F.col("start") + F.col("length") - (1 << level))
        here = here.join(first, ["doc_id", "start"]).join(second, ["doc_id", "middle"])
        here = here.select("doc_id", "start", "length", "head", "tail")
        keys = here if keys is None else keys.union(here)
        if 2 << level > min_words:
            break
        # Ranks by twice as many lines: equal pairs that occur once have no copy, so they drop out.
        # A gap before the second half also means that the whole has no copy.
        order = W.partitionBy("doc_id", "run").orderBy("pos")
        there = F.lead("pos", 1 << level).over(order) == F.col("pos") + (1 << level)
        pairs = ranks.withColumn("next", F.when(there, F.lead("rank", 1 << level).over(order)))
        pairs = save(pairs.where("next IS NOT NULL"), "line_pairs")
        repeated = pairs.groupBy("rank", "next").agg(F.count("*").alias("n")).where("n > 1").select("rank", "next")
        doubled = save(number_rows(repeated, ["rank", "next"], "doubled"), "pair_ranks")
        if doubled.isEmpty():
            break
        ranks = save(pairs.join(doubled, ["rank", "next"]).select("doc_id", "run", "pos", F.col("doubled").alias("rank")), "line_suffixes")

    keys = save(keys, "line_keys")
    interval = ["length", "head", "tail"]
    firsts = keys.groupBy(*interval).agg(F.min(F.struct("doc_id", "start")).alias("first"), F.count("*").alias("n"))
    firsts = save(firsts.where("n > 1").drop("n"), "line_intervals")
    copies = keys.join(firsts, interval).where(F.struct("doc_id", "start") != F.col("first"))
    # Join copies that touch or overlap.
    copies = copies.select("doc_id", "start", (F.col("start") + F.col("length")).alias("end"))
    order = W.partitionBy("doc_id").orderBy("start", "end")
    reach = F.max("end").over(order.rowsBetween(W.unboundedPreceding, -1))
    copies = copies.withColumn("new", F.when(F.col("start") <= reach, 0).otherwise(1))
    copies = copies.withColumn("span", F.sum("new").over(order.rowsBetween(W.unboundedPreceding, 0)))
    return copies.groupBy("doc_id", "span").agg(F.min("start").alias("start"), F.max("end").alias("end")).drop("span")


def remove_repeated_lines(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Delete later copies of line runs of at least ``min_words`` words.

    ``documents`` needs a unique doc_id and text. All columns and rows stay;
    text loses the deleted lines, and lines_removed is added (in place of a
    column of that name). NULL texts stay NULL, a document that is a copy as a
    whole keeps an empty text, and an empty table gives an empty result.
    """
    spans = repeated_runs(documents.select("doc_id", "text"), min_words)
    spans = spans.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    row = F.struct(*[F.col(c) for c in documents.columns if c != "lines_removed"]).alias("row")
    joined = documents.select("doc_id", row).join(spans, "doc_id", "left")
    lines = F.split("row.text", "\n")
    places = F.concat(F.transform(_written_lines(F.col("row.text")), lambda x: x.place), F.array(F.size(lines)))
    # Each span among all lines, up to the next line that is not blank.
    first = lambda places, s: F.when(s.start == 0, 0).otherwise(F.get(places, s.start))
    last = lambda places, s: F.get(places, s.end)  # with the number of lines behind the last place
    bounds = lambda places: F.transform("spans", lambda s: F.struct(first(places, s).alias("start"), last(places, s).alias("end")))
    joined = joined.withColumn("cut", F.when(F.col("spans").isNotNull(), F.get(F.transform(F.array(places), bounds), F.lit(0))))
    joined = joined.withColumn("lines", F.when(F.col("spans").isNotNull(), lines))
    starts = F.concat(F.transform("cut", lambda s: s.start), F.array(F.size("lines")))
    ends = F.concat(F.array(F.lit(0)), F.transform("cut", lambda s: s.end))
    kept = F.flatten(F.zip_with(ends, starts, lambda a, b: F.slice("lines", a + 1, b - a)))
    text = F.when(F.col("spans").isNull(), F.col("row.text")).otherwise(F.array_join(kept, "\n"))
    removed = F.coalesce(F.aggregate("cut", F.lit(0), lambda n, s: n + s.end - s.start), F.lit(0))
    columns = [text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in documents.columns if c != "lines_removed"]
    return joined.select(*columns, removed.alias("lines_removed"))


def deduplicated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated line runs from the table of documents: doc_id, text and lines_removed."""
    return remove_repeated_lines(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
