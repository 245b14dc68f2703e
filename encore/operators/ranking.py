"""Most frequent values and top-k lists per group.

Counting happens first, per (group, value), with map-side partial aggregation,
so a hot value costs one row per partition before the shuffle. The winner per
group is then an aggregate over those counts (top 1) or a ranked window that
Spark limits per partition before shuffling (top k). Ties go to the smaller
value in binary (code point) order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def value_counts(
    df: DataFrame, keys: Sequence[str], value: str, weight: Column | None = None, name: str = "n"
) -> DataFrame:
    """Rows (or summed weight) per (keys, value), NULL values left out."""
    measure = F.count(F.lit(1)) if weight is None else F.sum(weight)
    return (
        df.where(F.col(value).isNotNull())
        .groupBy(*keys, value)
        .agg(measure.alias(name))
    )


def top_value(
    counts: DataFrame, keys: Sequence[str], value: str, n: str = "n", out: str | None = None,
    count_out: str | None = None,
) -> DataFrame:
    """Per group of ``keys``, the value with the largest count; ties to the smaller value.

    ``counts`` holds one row per (keys, value) with its count in column ``n``.
    Returns keys, the winning value (named ``out``) and, when ``count_out`` is
    given, its count.
    """
    best = F.min(F.struct((-F.col(n)).alias("neg"), F.col(value).alias("v"))).alias("best")
    result = counts.groupBy(*keys).agg(best)
    cols = [*keys, F.col("best.v").alias(out or value)]
    if count_out:
        cols.append((-F.col("best.neg")).alias(count_out))
    return result.select(*cols)


def top_k(
    counts: DataFrame, keys: Sequence[str], value: str, k: int, n: str = "n", rank: str = "rank"
) -> DataFrame:
    """The ``k`` values with the largest counts per group, ranked 1..k without gaps.

    Ties go to the smaller value, so ranks are unique. The rank filter lets
    Spark cut each group to ``k`` rows within every partition before the shuffle.
    """
    order = Window.partitionBy(*keys).orderBy(F.col(n).desc(), F.col(value).asc())
    return (
        counts.withColumn(rank, F.row_number().over(order))
        .where(F.col(rank) <= k)
        .withColumn(rank, F.col(rank).cast("int"))
    )
