"""Ordered pages and repeatable previews of a table.

Both are top-k reads: Spark plans ``orderBy(...).limit(n)`` as a
TakeOrderedAndProject that keeps only n rows per partition before the final
merge, so no full sort or shuffle of the table happens.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def ordered_page(df: DataFrame, keys: Sequence[str], size: int, offset: int) -> DataFrame:
    """Rows ranked ``offset + 1`` to ``offset + size`` in ascending key order.

    The keys must identify rows uniquely for consecutive pages to neither skip
    nor repeat rows.
    """
    order = [F.col(k).asc_nulls_last() for k in keys]
    return df.orderBy(*order).offset(offset).limit(size)


def preview(df: DataFrame, keys: Sequence[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows in key order, the same on every run."""
    return df.orderBy(*[F.col(k).asc_nulls_last() for k in keys]).limit(n)
