"""Operators over the objects of the landing bucket (one row per object)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.paths import archive_key


def archive_keys(objects: DataFrame, folder: str = "archive", path_col: str = "path") -> DataFrame:
    """Per object, the key it would get in a flat archive folder and how many
    objects share that key (1 when unique). Equal base names in different date
    folders clash, which is why archiving must keep full paths."""
    keyed = objects.select(F.col(path_col).alias("path"), archive_key(path_col, folder).alias("archive_key"))
    clashes = keyed.groupBy("archive_key").agg(F.count(F.lit(1)).alias("clash_count"))
    return keyed.join(clashes, "archive_key", "inner").select("path", "archive_key", "clash_count")
