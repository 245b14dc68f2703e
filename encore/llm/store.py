"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.session import run_folder


def save(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    This cuts the lineage, so a lost executor costs only its running tasks,
    and it fixes the rows: everything derived from the result sees the same
    ones. Joins on the result start from a plain scan, which lets adaptive
    execution split a skewed side.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Scratch:
    """Intermediate tables of one job, which deletes them once its result is written."""

    def __init__(self) -> None:
        self.tables: list[tuple[SparkSession, str]] = []

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """As ``save``, until ``clear`` is called."""
        path = run_folder(df.sparkSession, name)
        df.write.parquet(path)
        self.tables.append((df.sparkSession, path))
        return df.sparkSession.read.schema(df.schema).parquet(path)

    def clear(self) -> None:
        """Delete the tables saved here."""
        for spark, path in self.tables:
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
        self.tables.clear()
