"""Reading relational tables over JDBC in parallel.

Reads split a table into ranges of a numeric column; Spark's range predicates
put every row, NULL keys included, in exactly one part, so nothing is lost or
repeated even when the column is not unique. The bounds are computed inside
the database with one aggregate query.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def _reader(spark: SparkSession, url: str, properties: Mapping[str, str] | None):
    reader = spark.read.format("jdbc").option("url", url)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader


def count_in_database(
    spark: SparkSession, url: str, table: str, properties: Mapping[str, str] | None = None
) -> DataFrame:
    """Row count computed by the database itself (one row, column row_count)."""
    return _reader(spark, url, properties).option(
        "query", f"SELECT COUNT(*) AS row_count FROM {table}"
    ).load()


def read_table(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str,
    num_partitions: int = 8,
    fetch_size: int = 10_000,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a whole table in ``num_partitions`` parallel range reads."""
    bounds = (
        _reader(spark, url, properties)
        .option(
            "query",
            f"SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}",
        )
        .load()
        .first()
    )
    reader = _reader(spark, url, properties).option("dbtable", table).option("fetchsize", fetch_size)
    if bounds is None or bounds["lo"] is None or bounds["lo"] == bounds["hi"]:
        return reader.load()
    return (
        reader.option("partitionColumn", partition_column)
        .option("lowerBound", str(bounds["lo"]))
        .option("upperBound", str(int(bounds["hi"]) + 1))
        .option("numPartitions", num_partitions)
        .load()
    )


def read_table_verified(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str,
    num_partitions: int = 8,
    fetch_size: int = 10_000,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """``read_table``, then check that the rows read equal the row count the
    database computes itself; raises when a part was lost or read twice."""
    df = read_table(spark, url, table, partition_column, num_partitions, fetch_size, properties)
    expected = count_in_database(spark, url, table, properties).first()[0]
    got = df.count()
    if got != expected:
        raise RuntimeError(f"read {got} rows of {table}, the database counts {expected}")
    return df
