"""Writing to relational databases over JDBC with batched inserts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from encore.schemas import KPI_METRICS, KPI_METRICS_DB_TYPES


def replace_table(
    df: DataFrame, url: str, table: str, properties: Mapping[str, str] | None = None,
    batch_size: int = 10_000,
) -> None:
    """Drop, recreate and fill a table; an empty DataFrame creates only the schema."""
    writer = df.write.format("jdbc").mode("overwrite").option("url", url).option("dbtable", table)
    writer = writer.option("batchsize", batch_size)
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()


def create_kpi_table(
    spark: SparkSession, url: str, table: str, properties: Mapping[str, str] | None = None
) -> None:
    """Create the ten-column KPI table unless it exists."""
    writer = (
        spark.createDataFrame([], KPI_METRICS)
        .write.format("jdbc")
        .mode("ignore")
        .option("url", url)
        .option("dbtable", table)
        .option("createTableColumnTypes", KPI_METRICS_DB_TYPES)
    )
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()


def append_rows(
    df: DataFrame, url: str, table: str, properties: Mapping[str, str] | None = None,
    batch_size: int = 10_000,
) -> None:
    """Append rows in batched inserts; existing rows are never changed."""
    writer = (
        df.write.format("jdbc").mode("append").option("url", url).option("dbtable", table)
        .option("batchsize", batch_size)
    )
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()
