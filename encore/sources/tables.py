"""Readers for the tables of the listening service, stored as Parquet.

A table folder holds one ``<name>.parquet`` per table. Reads are lazy: Catalyst
prunes the columns a query does not use and pushes its filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore import schemas


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``, with its declared column order."""
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    declared = schemas.TABLES.get(name)
    if declared is not None:
        df = df.select(*[f.name for f in declared.fields])
    return df


def read_songs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "songs")


def read_users(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "users")


def read_streams(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "streams")


def read_landing_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "landing_files")


def read_payloads(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "payloads")
