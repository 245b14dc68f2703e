"""Table profiling: counts, missing values, distinct values, repeats, types.

Each report is one aggregation pass over its table, computed on the executors
and returned as a small DataFrame; wide per-column results are turned into
rows with ``unpivot``/``stack`` rather than collected.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.functions.text import NULL_TOKENS, is_null_token, is_padded


def _stack_tables(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table: its name and its number of rows."""
    return _stack_tables(
        [
            df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"), "row_count"
            )
            for name, df in tables.items()
        ]
    )


def _per_column(df: DataFrame, table_name: str, exprs: Mapping[str, F.Column], value: str) -> DataFrame:
    """Aggregate one expression per column in one pass, then one row per column."""
    wide = df.agg(*[e.alias(c) for c, e in exprs.items()])
    long = wide.unpivot([], list(exprs), "column_name", value)
    return long.select(F.lit(table_name).alias("table_name"), "column_name", value)


def null_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table and column, the number of SQL NULL values."""
    return _stack_tables(
        [
            _per_column(
                df,
                name,
                {c: F.count_if(F.col(c).isNull()).cast("bigint") for c in df.columns},
                "null_count",
            )
            for name, df in tables.items()
        ]
    )


def distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct non-NULL values of each chosen column, exact text."""
    wide = df.agg(*[F.count_distinct(c).alias(c) for c in columns])
    return wide.unpivot([], list(columns), "column_name", "distinct_count")


def duplicate_count(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table, rows minus distinct rows over all columns (NULL equals NULL).

    Grouping by every column treats NULLs as equal and partially aggregates
    before the shuffle; each group adds its size minus one.
    """
    frames = []
    for name, df in tables.items():
        groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
        frames.append(
            groups.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("duplicate_count")).select(
                F.lit(name).alias("table_name"), F.col("duplicate_count").cast("bigint")
            )
        )
    return _stack_tables(frames)


def sql_type_name(data_type: T.DataType) -> str:
    """SQL name of a Spark type, as used in DDL (BIGINT, STRING, ...)."""
    return data_type.simpleString().upper()


def table_summary(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per column: 1-based position, SQL type, non-NULL count and table row count."""
    frames = []
    for name, df in tables.items():
        fields = df.schema.fields
        wide = df.agg(
            F.count(F.lit(1)).alias("__rows"),
            *[F.count(F.col(f.name)).alias(f"__nn{i}") for i, f in enumerate(fields)],
        )
        stacked = wide.select(
            F.col("__rows").alias("row_count"),
            F.explode(
                F.array(
                    *[
                        F.struct(
                            F.lit(i + 1).alias("position"),
                            F.lit(f.name).alias("column_name"),
                            F.lit(sql_type_name(f.dataType)).alias("data_type"),
                            F.col(f"__nn{i}").alias("non_null_count"),
                        )
                        for i, f in enumerate(fields)
                    ]
                )
            ).alias("c"),
        )
        frames.append(
            stacked.select(
                F.lit(name).alias("table_name"),
                "c.position",
                "c.column_name",
                "c.data_type",
                "c.non_null_count",
                "row_count",
            )
        )
    return _stack_tables(frames)


def null_token_report(tables: Mapping[str, DataFrame], tokens: Sequence[str] = NULL_TOKENS) -> DataFrame:
    """Per text column: values equal to a null token, padded values and NULLs.

    The three counts never overlap: a padded token such as `` N/A`` counts as
    padded, not as a token.
    """
    frames = []
    for name, df in tables.items():
        text_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
        if not text_cols:
            continue
        aggs = []
        for c in text_cols:
            col = F.col(c)
            aggs += [
                F.count_if(is_null_token(col, tokens)).alias(f"{c}__token"),
                F.count_if(is_padded(col) & ~is_null_token(col, tokens)).alias(f"{c}__padded"),
                F.count_if(col.isNull()).alias(f"{c}__null"),
            ]
        wide = df.agg(*aggs)
        stacked = wide.select(
            F.explode(
                F.array(
                    *[
                        F.struct(
                            F.lit(c).alias("column_name"),
                            F.col(f"{c}__token").cast("bigint").alias("token_count"),
                            F.col(f"{c}__padded").cast("bigint").alias("padded_count"),
                            F.col(f"{c}__null").cast("bigint").alias("null_count"),
                        )
                        for c in text_cols
                    ]
                )
            ).alias("r")
        )
        frames.append(stacked.select(F.lit(name).alias("table_name"), "r.*"))
    return _stack_tables(frames)


def input_readiness(users: DataFrame, songs: DataFrame, play_files: DataFrame) -> DataFrame:
    """Per input, its row count (play files: number of files) and ready = count > 0."""
    counts = row_counts({"users": users, "songs": songs, "plays": play_files})
    return counts.select(
        F.col("table_name").alias("input"),
        "row_count",
        (F.col("row_count") > 0).alias("ready"),
    )
