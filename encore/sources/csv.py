"""CSV datasets with a header: reading with null tokens and type inference.

Files are read as text columns named by their header, with RFC 4180 quoting
(fields holding commas, quotes or line breaks are double-quoted, inner quotes
doubled). Values equal to a null token become NULL. Types are then inferred
from every row, not a sample, in one distributed aggregation: a column whose
non-missing values are all integers in 64-bit range is BIGINT, one whose
values are all decimal numbers is DOUBLE, and anything else stays STRING.

Quoted fields may span lines, so ``multi_line`` defaults to True; that makes
each file one read task. Pass ``multi_line=False`` for exports known to keep
every record on one line, which lets Spark split large files.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.functions.text import NULL_TOKENS, nullify_tokens

READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "inferSchema": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

_INTEGER = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def read_csv_text(spark: SparkSession, path: str | list[str], multi_line: bool = True) -> DataFrame:
    """Read CSV with a header as all-text columns named by the header."""
    return spark.read.options(**READ_OPTIONS).option("multiLine", str(multi_line).lower()).csv(path)


def infer_types(df: DataFrame) -> T.StructType:
    """Infer BIGINT, DOUBLE or STRING per text column from all non-NULL values.

    One aggregation over the data; only one flag pair per column reaches the
    driver.
    """
    text_cols = [f.name for f in df.schema.fields]
    aggs = []
    for i, c in enumerate(text_cols):
        v = F.col(c)
        aggs.append(F.bool_and(F.when(v.isNotNull(), v.rlike(_INTEGER) & v.try_cast("bigint").isNotNull())).alias(f"i{i}"))
        aggs.append(F.bool_and(F.when(v.isNotNull(), v.rlike(_DECIMAL))).alias(f"d{i}"))
    flags = df.agg(*aggs).first()
    fields = []
    for i, c in enumerate(text_cols):
        if flags[f"i{i}"]:
            t: T.DataType = T.LongType()
        elif flags[f"d{i}"]:
            t = T.DoubleType()
        else:
            t = T.StringType()
        fields.append(T.StructField(c, t))
    return T.StructType(fields)


def apply_types(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast text columns to the given types (values were checked by inference)."""
    return df.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])


def nullify_all_tokens(df: DataFrame, tokens: Iterable[str] = NULL_TOKENS) -> DataFrame:
    tokens = list(tokens)
    return df.select(*[nullify_tokens(F.col(c), tokens).alias(c) for c in df.columns])


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    null_tokens: Iterable[str] = NULL_TOKENS,
    schema: T.StructType | None = None,
    multi_line: bool = True,
) -> DataFrame:
    """Read CSV with a header into a typed table, null tokens read as NULL.

    Without ``schema`` the types are inferred from all rows; with it, the
    columns are cast to the declared types by name.
    """
    text = nullify_all_tokens(read_csv_text(spark, path, multi_line), null_tokens)
    types = schema if schema is not None else infer_types(text)
    return apply_types(text, types)


def schema_report(spark: SparkSession, path: str | list[str], multi_line: bool = True) -> DataFrame:
    """Columns of a CSV dataset in header order with their inferred SQL types,
    plus the whole schema as one DDL string. Only empty fields are missing."""
    text = read_csv_text(spark, path, multi_line)
    text = text.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) for c in text.columns])
    schema = infer_types(text)
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in schema.fields)
    rows = [
        (i + 1, f.name, f.dataType.simpleString().upper(), ddl) for i, f in enumerate(schema.fields)
    ]
    return spark.createDataFrame(rows, "position INT, column_name STRING, data_type STRING, ddl STRING")
