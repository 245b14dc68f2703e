"""Row-preserving cleaning steps for the dimensions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.functions.text import FILL_VALUES, NULL_TOKENS, nullify_tokens


def nullify_text_tokens(df: DataFrame, tokens: Iterable[str] = NULL_TOKENS) -> DataFrame:
    """Turn every text value that equals a null token into NULL.

    Matching is exact (case-sensitive, untrimmed), so `` N/A`` stays text.
    Non-text columns and the column order are unchanged.
    """
    tokens = list(tokens)
    return df.select(
        *[
            nullify_tokens(F.col(f.name), tokens).alias(f.name)
            if isinstance(f.dataType, T.StringType)
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def fill_missing(df: DataFrame, values: Mapping[str, str] = FILL_VALUES) -> DataFrame:
    """Replace SQL NULL in the catalogue name columns with placeholder text.

    Only NULL counts as missing: empty strings and null tokens stay as they are.
    """
    present = {c: v for c, v in values.items() if c in df.columns}
    return df.fillna(present)


def drop_null_keys(df: DataFrame, key: str = "track_genre") -> DataFrame:
    """Leave out rows whose grouping key is SQL NULL; everything else is kept."""
    return df.where(F.col(key).isNotNull())
