"""Text cleaning: null tokens, padding and placeholder names."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that the CSV exports use for a missing value; matched exactly, with no
# trimming or case folding. The empty string comes first.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Placeholders for catalogue names that are missing.
FILL_VALUES = {
    "artists": "Unknown Artist",
    "album_name": "Unknown Album",
    "track_name": "Unknown Track",
}


def is_null_token(col: Column, tokens: Iterable[str] = NULL_TOKENS) -> Column:
    """True when the text equals one of the null tokens exactly."""
    return col.isin(list(tokens))


def nullify_tokens(col: Column, tokens: Iterable[str] = NULL_TOKENS) -> Column:
    """NULL when the text is a null token, else the text unchanged."""
    return F.when(~is_null_token(col, tokens), col)


def is_padded(col: Column) -> Column:
    """True when a non-NULL text starts or ends with white space."""
    return col.rlike(r"^\s|\s$")
