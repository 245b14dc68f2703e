"""Play time parsing.

Landing files spell a play's start time mostly as ``YYYY-MM-DD HH:MM:SS``; some
rows use ``T`` as the separator, carry a fraction of a second, or end in ``Z``
or a ``+HH:MM``/``-HH:MM`` offset. The parsed value is a TIMESTAMP_NTZ: times
without a zone are taken as written, zoned times are converted to UTC and the
zone is dropped. Nothing depends on the session time zone or on ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted layout: date, ' ' or 'T', time, optional 1-6 digit fraction,
# optional 'Z' or signed hour:minute offset.
TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$"

# White space removed from both ends of a play time: space, tab, line ends.
WHITE_SPACE = " \t\n\r\f\u000b"


def strip_space(col: Column) -> Column:
    """Remove white space (spaces, tabs, line ends) at both ends of a text."""
    return F.trim(col, F.lit(WHITE_SPACE))


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def play_micros(col: Column | str) -> Column:
    """Microseconds from 1970 to the wall-clock time of play time text, or NULL when it is not valid.

    One regular-expression test checks the layout. Text without a zone then
    gets ``Z`` appended, so Spark's own timestamp cast reads every value as an
    instant, applying any stated offset and rejecting dates and times that do
    not exist (June 31, hour 24, second 60).
    """
    text = strip_space(F.col(col) if isinstance(col, str) else col)
    zoned = text.endswith("Z") | F.substring(text, -6, 1).isin("+", "-")
    instant = F.when(zoned, text).otherwise(F.concat(text, F.lit("Z"))).try_cast("timestamp")
    return F.when(text.rlike(TIME_PATTERN), F.unix_micros(instant))


def wall_clock(micros: Column) -> Column:
    """Microseconds since 1970 as a TIMESTAMP_NTZ. No time zone setting of the session is involved."""
    return F.timestamp_add("MICROSECOND", micros, _epoch_ntz()).cast("timestamp_ntz")


def parse_listen_time(col: Column | str) -> Column:
    """Parse play time text into a TIMESTAMP_NTZ, its UTC wall-clock time, or NULL when it is not valid."""
    return wall_clock(play_micros(col))


def listen_hour(ts: Column | str) -> Column:
    """Hour of day, 0 to 23, of a parsed play time."""
    return F.hour(F.col(ts) if isinstance(ts, str) else ts)


def listen_date(ts: Column | str) -> Column:
    """Calendar date of a parsed play time."""
    return F.to_date(F.col(ts) if isinstance(ts, str) else ts)
