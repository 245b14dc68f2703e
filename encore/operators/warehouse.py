"""Shaping KPI tables into rows of the ten-column KPI warehouse table.

Genre rows fill the genre columns and hourly rows the hourly columns; the rest
stay NULL and a kpi_type tag tells the kinds apart. Counts are computed as
BIGINT and narrowed to INT for the warehouse; a value that does not fit fails
the job instead of wrapping, whatever the session's ANSI setting.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.schemas import KPI_METRICS

INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def checked_int(col: Column, name: str) -> Column:
    """Cast to INT, raising an error when the value is out of INT range."""
    return F.when(
        col.isNull() | col.between(INT_MIN, INT_MAX), col.cast("int")
    ).otherwise(F.raise_error(F.concat(F.lit(f"{name} does not fit INT: "), col.cast("string")))).cast("int")


def _null(name: str) -> Column:
    return F.lit(None).cast(KPI_METRICS[name].dataType).alias(name)


def genre_kpi_rows(genre_kpis: DataFrame, duration_unit: str = "ms", keep: Sequence[str] = ()) -> DataFrame:
    """Genre KPIs as warehouse rows tagged ``genre``, followed by the columns in ``keep``.

    The warehouse column is named avg_track_duration_sec, but the loaded
    value has always been the mean in milliseconds; that stays the default.
    ``duration_unit="s"`` stores seconds instead.
    """
    if duration_unit not in ("ms", "s"):
        raise ValueError("duration_unit is 'ms' or 's'")
    duration = F.col("average_track_duration").cast("double")
    if duration_unit == "s":
        duration = duration / 1000.0
    return genre_kpis.select(
        F.col("track_genre").cast("string").alias("track_genre"),
        checked_int(F.col("listen_count"), "listen_count").alias("listen_count"),
        duration.alias("avg_track_duration_sec"),
        F.col("popularity_index").cast("double").alias("popularity_index"),
        F.col("most_popular_track").cast("string").alias("most_popular_track"),
        _null("stream_hour"),
        _null("unique_listeners"),
        _null("top_artists"),
        _null("track_diversity_index"),
        F.lit("genre").alias("kpi_type"),
        *keep,
    )


def hourly_kpi_rows(hourly_kpis: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Hourly KPIs as warehouse rows tagged ``hourly``, followed by the columns in ``keep``; hour becomes stream_hour."""
    return hourly_kpis.select(
        _null("track_genre"),
        _null("listen_count"),
        _null("avg_track_duration_sec"),
        _null("popularity_index"),
        _null("most_popular_track"),
        F.col("hour").cast("int").alias("stream_hour"),
        checked_int(F.col("unique_listeners"), "unique_listeners").alias("unique_listeners"),
        F.col("top_artists").cast("string").alias("top_artists"),
        F.col("track_diversity_index").cast("double").alias("track_diversity_index"),
        F.lit("hourly").alias("kpi_type"),
        *keep,
    )


def kpi_metrics(genre_kpis: DataFrame, hourly_kpis: DataFrame, duration_unit: str = "ms") -> DataFrame:
    """One run's warehouse content: genre rows followed by hourly rows."""
    return genre_kpi_rows(genre_kpis, duration_unit).unionByName(hourly_kpi_rows(hourly_kpis))


def union_by_name(*frames: DataFrame) -> DataFrame:
    """Stack tables by column name, keeping repeats; missing columns are NULL."""
    result = frames[0]
    for other in frames[1:]:
        result = result.unionByName(other, allowMissingColumns=True)
    return result
