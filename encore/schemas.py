"""Declared schemas of the input and output tables.

Every column is nullable and no key is declared unique: the catalogue may list
a track twice and the user table may hold repeated rows.
"""

from pyspark.sql import types as T

SONGS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("track_id", T.StringType()),
        T.StructField("artists", T.StringType()),
        T.StructField("album_name", T.StringType()),
        T.StructField("track_name", T.StringType()),
        T.StructField("popularity", T.LongType()),
        T.StructField("duration_ms", T.LongType()),
        T.StructField("track_genre", T.StringType()),
    ]
)

USERS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("user_age", T.LongType()),
        T.StructField("user_country", T.StringType()),
        T.StructField("created_at", T.StringType()),
    ]
)

STREAMS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("track_id", T.StringType()),
        T.StructField("listen_time", T.StringType()),
        T.StructField("source_file", T.StringType()),
    ]
)

LANDING_FILES = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("size", T.LongType()),
        T.StructField("modified_at", T.TimestampType()),
        T.StructField("content", T.StringType()),
    ]
)

PAYLOADS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

# Columns of one parsed landing play file; device appears in some uploads only.
PLAY_FILE_COLUMNS = ("user_id", "track_id", "listen_time", "device")

# The ten columns of the KPI warehouse table, in table order.
KPI_METRICS = T.StructType(
    [
        T.StructField("track_genre", T.StringType()),
        T.StructField("listen_count", T.IntegerType()),
        T.StructField("avg_track_duration_sec", T.DoubleType()),
        T.StructField("popularity_index", T.DoubleType()),
        T.StructField("most_popular_track", T.StringType()),
        T.StructField("stream_hour", T.IntegerType()),
        T.StructField("unique_listeners", T.IntegerType()),
        T.StructField("top_artists", T.StringType()),
        T.StructField("track_diversity_index", T.DoubleType()),
        T.StructField("kpi_type", T.StringType()),
    ]
)

# Column types used when the KPI table is created in a relational database:
# text is capped at 255 characters and the kind tag at 50.
KPI_METRICS_DB_TYPES = (
    "track_genre VARCHAR(255), listen_count INT, avg_track_duration_sec FLOAT, "
    "popularity_index FLOAT, most_popular_track VARCHAR(255), stream_hour INT, "
    "unique_listeners INT, top_artists VARCHAR(255), track_diversity_index FLOAT, "
    "kpi_type VARCHAR(50)"
)

TABLES = {
    "songs": SONGS,
    "users": USERS,
    "streams": STREAMS,
    "landing_files": LANDING_FILES,
    "payloads": PAYLOADS,
}
