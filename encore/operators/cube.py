"""Plays and distinct listeners by day, country and genre, with every subtotal."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.time import listen_date, parse_listen_time

DIMENSIONS = ("listen_date", "user_country", "track_genre")


def listening_cube(plays: DataFrame, songs: DataFrame, users: DataFrame) -> DataFrame:
    """One row per choice of dimensions and combination of their values: plays and unique_listeners.

    A dimension that is not chosen is NULL and stands for all plays. Rows in
    which a chosen dimension is missing are left out of that choice. Every
    matching pair of the joins counts, as in the enriched plays.

    Plays are summed per listener, track and day before they are joined, and
    per listener in every choice before listeners are counted, so no count
    needs the plays of a group in one place.
    """
    day = listen_date(parse_listen_time("listen_time")).alias("listen_date")
    played = plays.select("user_id", "track_id", day).groupBy("user_id", "track_id", "listen_date").agg(F.count(F.lit(1)).alias("plays"))
    joined = played.join(songs.select("track_id", "track_genre"), "track_id").join(users.select("user_id", "user_country"), "user_id")
    joined = joined.groupBy("user_id", *DIMENSIONS).agg(F.sum("plays").alias("plays"))
    choices = []
    for number, chosen in enumerate(product([True, False], repeat=len(DIMENSIONS))):
        values = [F.col(d) if c else F.lit(None).cast(joined.schema[d].dataType) for d, c in zip(DIMENSIONS, chosen)]
        present = F.lit(True)
        for d, c in zip(DIMENSIONS, chosen):
            present = present & F.col(d).isNotNull() if c else present
        choices.append(F.when(present, F.struct(F.lit(number).alias("choice"), *[v.alias(d) for v, d in zip(values, DIMENSIONS)])))
    each = joined.select("user_id", "plays", F.explode(F.array_compact(F.array(*choices))).alias("row")).select("user_id", "plays", "row.*")
    listeners = each.groupBy("choice", *DIMENSIONS, "user_id").agg(F.sum("plays").alias("plays"))
    cells = listeners.groupBy("choice", *DIMENSIONS).agg(F.sum("plays").alias("plays"), F.count(F.lit(1)).alias("unique_listeners"))
    return cells.drop("choice")
