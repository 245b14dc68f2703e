"""One user and one track hold a third of all plays, and no side is broadcast:
no join may hand their plays to one task."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from encore.operators import quality, weighted

SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def no_broadcast(spark):
    before = {key: spark.conf.get(key, None) for key in SETTINGS}
    for key, value in SETTINGS.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@pytest.fixture
def tables(spark):
    """Made-up tables: a third of the plays are user 0's, another third track t0's."""
    n = F.col("id")
    plays = spark.range(0, 120_000, 1, 8).select(
        F.when(n % 3 == 0, 0).otherwise(n % 5000).cast("bigint").alias("user_id"),
        F.concat(F.lit("t"), F.when(n % 3 == 1, 0).otherwise(F.hash("id") % 4000)).alias("track_id"),
        F.lit("2024-06-01 10:00:00").alias("listen_time"),
        F.concat(F.lit("f"), n % 4).alias("source_file"),
    )
    songs = spark.range(-2000, 4000).select(
        n.alias("id"), F.concat(F.lit("t"), n).alias("track_id"), F.lit("pop").alias("track_genre"),
        F.lit("x").alias("artists"), F.lit(1000).alias("duration_ms"), F.lit(1).alias("popularity"),
    )
    return plays, songs, spark.range(0, 4000).select(n.alias("user_id"), F.lit("US").alias("user_country"))


def executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [weighted.genre_kpis, quality.orphan_plays], ids=lambda job: job.__name__)
def test_hot_partitions_of_raw_plays_are_split(no_broadcast, tables, job):
    assert "skew=true" in executed_plan(job(*tables))


def test_hot_user_is_summed_before_the_hourly_join(no_broadcast, tables):
    plan = weighted.hourly_kpis(*tables)._jdf.queryExecution().optimizedPlan().toString()
    joins, scan = plan.rindex("Join Inner"), plan.rindex("Range")
    assert "Aggregate" in plan[joins:scan]


def test_reconciliation_with_hot_keys_counts_every_play(no_broadcast, tables):
    plays, songs, users = tables
    enriched = plays.join(songs, "track_id").join(users, "user_id").groupBy("source_file").count()
    want = {r["source_file"]: r["count"] for r in enriched.collect()}
    got = quality.file_reconciliation(plays, songs, users).collect()
    assert {r["source_file"]: r["enriched_rows"] for r in got} == want
    assert sum(r["plays"] for r in got) == 120_000
