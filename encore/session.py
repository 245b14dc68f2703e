"""Session settings the jobs rely on, and the shared folder they write to.

Jobs that persist intermediate results or write tables put them under the
folder the cluster names in ``spark.checkpoint.dir``: it is shared by all
executors, so work survives the loss of any one of them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings that suit the jobs at any scale: adaptive execution re-plans joins
# from runtime sizes, merges small shuffle partitions and splits skewed ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Turn on adaptive execution and skew-join splitting for this session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from ``spark.checkpoint.dir`` or from the folder set on the Spark
    context. When neither is set, a folder in the warehouse serves, which all
    executors share as well.
    """
    value = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not value:
        value = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_work"
    return value.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder path under the shared checkpoint folder for one run of a job."""
    return f"{checkpoint_dir(spark)}/encore/{name}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a folder of its own that all executors share, and read it back.

    What follows starts from these rows: they are computed once, and a lost
    executor costs no more than its running tasks.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
