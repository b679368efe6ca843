"""Small helpers for multi-step jobs: durable intermediate tables, bucket counts, connected components."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.session import work_root

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def _shuffle_files_released(spark: SparkSession) -> Iterator[None]:
    before = spark.conf.get(_CLEANUP, None)
    try:
        spark.conf.set(_CLEANUP, "true")
    except PySparkException:  # not a setting of this Spark version: the files go with the garbage instead
        yield
        return
    try:
        yield
    finally:
        spark.conf.unset(_CLEANUP) if before is None else spark.conf.set(_CLEANUP, before)


def durable(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and go on from there; its shuffle files are released."""
    with _shuffle_files_released(df.sparkSession):
        return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """Like ``durable``, as a compressed table: for large ones, of which later steps read few columns."""
    spark = df.sparkSession
    path = os.path.join(work_root(spark), "steps", uuid.uuid4().hex)
    with _shuffle_files_released(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def bucket_count(spark: SparkSession, total_bytes: int, bucket_bytes: int, each: int = 8) -> int:
    """Enough buckets to keep each under ``bucket_bytes`` and to give every shuffle partition ``each`` of them."""
    return max(each * int(spark.conf.get("spark.sql.shuffle.partitions")), -(-total_bytes // bucket_bytes))


def components(links: DataFrame) -> DataFrame:
    """Connected components of ``links`` (a, b): one row (node, component), the smallest node reachable.

    Every node takes the smallest label among its neighbours and then its
    label's own label, until no label changes.
    """
    both = durable(links.select("a", "b").unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
                   .where("a <> b").distinct())
    labels = durable(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
                     .select("node", F.least("node", "low").alias("component")))
    while True:
        near = (both.join(labels, both.b == labels.node).groupBy("a").agg(F.min("component").alias("near")))
        moved = labels.join(near, labels.node == near.a).select(
            "node", "component", F.least("component", "near").alias("next"))
        target = labels.select(F.col("node").alias("next"), F.col("component").alias("beyond"))
        step = durable(moved.join(target, "next", "left").select(
            "node", F.least("next", F.coalesce("beyond", "next")).alias("component"),
            (F.least("next", F.coalesce("beyond", "next")) < F.col("component")).alias("changed")))
        labels = step.select("node", "component")
        if step.where("changed").isEmpty():
            return labels
