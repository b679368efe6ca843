"""Structured Streaming over the service's feeds.

Sources are Parquet folders read with ``readStream``; every query keeps its
checkpoint and its output table under one job folder, so a restarted query
resumes where it stopped.  Sinks write each micro-batch into a partition
named by its batch id with dynamic partition overwrite: a batch replayed
after a failure replaces its own output instead of adding to it.

Aggregating streams keep per-batch partial results and readers combine them,
so no stream needs chained stateful aggregations, a watermark that drops late
rows, or state that grows in memory.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH_COL = "batch_id"
MONTH_COL = "arrival_month"


def parquet_stream(spark: SparkSession, folder: str, name: str, max_files: int | None = None,
                   glob: str | None = None) -> DataFrame:
    """A stream of the table ``<name>.parquet`` (or of files matching ``glob``) under ``folder``.

    The table may be one file or a folder of files: a pattern in the path makes the stream find both.

    The schema is taken from the files present when the stream starts.
    """
    path = os.path.join(folder, glob or f"{name}.parque[t]")
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def _month(time: str) -> Column:
    return F.coalesce(F.year(time) * 100 + F.month(time), F.lit(0)).alias(MONTH_COL)


def _new_versions(batch: DataFrame, months: list[int], path: str, batch_id: int, key: str, time: str) -> DataFrame:
    """The batch's rows by ``key`` and ``time``, each once, without those that an earlier batch has written.

    Copies share their time, so only the written ``months`` that the batch touches are read.
    """
    # Each month is dealt to a few tasks, so a batch writes about one file a task and not one a task and month.
    tasks = int(batch.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    part = F.pmod(F.xxhash64(key, time), F.lit(-(-tasks // max(1, len(months)))))
    out = (batch.select("*", _month(time), part.alias("_part")).repartition(MONTH_COL, "_part")
           .dropDuplicates([MONTH_COL, "_part", key, time]).drop("_part"))
    if batch_id == 0:
        return out
    schema = T.StructType([out.schema[key], out.schema[time], T.StructField(MONTH_COL, T.IntegerType()), T.StructField(BATCH_COL, T.LongType())])
    written = (out.sparkSession.read.schema(schema).parquet(path).where(F.col(MONTH_COL).isin(months) & (F.col(BATCH_COL) < batch_id))
               .select(F.col(key).alias("_key"), F.col(time).alias("_time")))
    return out.join(written, F.col(key).eqNullSafe(F.col("_key")) & F.col(time).eqNullSafe(F.col("_time")), "left_anti")


def batch_writer(tables: dict, version: tuple[str, str] | None = None):
    """A ``foreachBatch`` function writing each batch into its own batch-id partition of each table.

    ``tables`` has a path for each table and how the batch is transformed for it (``None``: not at all).
    With ``version``, a key column and a time column, rows that an earlier batch has written are left out.  The months in a
    batch are then looked up once for all tables, from its time column alone.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        months = [r[0] for r in batch.select(_month(version[1])).distinct().collect()] if version else []
        for path, transform in tables.items():
            out, parts = transform(batch) if transform else batch, [BATCH_COL]
            if version:
                out, parts = _new_versions(out, months, path, batch_id, *version), [MONTH_COL, BATCH_COL]
            (out.withColumn(BATCH_COL, F.lit(batch_id).cast("long")).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(path))

    return write


def write_to_end(stream: DataFrame, job_folder: str, *writers) -> None:
    """Give every batch available now to each of the writers, resuming from the checkpoint."""

    def write(batch: DataFrame, batch_id: int) -> None:
        for writer in writers:
            writer(batch, batch_id)

    (stream.writeStream.option("checkpointLocation", os.path.join(job_folder, "checkpoint"))
     .foreachBatch(write).trigger(availableNow=True).start().awaitTermination())


def run_to_end(stream: DataFrame, job_folder: str, transform=None, version: tuple[str, str] | None = None) -> str:
    """Process everything available now (resuming from the checkpoint) and return the output table path."""
    out = os.path.join(job_folder, "table")
    write_to_end(stream, job_folder, batch_writer({out: transform}, version))
    return out
