"""Where jobs keep durable intermediate data.

Jobs that write (published tables, stream checkpoints, merged state) keep it
under the shared folder the cluster names in ``spark.checkpoint.dir``, so a
lost executor or a restarted job finds it again.  The setting is read from
the session and never invented here.
"""

from __future__ import annotations

import datetime
import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def work_root(spark: SparkSession) -> str:
    """The configured shared folder; stable across applications, so restarted jobs find their output.

    ``SparkContext.getCheckpointDir()`` adds a per-application sub-folder, so
    when only that is known its parent is used.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        root = os.path.dirname(current.rstrip("/")) if current else None
    if not root:
        raise RuntimeError("set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a shared folder")
    if root.startswith("file:"):
        root = root[len("file:"):]
    return root


# Bumped whenever a job changes what it keeps in its folder, so output of an older layout is never reused.
LAYOUT_VERSION = "5"


def job_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """A stable folder for one job over given inputs: reruns over the same inputs find their own output."""
    digest = hashlib.sha1("\u0000".join((LAYOUT_VERSION,) + inputs).encode()).hexdigest()[:12]
    return os.path.join(work_root(spark), "tablelens", job, digest)


def run_dir(spark: SparkSession, job: str, tables_dir: str) -> str:
    """A new folder for the output of one run of a job; later runs have names that sort after earlier ones."""
    now = datetime.datetime.now(datetime.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return os.path.join(job_dir(spark, job, tables_dir), f"{now}-{uuid.uuid4().hex[:8]}")


def input_version(table: DataFrame) -> str:
    """A digest of the files a stored table consists of; it changes when files are added, removed or rewritten."""
    files = table.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    found = files.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("*"))).first()
    return f"{found[0]}-{found[1]}"
