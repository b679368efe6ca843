"""The current state of every incident, merged from the feed of report versions."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.operators.merge import KeyedTable
from tablelens.plans.incident_profile import ALL_COLUMNS, incidents
from tablelens.session import job_dir


def merge_incident_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> KeyedTable:
    """Merge the feed's files that aren't merged yet, as one batch whose counts the table records.

    A file is known by its path and modification time, so a rewritten file is
    merged again, which changes nothing for the versions already there.
    """
    table = KeyedTable(spark, out_dir or job_dir(spark, "incident_state", tables_dir), "incident_id", "received_at")
    feed = incidents(spark, tables_dir)
    path = F.col("_metadata.file_path")
    found = feed.select(path.alias("path"), F.col("_metadata.file_modification_time").cast("string").alias("at")).distinct()
    merged = {name for commit in table.commits() for name in commit["files"] or []}
    new = sorted((f"{r['path']}@{r['at']}", r["path"]) for r in found.collect())
    new = [(name, p) for name, p in new if name not in merged]
    if new or table.current() is None:
        names = [name for name, _ in new]
        batch_id = hashlib.sha1("\n".join(names).encode()).hexdigest()
        table.merge(feed.where(path.isin([p for _, p in new])), batch_id, names)
    return table


def upsert_incident_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current-state table keyed by incident_id: each incident's latest received version, all columns."""
    return merge_incident_files(spark, tables_dir).current().select(*ALL_COLUMNS)


UPSERT_INCIDENT_VERSIONS_SQL = ("SELECT " + ", ".join(ALL_COLUMNS) + " FROM incidents QUALIFY row_number() OVER "
                                "(PARTITION BY incident_id ORDER BY received_at DESC) = 1")
