"""Streams fed in several files and restarted half-way give the batch answer; merges obey their laws."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from oracle import compare
from tablelens.operators.merge import KeyedTable
from tablelens.plans import incident_state
from tablelens.streaming import jobs
from tablelens.streaming.feeds import batch_writer


def _split_feed(tables: str, name: str, order: str | None, folder: str, parts: int) -> list[str]:
    table = pq.read_table(os.path.join(tables, f"{name}.parquet"))
    if order:
        table = table.sort_by(order)
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"{name}-{i:03d}.parquet")
        paths.append(path)
        pq.write_table(table.slice(i * size, size), path)
    return paths


@pytest.mark.parametrize("job,name,order", [
    ("stream_impact_by_site_day", "incidents", "received_at"),
    ("stream_dedupe_incidents", "incidents", "received_at"),
    ("stream_quality_monitor", "incidents", "received_at"),
    ("daily_model_accuracy", "scored_rows", "scored_at"),
    ("daily_model_accuracy", "scored_rows", None),
    ("stream_impact_by_site_day", "incidents", "incident_id"),
    ("stream_dedupe_incidents", "incidents", "incident_id"),
    ("quarantine_incidents", "incidents", "incident_id"),
])
def test_stream_restarted_with_new_files_matches_batch(spark, tables, scratch_dir, job, name, order):
    feed = os.path.join(scratch_dir, "feed")
    os.makedirs(feed)
    parts = _split_feed(tables, name, order, os.path.join(scratch_dir), 4)
    out = os.path.join(scratch_dir, "out")
    fn = getattr(jobs, job)
    for p in parts[:2]:
        os.rename(p, os.path.join(feed, os.path.basename(p)))
    fn(spark, feed, out_dir=out, glob=f"{name}-*.parquet", max_files=1)
    for p in parts[2:]:
        os.rename(p, os.path.join(feed, os.path.basename(p)))
    result = fn(spark, feed, out_dir=out, glob=f"{name}-*.parquet", max_files=1)
    compare(result, tables, getattr(jobs, job.upper() + "_SQL"))
    again = fn(spark, feed, out_dir=out, glob=f"{name}-*.parquet", max_files=1)
    assert again.count() == result.count()


def test_every_version_is_accepted_or_quarantined(spark, data_root, scratch_dir):
    tables = os.path.join(data_root, "odd")
    jobs.quarantine_incidents(spark, tables, out_dir=scratch_dir)
    good, bad = (spark.read.parquet(os.path.join(scratch_dir, x)) for x in ("accepted", "quarantined"))
    feed = spark.read.parquet(os.path.join(tables, "incidents.parquet"))
    both = good.select(feed.columns).unionAll(bad.select(feed.columns))
    assert good.count() > 0 < bad.count() and both.count() == feed.select("incident_id", "received_at").distinct().count()
    assert both.exceptAll(feed).isEmpty()


def test_batch_for_two_tables_is_read_three_times(spark, scratch_dir):
    """Once for its months and once for each table; missing keys and times count as versions, and repeats are left out."""
    rows = [(1, "2024-01-05"), (1, "2024-01-05"), (2, "2024-02-01"), (None, "2024-02-01"), (None, None), (None, None), (3, None)]
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    batch = spark.createDataFrame(rows, "id long, day string").selectExpr("id", "cast(day as timestamp_ntz) at").mapInArrow(
        counted, "id long, at timestamp_ntz")
    odd, other = (os.path.join(scratch_dir, x) for x in ("odd", "other"))
    write = batch_writer({odd: lambda b: b.where("id % 2 = 1"), other: lambda b: b.where("id % 2 = 0 or id is null")}, ("id", "at"))
    write(batch, 0)
    assert read.value == 3 * len(rows)
    write(batch.unionAll(spark.sql("select 5L, timestamp_ntz'2024-01-05'")), 1)
    found = [sorted((r.id or 0, r["at"] and r["at"].month or 0, r.batch_id) for r in spark.read.parquet(x).collect()) for x in (odd, other)]
    assert found == [[(1, 1, 0), (3, 0, 0), (5, 1, 1)], [(0, 0, 0), (0, 2, 0), (2, 2, 0)]]


def test_merge_is_order_free_and_replay_safe(spark, tables, scratch_dir):
    feed = spark.read.parquet(os.path.join(tables, "incidents.parquet"))
    months = [r[0] for r in feed.select(F.date_format("received_at", "yyyy-MM").alias("m")).distinct().collect()]
    forward = KeyedTable(spark, os.path.join(scratch_dir, "a"), "incident_id", "received_at")
    for m in sorted(months):
        forward.merge(feed.where(F.date_format("received_at", "yyyy-MM") == m), m)
    backward = KeyedTable(spark, os.path.join(scratch_dir, "b"), "incident_id", "received_at")
    for m in sorted(months, reverse=True):
        backward.merge(feed.where(F.date_format("received_at", "yyyy-MM") == m), m)
    first = sorted(months)[0]
    replay = forward.merge(feed.where(F.date_format("received_at", "yyyy-MM") == first), first)
    assert replay["version"] == 1
    a = forward.current().select("incident_id", "received_at")
    b = backward.current().select("incident_id", "received_at")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    compare(forward.current().select(*incident_state.ALL_COLUMNS), tables, incident_state.UPSERT_INCIDENT_VERSIONS_SQL)
    total = sum(c["inserted"] for c in forward.commits())
    assert total == feed.select("incident_id").distinct().count()


def test_files_added_to_the_feed_are_merged_once(spark, tables, scratch_dir):
    feed = os.path.join(scratch_dir, "incidents.parquet")
    os.makedirs(feed)
    parts = _split_feed(tables, "incidents", "incident_id", scratch_dir, 3)
    for count in (1, 3):
        for p in parts[:count]:
            if os.path.exists(p):
                os.rename(p, os.path.join(feed, os.path.basename(p)))
        table = incident_state.merge_incident_files(spark, scratch_dir, os.path.join(scratch_dir, "state"))
        assert table.current().count() == spark.read.parquet(feed).select("incident_id").distinct().count()
    compare(table.current().select(*incident_state.ALL_COLUMNS), tables, incident_state.UPSERT_INCIDENT_VERSIONS_SQL)
    again = incident_state.merge_incident_files(spark, scratch_dir, os.path.join(scratch_dir, "state"))
    assert again.version() == 2
    assert sum(c["inserted"] for c in again.commits()) == again.current().count()
