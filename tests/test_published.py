"""What jobs write beside their result: changed tables, reports of what changed, and names of features."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from tablelens.plans import incident_profile, incident_quality, staff_pipeline, staff_profile


def _report(spark, *path: str) -> dict:
    return {r["column_name"]: r for r in spark.read.json(os.path.join(*path)).collect()}


def test_removed_duplicates_are_counted(spark, tables, scratch_dir):
    kept = incident_quality.remove_duplicates(spark, tables, scratch_dir)
    report = spark.read.json(os.path.join(scratch_dir, "report")).first()
    before = incident_profile.incidents(spark, tables)
    assert report["rows_before"] == before.count() and report["rows_after"] == before.distinct().count() == kept.count()
    assert report["rows_removed"] == report["rows_before"] - report["rows_after"] > 0


def test_fences_and_capped_values(spark, tables, scratch_dir):
    capped = staff_profile.cap_outliers(spark, tables, scratch_dir)
    report, raw = _report(spark, scratch_dir, "report"), staff_profile.staff(spark, tables)
    lower, upper = report["income"]["lower"], report["income"]["upper"]
    assert report["income"]["n_capped"] == raw.where((F.col("income") < lower) | (F.col("income") > upper)).count() > 0
    assert capped.where((F.col("income") < lower) | (F.col("income") > upper)).isEmpty()


def test_changed_negatives_are_counted(spark, tables, scratch_dir):
    incident_quality.fix_negatives(spark, tables, scratch_dir)
    raw = incident_profile.incidents(spark, tables)
    assert {c: r["cells"] for c, r in _report(spark, scratch_dir, "report").items()} == {
        c: raw.where(F.col(c) < 0).count() for c in ("duration_hours", "affected_count")}


def test_converted_columns(spark, tables, scratch_dir):
    numbers, dates = os.path.join(scratch_dir, "numbers"), os.path.join(scratch_dir, "dates")
    for r in incident_quality.coerce_numeric(spark, tables, numbers).collect():
        written = dict(spark.read.parquet(os.path.join(numbers, "incidents")).dtypes)
        assert written[r["column_name"]] == ("double" if r["converted"] else "string")
    for r in incident_quality.coerce_datetime(spark, tables, dates).collect():
        table = spark.read.parquet(os.path.join(dates, r["table_name"]))
        assert dict(table.dtypes)[r["column_name"]] == ("timestamp_ntz" if r["converted"] else "string")
        assert not r["converted"] or table.where(F.col(r["column_name"]).isNotNull()).count() == r["n_parsed"]


def test_dropped_columns(spark, tables, scratch_dir):
    dropped = [r["column_name"] for r in incident_profile.drop_high_cardinality(spark, tables, scratch_dir).collect()]
    assert "description" in dropped and "category" not in dropped
    assert spark.read.parquet(os.path.join(scratch_dir, "incidents")).columns == [
        c for c in incident_profile.incidents(spark, tables).columns if c not in dropped]


def test_a_repeated_audit_replaces_only_its_own_run(spark, tables, scratch_dir):
    for run in ("a", "b", "a"):
        report = staff_pipeline.audit_staff_quality(spark, tables, run, scratch_dir)
    stored = spark.read.json(os.path.join(scratch_dir, "quality")).groupBy("run_id").count().collect()
    assert {r["run_id"]: r["count"] for r in stored} == {"a": report.count(), "b": report.count()}
    counts = spark.read.json(os.path.join(scratch_dir, "tables")).where("run_id = 'a'").collect()
    assert len(counts) == 1 and counts[0]["rows"] == staff_profile.staff(spark, tables).count()


@pytest.mark.parametrize("n", [0, 1, 4, 5, 7, 10])
def test_first_arrivals(spark, n):
    rows = [(i, t) for i, t in enumerate([None, "2024-01-02 10:00:00", "2024-01-01 09:00:00", "2024-01-02 08:00:00",
                                          "2024-01-02 08:00:00", "2024-03-01 00:00:00", "2024-01-02 23:59:59"])]
    df = spark.createDataFrame(rows, "incident_id bigint, t string").select(
        "incident_id", F.col("t").cast("timestamp_ntz").alias("received_at"))
    got = {r["incident_id"] for r in incident_quality.first_arrivals(df, n).collect()}
    assert got == set(sorted(range(7), key=lambda i: (rows[i][1] or "", i))[:n])
