"""Plan shape: reports run a fixed number of Spark jobs whatever the column count, and filters reach scans."""

from __future__ import annotations

import contextlib
import io
import itertools

import pytest
from pyspark.sql import functions as F

from tablelens.operators import audit, explore
from tablelens.plans import model_scoring

_group = itertools.count()


def _jobs(spark, action) -> int:
    name = f"plan-check-{next(_group)}"
    spark.sparkContext.setJobGroup(name, name)
    try:
        action()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup(name))


def _physical_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def _wide(spark, columns: int):
    exprs = [((F.col("id") * (i + 3)) % 97).cast("double").alias(f"c{i}") for i in range(columns)]
    return spark.range(2000).select(*exprs)


@pytest.mark.parametrize("report", [
    lambda df: audit.missing_values(df).collect(),
    lambda df: audit.cardinality(df).collect(),
    lambda df: audit.summary_stats(df, df.columns).collect(),
    lambda df: audit.iqr_outliers(df, df.columns).collect(),
    lambda df: explore.correlation_matrix(df, df.columns).collect(),
])
def test_job_count_does_not_grow_with_columns(spark, report):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        narrow = _jobs(spark, lambda: report(_wide(spark, 3)))
        wide = _jobs(spark, lambda: report(_wide(spark, 24)))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert wide == narrow


def test_filter_reaches_the_scan(spark, tables):
    rows = model_scoring.scored_rows(spark, tables, F.col("task") == "regression")
    plan = _physical_plan(rows)
    assert "PushedFilters: [IsNotNull(task), EqualTo(task,regression)]" in plan


def test_projection_is_pruned(spark, tables):
    from tablelens.plans import incident_profile
    df = incident_profile.incidents(spark, tables)
    plan = _physical_plan(audit.summary_stats(df, ["duration_hours"]))
    assert "ReadSchema: struct<duration_hours:double>" in plan
