"""Streaming jobs over the incident feed and the scored-rows feed."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.functions.columns import as_double
from tablelens.operators.cleaning import parse_date, parses_as_number
from tablelens.session import job_dir
from tablelens.streaming.feeds import batch_writer, parquet_stream, run_to_end, write_to_end

_VERSION = ("incident_id", "received_at")


def _read(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def stream_dedupe_incidents(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                            glob: str | None = None, max_files: int | None = None) -> DataFrame:
    """Each distinct report version (incident_id, received_at) passed on once; re-deliveries dropped.

    A version is new unless the output of an earlier batch holds it, so nothing
    is lost or repeated, however late or out of order a file arrives.
    """
    folder = out_dir or job_dir(spark, "stream_dedupe_incidents", tables_dir)
    stream = parquet_stream(spark, tables_dir, "incidents", max_files, glob)
    out = run_to_end(stream, folder, version=_VERSION)
    return _read(spark, out).select(*_INCIDENT_COLUMNS)


def _faults(batch: DataFrame) -> Column:
    """Names of the columns with an impossible or unreadable value, in alphabetical order."""
    below = lambda name: as_double(batch, name) < 0
    bad = {"affected_count": below("affected_count"),
           "closed_date": parse_date(F.col("closed_date"), "yyyy-MM-dd", r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z").isNull() & F.col("closed_date").isNotNull(),
           "duration_hours": below("duration_hours"),
           "repair_cost_text": ~parses_as_number(F.col("repair_cost_text")),
           "reporter_age": below("reporter_age") | (as_double(batch, "reporter_age") > 150)}
    return F.array_compact(F.array(*[F.when(is_bad, name) for name, is_bad in bad.items()]))


def quarantine_incidents(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                         glob: str | None = None, max_files: int | None = None) -> DataFrame:
    """Report versions with impossible or unreadable values, and the columns at fault.

    Every version goes once to one of two tables in the job's folder, unchanged: ``accepted``, or ``quarantined`` with its
    ``faults``.  Those depend on the version alone, so its copies always go to the same table.
    """
    folder = out_dir or job_dir(spark, "quarantine_incidents", tables_dir)
    accepted, quarantined = (os.path.join(folder, x) for x in ("accepted", "quarantined"))
    checked = lambda batch: batch.withColumn("faults", _faults(batch))
    write_to_end(parquet_stream(spark, tables_dir, "incidents", max_files, glob), folder,
                 batch_writer({accepted: lambda batch: checked(batch).where("size(faults) = 0").drop("faults"),
                               quarantined: lambda batch: checked(batch).where("size(faults) > 0")}, _VERSION))
    return _read(spark, quarantined).select("incident_id", "received_at", "faults")


def _missing_long(batch: DataFrame) -> DataFrame:
    """Per arrival day and column: rows and missing values (null, NaN, null list or struct) in this batch."""
    names = [c for c in batch.columns]
    floating = {f.name for f in batch.schema.fields if f.dataType.simpleString() in ("double", "float")}
    flags = [(F.col(f"`{n}`").isNull() | (F.isnan(F.col(f"`{n}`")) if n in floating else F.lit(False)))
             .cast("long").alias(n) for n in names]
    wide = batch.select(F.to_date("received_at").alias("day"), *flags)
    long_df = wide.unpivot(["day"], names, "column_name", "missing")
    return long_df.groupBy("day", "column_name").agg(F.count(F.lit(1)).alias("n_rows"),
                                                     F.sum("missing").alias("n_missing"))


def stream_quality_monitor(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                           glob: str | None = None, max_files: int | None = None) -> DataFrame:
    """Running rows received and missing values per arrival day and column of the incident stream."""
    folder = out_dir or job_dir(spark, "stream_quality_monitor", tables_dir)
    stream = parquet_stream(spark, tables_dir, "incidents", max_files, glob).select(*_INCIDENT_COLUMNS)
    out = run_to_end(stream, folder, transform=_missing_long)
    return _read(spark, out).groupBy("day", "column_name").agg(
        F.sum("n_rows").cast("long").alias("n_rows"), F.sum("n_missing").cast("long").alias("n_missing"))


def _latest_by_incident(rows: DataFrame) -> DataFrame:
    best = F.max_by(F.struct("received_at", "site", "day", "impact"), F.col("received_at"))
    return rows.groupBy("incident_id").agg(best.alias("_v")).select("incident_id", "_v.*")


def stream_impact_by_site_day(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                              glob: str | None = None, max_files: int | None = None) -> DataFrame:
    """Daily Monetary_Impact per site by event day: each incident once, in its latest on-time version.

    A version counts when it arrives at most seven days after its event.
    Each micro-batch keeps the latest version it saw of each incident, with
    the few columns that count; readers take the latest of those and add up.
    So files may arrive in any order, and no state is rewritten per batch.
    """
    folder = out_dir or job_dir(spark, "stream_impact_by_site_day", tables_dir)
    src = parquet_stream(spark, tables_dir, "incidents", max_files, glob)
    on_time = src.where(F.col("occurred_at").isNotNull()
                        & (F.col("received_at") <= F.col("occurred_at") + F.expr("INTERVAL 7 DAYS")))
    rows = on_time.select("incident_id", "received_at", F.upper(F.trim("site_code")).alias("site"),
                          F.to_date("occurred_at").alias("day"), as_double(src, "Monetary_Impact").alias("impact"))
    out = run_to_end(rows, folder, transform=_latest_by_incident)
    return _latest_by_incident(_read(spark, out)).groupBy("site", "day").agg(
        F.count(F.lit(1)).alias("n_incidents"), F.sum("impact").alias("total_impact"))


_SCORE_COLUMNS = ["score_id", "model_id", "task", "scored_at", "actual_label", "predicted_label", "actual_value",
                  "predicted_value"]


def daily_model_accuracy(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                         glob: str | None = None, max_files: int | None = None) -> DataFrame:
    """Per model and scoring day: accuracy (classifiers) or RMSE (regressors), repeated score ids once.

    Each micro-batch keeps its scores, each id once; ids repeated in later
    batches are removed on reading.  So no score is too late to count.
    """
    folder = out_dir or job_dir(spark, "daily_model_accuracy", tables_dir)
    stream = parquet_stream(spark, tables_dir, "scored_rows", max_files, glob).select(*_SCORE_COLUMNS)
    out = run_to_end(stream, folder, transform=lambda batch: batch.dropDuplicates(["score_id"]))
    is_cls = F.col("task") == "classification"
    labelled = is_cls & F.col("actual_label").isNotNull() & F.col("predicted_label").isNotNull()
    valued = ~is_cls & F.col("actual_value").isNotNull() & F.col("predicted_value").isNotNull()
    metric = F.when(labelled, "accuracy").when(valued, "rmse")
    error = F.when(labelled, (F.col("actual_label") == F.col("predicted_label")).cast("double")).otherwise(
        F.pow(F.col("predicted_value") - F.col("actual_value"), 2))
    scores = _read(spark, out).dropDuplicates(["score_id"]).where(metric.isNotNull())
    mean = F.avg("_error")
    return scores.select("model_id", F.to_date("scored_at").alias("day"), metric.alias("metric"), error.alias("_error")) \
        .groupBy("model_id", "day", "metric").agg(
            F.count(F.lit(1)).alias("n"), F.when(F.col("metric") == "rmse", F.sqrt(mean)).otherwise(mean).alias("value"))


_INCIDENT_COLUMNS = ["incident_id", "received_at", "status", "Monetary_Impact", "occurred_at", "site_code", "asset_tag",
                     "category", "severity", "priority_text", "duration_hours", "affected_count", "repair_cost_text",
                     "closed_date", "reporter_age", "is_recurring", "insured_loss", "description", "tags", "location"]

STREAM_DEDUPE_INCIDENTS_SQL = "SELECT DISTINCT " + ", ".join(_INCIDENT_COLUMNS) + " FROM incidents"

QUARANTINE_INCIDENTS_SQL = r"""
WITH f AS (SELECT DISTINCT incident_id, received_at, list_filter([
    CASE WHEN affected_count < 0 THEN 'affected_count' END,
    CASE WHEN NOT regexp_full_match(trim(closed_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') OR
              (closed_date IS NOT NULL AND TRY_CAST(trim(closed_date) AS DATE) IS NULL) THEN 'closed_date' END,
    CASE WHEN duration_hours < 0 THEN 'duration_hours' END,
    CASE WHEN NOT regexp_full_match(trim(repair_cost_text),
              '[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|[iI][nN][fF]([iI][nN][iI][tT][yY])?)') THEN 'repair_cost_text' END,
    CASE WHEN reporter_age < 0 OR reporter_age > 150 THEN 'reporter_age' END], lambda x: x IS NOT NULL) AS faults FROM incidents)
SELECT * FROM f WHERE len(faults) > 0
"""

STREAM_QUALITY_MONITOR_SQL = "\nUNION ALL\n".join(
    f"SELECT CAST(received_at AS DATE) AS day, '{c}' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, "
    f"CAST(count(*) FILTER (WHERE {c} IS NULL"
    + (f" OR CAST({c} AS VARCHAR) = 'nan'" if c in ("duration_hours", "insured_loss", "Monetary_Impact") else "")
    + ") AS BIGINT) AS n_missing FROM incidents GROUP BY 1" for c in _INCIDENT_COLUMNS)

STREAM_IMPACT_BY_SITE_DAY_SQL = """
WITH v AS (SELECT * FROM incidents WHERE occurred_at IS NOT NULL AND received_at <= occurred_at + INTERVAL 7 DAY),
l AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY received_at DESC) = 1)
SELECT upper(trim(site_code)) AS site, CAST(occurred_at AS DATE) AS day, CAST(count(*) AS BIGINT) AS n_incidents,
       sum(Monetary_Impact) FILTER (CAST(Monetary_Impact AS VARCHAR) <> 'nan') AS total_impact FROM l GROUP BY 1, 2
"""

DAILY_MODEL_ACCURACY_SQL = """
WITH s AS (SELECT * FROM scored_rows QUALIFY row_number() OVER (PARTITION BY score_id ORDER BY score_id) = 1)
SELECT model_id, CAST(scored_at AS DATE) AS day, 'accuracy' AS metric, CAST(count(*) AS BIGINT) AS n,
       avg(CAST(actual_label = predicted_label AS DOUBLE)) AS value FROM s
WHERE task = 'classification' AND actual_label IS NOT NULL AND predicted_label IS NOT NULL GROUP BY 1, 2
UNION ALL
SELECT model_id, CAST(scored_at AS DATE), 'rmse', CAST(count(*) AS BIGINT), sqrt(avg(pow(predicted_value - actual_value, 2)))
FROM s WHERE task = 'regression' AND actual_value IS NOT NULL AND predicted_value IS NOT NULL GROUP BY 1, 2
"""
