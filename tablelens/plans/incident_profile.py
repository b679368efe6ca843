"""Quality audit and profile of the incident feed.

Each job takes the folder holding the service's tables and reads
``incidents``: an append-only feed of report versions (revisions of an
incident share its id, re-deliveries repeat a row exactly).  Every job here
reads the feed as stored, repeats included.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.operators import audit, explore
from tablelens.operators.modeling import high_cardinality_columns
from tablelens.session import run_dir
from tablelens.sources.tables import read_table

TARGET_REGRESSION = "Monetary_Impact"
TARGET_CLASSES = "severity"
NUMERIC = ["duration_hours", "affected_count", "reporter_age", "insured_loss", "Monetary_Impact"]
FEATURES = ["duration_hours", "affected_count", "reporter_age", "insured_loss"]
SCALAR_COLUMNS = ["incident_id", "received_at", "occurred_at", "site_code", "asset_tag", "category", "severity",
                  "priority_text", "status", "duration_hours", "affected_count", "repair_cost_text", "closed_date",
                  "reporter_age", "is_recurring", "insured_loss", "description", "Monetary_Impact"]
ALL_COLUMNS = SCALAR_COLUMNS[:17] + ["tags", "location", "Monetary_Impact"]
FLOATING = ["duration_hours", "insured_loss", "Monetary_Impact"]


def incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "incidents")


def _nan_null(c: str) -> str:
    return f"CASE WHEN CAST({c} AS VARCHAR) = 'nan' THEN NULL ELSE {c} END" if c in FLOATING else c


def column_kinds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kind of each incidents column from its type, with counts per kind."""
    return audit.column_kinds(incidents(spark, tables_dir))


COLUMN_KINDS_SQL = """
WITH c AS (
  SELECT CAST(ordinal_position AS INTEGER) AS position, column_name,
         CASE WHEN data_type IN ('BIGINT','INTEGER','SMALLINT','TINYINT','DOUBLE','FLOAT','REAL','HUGEINT')
                   OR data_type LIKE 'DECIMAL%' THEN 'numeric'
              WHEN data_type = 'VARCHAR' THEN 'categorical'
              WHEN data_type LIKE 'TIMESTAMP%' OR data_type = 'DATE' THEN 'datetime'
              WHEN data_type = 'BOOLEAN' THEN 'boolean'
              ELSE 'other' END AS kind
  FROM information_schema.columns WHERE table_name = 'incidents')
SELECT position, column_name, kind, CAST(count(*) OVER (PARTITION BY kind) AS BIGINT) AS kind_count FROM c
"""


def missing_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values per incidents column (null, NaN in floating columns) and their share of rows."""
    return audit.missing_values(incidents(spark, tables_dir))


MISSING_VALUES_SQL = """
WITH n AS (SELECT count(*) AS n FROM incidents),
m AS (
""" + "\n  UNION ALL\n".join(
    f"  SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL"
    + (f" OR CAST({c} AS VARCHAR) = 'nan'" if c in FLOATING else "") + ") AS BIGINT) AS n_missing FROM incidents"
    for c in ALL_COLUMNS) + """
), f AS (SELECT * FROM m WHERE n_missing > 0)
SELECT column_name, n_missing, round(100.0 * n_missing / n, 2) AS missing_pct,
       CAST(sum(n_missing) OVER () AS BIGINT) AS total_missing, CAST(count(*) OVER () AS BIGINT) AS columns_affected
FROM f, n
"""


def duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows that repeat an earlier identical row of incidents."""
    return audit.duplicate_rows(incidents(spark, tables_dir))


DUPLICATE_ROWS_SQL = """
WITH g AS (SELECT count(*) AS c FROM incidents GROUP BY ALL_COLS)
SELECT CAST(sum(c) AS BIGINT) AS n_rows, CAST(sum(c) - count(*) AS BIGINT) AS duplicate_rows,
       round(100.0 * (sum(c) - count(*)) / sum(c), 2) AS duplicate_pct FROM g
""".replace("ALL_COLS", ", ".join(ALL_COLUMNS))


def iqr_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric incident columns with values beyond the 1.5 IQR fences."""
    return audit.iqr_outliers(incidents(spark, tables_dir), NUMERIC)


def _long_sql(columns: list[str], table: str) -> str:
    return "\n  UNION ALL\n".join(
        f"  SELECT '{c}' AS column_name, CAST({_nan_null(c)} AS DOUBLE) AS value FROM {table}" for c in columns)


IQR_OUTLIERS_SQL = """
WITH l AS (""" + _long_sql(NUMERIC, "incidents") + """),
v AS (SELECT * FROM l WHERE value IS NOT NULL),
q AS (SELECT column_name, count(*) AS m, count(DISTINCT value) AS d,
             quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3 FROM v GROUP BY column_name),
f AS (SELECT column_name, m, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM q WHERE d > 10),
c AS (SELECT f.column_name, f.m, f.lower, f.upper,
             CAST(count(*) FILTER (WHERE v.value < f.lower OR v.value > f.upper) AS BIGINT) AS n_outliers
      FROM f JOIN v USING (column_name) GROUP BY ALL)
SELECT column_name, n_outliers, round(100.0 * n_outliers / m, 2) AS pct, round(lower, 2) AS lower,
       round(upper, 2) AS upper FROM c WHERE n_outliers > 0
"""


def domain_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Negative counts and durations, and impossible reporter ages, in incidents."""
    df = incidents(spark, tables_dir)
    return audit.domain_violations(df, [c for c in df.columns if c in NUMERIC + ["incident_id"]])


DOMAIN_VIOLATIONS_SQL = """
WITH r AS (
  SELECT 'duration_hours' AS column_name, 'negative_values_found' AS issue,
         CAST(count(*) FILTER (WHERE duration_hours < 0 AND NOT CAST(duration_hours AS VARCHAR) = 'nan') AS BIGINT) AS n_values FROM incidents
  UNION ALL
  SELECT 'affected_count', 'negative_values_found', CAST(count(*) FILTER (WHERE affected_count < 0) AS BIGINT) FROM incidents
  UNION ALL
  SELECT 'reporter_age', 'unrealistic_age_values',
         CAST(count(*) FILTER (WHERE reporter_age < 0 OR reporter_age > 150) AS BIGINT) FROM incidents)
SELECT * FROM r WHERE n_values > 0
"""


def cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct values per scalar incidents column, share of rows, and a mostly-unique flag for text."""
    df = incidents(spark, tables_dir)
    return audit.cardinality(df, SCALAR_COLUMNS)


CARDINALITY_SQL = """
WITH n AS (SELECT count(*) AS n FROM incidents),
d AS (
""" + "\n  UNION ALL\n".join(
    f"  SELECT '{c}' AS column_name, CAST(count(DISTINCT {_nan_null(c)}) AS BIGINT) AS n_distinct, "
    f"{'TRUE' if c in ('site_code', 'asset_tag', 'category', 'severity', 'priority_text', 'status', 'repair_cost_text', 'closed_date', 'description') else 'FALSE'} AS is_text FROM incidents"
    for c in SCALAR_COLUMNS) + """)
SELECT column_name, n_distinct, round(100.0 * n_distinct / n, 2) AS distinct_pct,
       is_text AND round(100.0 * n_distinct / n, 2) > 50 AS high_cardinality FROM d, n
"""


def leakage_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric incident columns that correlate almost perfectly with Monetary_Impact."""
    df = incidents(spark, tables_dir)
    df = df.withColumn("is_recurring", F.col("is_recurring").cast("double"))
    return audit.leakage_numeric(df, TARGET_REGRESSION, FEATURES + ["is_recurring"])


LEAKAGE_NUMERIC_SQL = """
WITH b AS (SELECT CASE WHEN CAST(duration_hours AS VARCHAR) = 'nan' THEN NULL ELSE duration_hours END AS duration_hours,
                  CAST(affected_count AS DOUBLE) AS affected_count, CAST(reporter_age AS DOUBLE) AS reporter_age,
                  CASE WHEN CAST(insured_loss AS VARCHAR) = 'nan' THEN NULL ELSE insured_loss END AS insured_loss,
                  CAST(CAST(is_recurring AS INTEGER) AS DOUBLE) AS is_recurring,
                  CASE WHEN CAST(Monetary_Impact AS VARCHAR) = 'nan' THEN NULL ELSE Monetary_Impact END AS t FROM incidents),
r AS (
""" + "\n  UNION ALL\n".join(
    f"  SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NOT NULL AND t IS NOT NULL) AS BIGINT) AS n_pairs, "
    f"CASE WHEN count(DISTINCT {c}) FILTER (WHERE t IS NOT NULL) >= 2 AND count(DISTINCT t) FILTER (WHERE {c} IS NOT NULL) >= 2 "
    f"THEN corr({c}, t) END AS r FROM b"
    for c in FEATURES + ["is_recurring"]) + """)
SELECT column_name, n_pairs, r, coalesce(abs(r) > 0.98, FALSE) AS leak FROM r
"""

STRING_COLUMNS = ["site_code", "asset_tag", "category", "severity", "priority_text", "status", "repair_cost_text",
                  "closed_date", "description"]


def leakage_categorical(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text incident columns equal to severity wherever both are present."""
    df = incidents(spark, tables_dir)
    return audit.leakage_categorical(df, TARGET_CLASSES, [c for c in STRING_COLUMNS if c != TARGET_CLASSES])


LEAKAGE_CATEGORICAL_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NOT NULL AND severity IS NOT NULL) AS BIGINT) AS n_pairs, "
    f"count(*) FILTER (WHERE {c} IS NOT NULL AND severity IS NOT NULL) >= 1 AND "
    f"count(*) FILTER (WHERE {c} IS NOT NULL AND severity IS NOT NULL AND {c} <> severity) = 0 AS leak FROM incidents"
    for c in STRING_COLUMNS if c != TARGET_CLASSES)


def drop_high_cardinality(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Text incident columns (target aside) with more than 50 distinct values, dropped before encoding.

    The incidents without those columns are written to ``incidents`` in ``out_dir``, which is a new folder of the run
    unless given.
    """
    df = incidents(spark, tables_dir)
    found = high_cardinality_columns(df, [c for c in STRING_COLUMNS if c != TARGET_CLASSES])
    dropped = found.collect()
    df.drop(*[r["column_name"] for r in dropped]).write.parquet(
        os.path.join(out_dir or run_dir(spark, "drop_high_cardinality", tables_dir), "incidents"))
    return spark.createDataFrame(dropped, found.schema)


DROP_HIGH_CARDINALITY_SQL = """
WITH d AS (""" + "\n  UNION ALL\n".join(
    f"  SELECT '{c}' AS column_name, CAST(count(DISTINCT {c}) AS BIGINT) AS n_distinct FROM incidents"
    for c in STRING_COLUMNS if c != TARGET_CLASSES) + """)
SELECT * FROM d WHERE n_distinct > 50
"""


def target_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, median, spread, range and skewness of Monetary_Impact."""
    return explore.target_summary(incidents(spark, tables_dir), TARGET_REGRESSION)


TARGET_SUMMARY_SQL = """
WITH v AS (SELECT Monetary_Impact AS x FROM incidents WHERE Monetary_Impact IS NOT NULL AND NOT CAST(Monetary_Impact AS VARCHAR) = 'nan')
SELECT CAST(count(x) AS BIGINT) AS n, avg(x) AS mean, quantile_cont(x, 0.5) AS median, stddev_samp(x) AS std,
       min(x) AS min, max(x) AS max,
       CASE WHEN count(x) <= 2 OR min(x) = max(x) THEN 0.0 ELSE skewness(x) END AS skewness FROM v
"""


def target_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric incident features most correlated with Monetary_Impact."""
    return explore.target_correlations(incidents(spark, tables_dir), TARGET_REGRESSION, FEATURES)


TARGET_CORRELATIONS_SQL = """
WITH b AS (SELECT CASE WHEN CAST(duration_hours AS VARCHAR) = 'nan' THEN NULL ELSE duration_hours END AS duration_hours,
                  CAST(affected_count AS DOUBLE) AS affected_count, CAST(reporter_age AS DOUBLE) AS reporter_age,
                  CASE WHEN CAST(insured_loss AS VARCHAR) = 'nan' THEN NULL ELSE insured_loss END AS insured_loss,
                  CASE WHEN CAST(Monetary_Impact AS VARCHAR) = 'nan' THEN NULL ELSE Monetary_Impact END AS t FROM incidents),
r AS (
""" + "\n  UNION ALL\n".join(
    f"  SELECT '{c}' AS column_name, {i} AS pos, CASE WHEN var_pop({c}) FILTER (WHERE t IS NOT NULL) > 0 AND "
    f"var_pop(t) FILTER (WHERE {c} IS NOT NULL) > 0 THEN corr({c}, t) END AS r FROM b"
    for i, c in enumerate(FEATURES)) + """)
SELECT CAST(row_number() OVER (ORDER BY abs(r) DESC, pos) AS INTEGER) AS rank, column_name, r
FROM r WHERE r IS NOT NULL QUALIFY rank <= 10
"""


def histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Automatic-width histograms of the first five numeric incident columns with over 10 values."""
    return explore.histogram(incidents(spark, tables_dir), NUMERIC)


HISTOGRAM_SQL = """
WITH l AS (""" + "\n  UNION ALL\n".join(
    f"  SELECT '{c}' AS column_name, {i} AS pos, CAST({_nan_null(c)} AS DOUBLE) AS value FROM incidents"
    for i, c in enumerate(NUMERIC)) + """),
v AS (SELECT * FROM l WHERE value IS NOT NULL),
s AS (SELECT column_name, min(pos) AS pos, count(*) AS m, count(DISTINCT value) AS d, min(value) AS vmin,
             max(value) AS vmax, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
      FROM v GROUP BY column_name),
q AS (SELECT * FROM s WHERE d > 10 ORDER BY pos LIMIT 5),
w AS (SELECT *, least(greatest(2.0 * (q3 - q1) * pow(m, -1.0 / 3.0), (vmax - vmin) / sqrt(m) / 2.0),
                      (vmax - vmin) / (log2(m) + 1.0)) AS width FROM q),
k AS (SELECT *, CAST(CASE WHEN width > 0 THEN greatest(ceil((vmax - vmin) / width), 1) ELSE 1 END AS INTEGER) AS k
      FROM w),
b AS (SELECT column_name, vmin, vmax, k, CAST(unnest(range(1, k + 1)) AS INTEGER) AS bin FROM k),
a AS (SELECT v.column_name, CAST(CASE WHEN k.vmax > k.vmin
                  THEN least(floor((v.value - k.vmin) / (k.vmax - k.vmin) * k.k) + 1, k.k) ELSE 1 END AS INTEGER) AS bin,
             count(*) AS n
      FROM v JOIN k USING (column_name) GROUP BY ALL)
SELECT b.column_name, b.bin, b.vmin + (b.bin - 1) * (b.vmax - b.vmin) / b.k AS lower,
       b.vmin + b.bin * (b.vmax - b.vmin) / b.k AS upper, CAST(coalesce(a.n, 0) AS BIGINT) AS n
FROM b LEFT JOIN a USING (column_name, bin)
"""


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit of incidents in one table: per scalar column its kind, missing values, distinct values,
    outliers, domain violations and whether it leaks the severity target."""
    from tablelens.operators.pipeline import audit_columns
    return audit_columns(incidents(spark, tables_dir), TARGET_CLASSES, exclude=["incident_id"])
