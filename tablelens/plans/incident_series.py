"""Chart series of the incident feed and the monthly drift of its numeric columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.functions.columns import as_double
from tablelens.operators.drift import monthly_drift
from tablelens.operators.explore import ols_trend
from tablelens.operators.ranges import number_rows
from tablelens.plans.incident_profile import NUMERIC, _nan_null, incidents


def line_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monetary_Impact over arrival time: every report with a value, numbered in the order in which a line joins them."""
    df = incidents(spark, tables_dir)
    points = df.select(F.col("received_at").alias("x"), as_double(df, "Monetary_Impact").alias("y")).where("y is not null")
    return number_rows(points, ["x", "y"]).select("position", "x", "y")


LINE_SERIES_SQL = """
SELECT row_number() OVER (ORDER BY received_at, Monetary_Impact) AS position, received_at AS x, Monetary_Impact AS y
FROM incidents WHERE Monetary_Impact IS NOT NULL AND CAST(Monetary_Impact AS VARCHAR) <> 'nan'
"""


def scatter_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct points of Monetary_Impact against duration_hours, how many incidents lie on each, and the trend there."""
    df = incidents(spark, tables_dir)
    both = df.select(as_double(df, "duration_hours").alias("x"), as_double(df, "Monetary_Impact").alias("y")).dropna()
    line = ols_trend(both, "x", "y").first()
    trend = F.lit(line["intercept"]).cast("double") + F.lit(line["slope"]).cast("double") * F.col("x")
    return both.groupBy("x", "y").agg(F.count("*").alias("n")).withColumn("trend", trend)


SCATTER_SERIES_SQL = """
WITH p AS (SELECT duration_hours AS x, Monetary_Impact AS y FROM incidents
           WHERE duration_hours IS NOT NULL AND Monetary_Impact IS NOT NULL
             AND CAST(duration_hours AS VARCHAR) <> 'nan' AND CAST(Monetary_Impact AS VARCHAR) <> 'nan'),
l AS (SELECT CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS slope, avg(x) AS mx, avg(y) AS my FROM p)
SELECT x, y, CAST(count(*) AS BIGINT) AS n, any_value(my + slope * (x - mx)) AS trend FROM p, l GROUP BY x, y
"""


def monthly_feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each numeric column's distribution moved from month to month of arrival; re-deliveries count once."""
    versions = incidents(spark, tables_dir).select("incident_id", "received_at", *NUMERIC).dropDuplicates(["incident_id", "received_at"])
    return monthly_drift(versions, "received_at", NUMERIC)


MONTHLY_FEATURE_DRIFT_SQL = """
WITH v AS (SELECT DISTINCT ON (incident_id, received_at) * FROM incidents),
l AS (""" + " UNION ALL ".join(
    f"SELECT '{c}' AS feature, CAST(date_trunc('month', received_at) AS DATE) AS month, CAST({_nan_null(c)} AS DOUBLE) AS value FROM v"
    for c in NUMERIC) + """),
p AS (SELECT feature, month, value, 1 AS now, 0 AS before FROM l WHERE value IS NOT NULL
      UNION ALL SELECT feature, CAST(month + INTERVAL 1 MONTH AS DATE), value, 0, 1 FROM l WHERE value IS NOT NULL),
s AS (SELECT feature, month, sum(now) OVER w AS now, sum(before) OVER w AS before, sum(now) OVER a AS n, sum(before) OVER a AS n_previous
      FROM p WINDOW w AS (PARTITION BY feature, month ORDER BY value), a AS (PARTITION BY feature, month))
SELECT feature, month, CAST(n AS BIGINT) AS n, CAST(n_previous AS BIGINT) AS n_previous, max(abs(now / n - before / n_previous)) AS ks
FROM s WHERE n > 0 AND n_previous > 0 GROUP BY ALL
"""
