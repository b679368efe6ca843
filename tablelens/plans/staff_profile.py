"""Audit, cleaning steps and exploration of the staff sample table.

``staff`` holds employee records with target ``performance_score``; exact
copies of a record occur.  Each job takes the folder holding the tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.functions.columns import col
from tablelens.functions.stats import interpolated_quantiles, to_long
from tablelens.operators import audit, cleaning, explore
from tablelens.session import run_dir
from tablelens.sources.tables import read_table

TARGET = "performance_score"
NUMERIC = ["age", "income", "experience", "weekly_hours", "satisfaction"]
TEXT = ["education", "department", "hire_date", "bonus_text", "performance_score"]
MODE_COLUMNS = ["education", "department", "hire_date", "bonus_text", "remote"]
FLOATING = ["experience", "weekly_hours", "satisfaction"]


def staff(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "staff")


def _v(c: str) -> str:
    """SQL for a staff column as double with NaN as null."""
    return f"CASE WHEN CAST({c} AS VARCHAR) = 'nan' THEN NULL ELSE {c} END" if c in FLOATING else f"CAST({c} AS DOUBLE)"


def _long_sql(columns: list[str]) -> str:
    return "\n  UNION ALL\n".join(
        f"  SELECT '{c}' AS column_name, {i} AS pos, {_v(c)} AS value FROM staff" for i, c in enumerate(columns))


def summary_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, std, min, max and quartiles of each numeric staff column, rounded to 2 decimals."""
    return audit.summary_stats(staff(spark, tables_dir), NUMERIC)


SUMMARY_STATS_SQL = """
WITH l AS (""" + _long_sql(NUMERIC) + """)
SELECT column_name, round(avg(value), 2) AS mean, round(stddev_samp(value), 2) AS std, round(min(value), 2) AS min,
       round(quantile_cont(value, 0.25), 2) AS q1, round(quantile_cont(value, 0.5), 2) AS median,
       round(quantile_cont(value, 0.75), 2) AS q3, round(max(value), 2) AS max
FROM l WHERE value IS NOT NULL GROUP BY column_name
"""


def missing_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of all staff cells that are missing, flagged above 30%."""
    return audit.missing_ratio(staff(spark, tables_dir))


MISSING_RATIO_SQL = """
WITH m AS (SELECT count(*) * 13 AS total_cells,
  count(*) FILTER (WHERE employee_id IS NULL) + count(*) FILTER (WHERE age IS NULL)
  + count(*) FILTER (WHERE income IS NULL) + count(*) FILTER (WHERE education IS NULL)
  + count(*) FILTER (WHERE experience IS NULL OR CAST(experience AS VARCHAR) = 'nan') + count(*) FILTER (WHERE department IS NULL)
  + count(*) FILTER (WHERE hire_date IS NULL) + count(*) FILTER (WHERE bonus_text IS NULL)
  + count(*) FILTER (WHERE weekly_hours IS NULL OR CAST(weekly_hours AS VARCHAR) = 'nan')
  + count(*) FILTER (WHERE satisfaction IS NULL OR CAST(satisfaction AS VARCHAR) = 'nan') + count(*) FILTER (WHERE remote IS NULL)
  + count(*) FILTER (WHERE manager_id IS NULL) + count(*) FILTER (WHERE performance_score IS NULL) AS missing_cells
  FROM staff)
SELECT CAST(total_cells AS BIGINT) AS total_cells, CAST(missing_cells AS BIGINT) AS missing_cells,
       missing_cells / total_cells AS ratio, missing_cells / total_cells > 0.3 AS high FROM m
"""


def impute_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric staff columns as double with missing values (null or NaN) replaced by the column median."""
    df = staff(spark, tables_dir)
    return cleaning.impute_median(df, NUMERIC).df.select("employee_id", *NUMERIC)


IMPUTE_MEDIAN_SQL = """
WITH m AS (SELECT """ + ", ".join(f"quantile_cont({_v(c)}, 0.5) AS m_{c}" for c in NUMERIC) + """ FROM staff)
SELECT employee_id, """ + ", ".join(f"coalesce({_v(c)}, m_{c}) AS {c}" for c in NUMERIC) + """
FROM staff, m
"""


def impute_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-numeric staff columns with missing values replaced by the most frequent value."""
    df = staff(spark, tables_dir)
    return cleaning.impute_mode(df, MODE_COLUMNS).df.select("employee_id", *MODE_COLUMNS)


IMPUTE_MODE_SQL = """
WITH """ + ",\n".join(
    f"c_{c} AS (SELECT CAST({c} AS VARCHAR) AS v, count(*) AS n FROM staff WHERE {c} IS NOT NULL GROUP BY 1),\n"
    f"m_{c} AS (SELECT coalesce((SELECT v FROM c_{c} ORDER BY n DESC, v LIMIT 1), 'Unknown') AS m)"
    for c in MODE_COLUMNS) + """
SELECT employee_id, """ + ", ".join(
    f"coalesce({c}, CAST((SELECT m FROM m_{c}) AS {'BOOLEAN' if c == 'remote' else 'VARCHAR'})) AS {c}"
    for c in MODE_COLUMNS) + """
FROM staff
"""


def cap_outliers(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Numeric staff columns clipped to their 1.5 IQR fences, where a column has over 10 distinct values.

    The fences and the number of values capped per column (column_name, lower, upper, n_capped) are written to
    ``report`` in ``out_dir``, which is a new folder of the run unless given.
    """
    df = staff(spark, tables_dir)
    fitted = cleaning.iqr_fences(df, NUMERIC)
    cleaning.fence_report(df, NUMERIC, fitted).write.json(
        os.path.join(out_dir or run_dir(spark, "cap_outliers", tables_dir), "report"))
    return cleaning.clip_to_fences(df, NUMERIC, fitted).select("employee_id", *NUMERIC)


CAP_OUTLIERS_SQL = """
WITH l AS (""" + _long_sql(NUMERIC) + """),
f AS (SELECT column_name, quantile_cont(value, 0.25) - 1.5 * (quantile_cont(value, 0.75) - quantile_cont(value, 0.25)) AS lo,
             quantile_cont(value, 0.75) + 1.5 * (quantile_cont(value, 0.75) - quantile_cont(value, 0.25)) AS hi
      FROM l WHERE value IS NOT NULL GROUP BY column_name HAVING count(DISTINCT value) > 10)
SELECT employee_id, """ + ", ".join(
    f"CASE WHEN {_v(c)} < (SELECT lo FROM f WHERE column_name = '{c}') THEN (SELECT lo FROM f WHERE column_name = '{c}') "
    f"WHEN {_v(c)} > (SELECT hi FROM f WHERE column_name = '{c}') THEN (SELECT hi FROM f WHERE column_name = '{c}') "
    f"ELSE CAST({c} AS DOUBLE) END AS {c}" for c in NUMERIC) + """
FROM staff
"""


def clamp_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staff ages made non-negative, then clamped to 0..120, with the number of fixes per row."""
    df = staff(spark, tables_dir)
    value, fixes = cleaning.clamp_age_column(col("age"))
    return df.select("employee_id", value.cast("long").alias("age"), F.when(col("age").isNull(), 0)
                     .otherwise(fixes).cast("int").alias("fixes"))


CLAMP_AGE_SQL = """
SELECT employee_id, CAST(CASE WHEN abs(age) > 120 THEN 120 ELSE abs(age) END AS BIGINT) AS age,
       CAST(CASE WHEN age IS NULL THEN 0 ELSE (CASE WHEN age < 0 THEN 1 ELSE 0 END)
            + (CASE WHEN abs(age) > 120 THEN 1 ELSE 0 END) END AS INTEGER) AS fixes
FROM staff
"""


def describe_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full descriptive statistics of numeric staff columns, with corrected skewness and kurtosis."""
    return explore.describe_numeric(staff(spark, tables_dir), NUMERIC)


DESCRIBE_NUMERIC_SQL = """
WITH l AS (""" + _long_sql(NUMERIC) + """)
SELECT column_name, CAST(count(value) AS BIGINT) AS n, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3,
       max(value) AS max,
       CASE WHEN count(value) <= 2 OR min(value) = max(value) THEN 0.0 ELSE skewness(value) END AS skewness,
       CASE WHEN count(value) <= 3 OR min(value) = max(value) THEN 0.0 ELSE kurtosis(value) END AS kurtosis
FROM l WHERE value IS NOT NULL GROUP BY column_name
"""


def describe_categorical(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct count and most frequent value of each text staff column."""
    return explore.describe_categorical(staff(spark, tables_dir), TEXT)


_TEXT_COUNTS = """
WITH l AS (""" + "\n  UNION ALL\n".join(f"  SELECT '{c}' AS column_name, {c} AS value FROM staff" for c in TEXT) + """),
c AS (SELECT column_name, value, CAST(count(*) AS BIGINT) AS n FROM l WHERE value IS NOT NULL GROUP BY ALL)"""

DESCRIBE_CATEGORICAL_SQL = _TEXT_COUNTS + """
SELECT column_name, CAST(count(*) AS BIGINT) AS n_distinct, arg_min(value, (-n, value)) AS top,
       CAST(max(n) AS BIGINT) AS top_count FROM c GROUP BY column_name
"""


def top_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most frequent values of each text staff column."""
    return explore.top_values(staff(spark, tables_dir), TEXT)


TOP_VALUES_SQL = _TEXT_COUNTS + """
SELECT column_name, CAST(row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) AS INTEGER) AS rank,
       value, n FROM c QUALIFY rank <= 10
"""


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson r of every pair of numeric staff columns over its complete rows."""
    return explore.correlation_matrix(staff(spark, tables_dir), NUMERIC).select("col_a", "col_b", "n_pairs", "r")


_PAIRS = [(i, j) for i in range(len(NUMERIC)) for j in range(i + 1, len(NUMERIC))]
_MATRIX = "\n  UNION ALL\n".join(
    f"  SELECT '{NUMERIC[i]}' AS col_a, '{NUMERIC[j]}' AS col_b, {i} AS pa, {j} AS pb, "
    f"CAST(count(*) FILTER (WHERE a IS NOT NULL AND b IS NOT NULL) AS BIGINT) AS n_pairs, "
    f"CASE WHEN var_pop(a) FILTER (WHERE b IS NOT NULL) > 0 AND var_pop(b) FILTER (WHERE a IS NOT NULL) > 0 "
    f"THEN corr(a, b) END AS r FROM (SELECT {_v(NUMERIC[i])} AS a, {_v(NUMERIC[j])} AS b FROM staff)"
    for i, j in _PAIRS)

CORRELATION_MATRIX_SQL = "SELECT col_a, col_b, n_pairs, r FROM (\n" + _MATRIX + "\n)"


def top_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five strongest positive and five strongest negative correlations among numeric staff columns."""
    return explore.top_correlations(explore.correlation_matrix(staff(spark, tables_dir), NUMERIC))


TOP_CORRELATIONS_SQL = """
WITH m AS (""" + _MATRIX + """),
s AS (SELECT *, CASE WHEN r > 0 THEN 'positive' ELSE 'negative' END AS sign FROM m WHERE r IS NOT NULL AND r <> 0)
SELECT sign, CAST(row_number() OVER (PARTITION BY sign ORDER BY abs(r) DESC, pa, pb) AS INTEGER) AS rank,
       col_a, col_b, r FROM s QUALIFY rank <= 5
"""


def class_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and share of each performance_score class, with missing targets and a balance flag."""
    return explore.class_distribution(staff(spark, tables_dir), TARGET)


CLASS_DISTRIBUTION_SQL = """
WITH c AS (SELECT performance_score AS class_label, count(*) AS n FROM staff WHERE performance_score IS NOT NULL GROUP BY 1),
t AS (SELECT count(performance_score) AS p, count(*) - count(performance_score) AS miss FROM staff),
r AS (SELECT class_label, CAST(n AS BIGINT) AS n, round(100.0 * n / p, 2) AS pct, CAST(p AS BIGINT) AS n_present,
             CAST(miss AS BIGINT) AS n_missing FROM c, t)
SELECT *, CAST(count(*) OVER () AS BIGINT) AS n_classes, bool_and(pct >= 20 AND pct <= 80) OVER () AS balanced FROM r
"""


def skew_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Skewness of each numeric staff column with more than two values, labelled."""
    return explore.skew_profile(staff(spark, tables_dir), NUMERIC)


SKEW_PROFILE_SQL = """
WITH l AS (""" + _long_sql(NUMERIC) + """),
s AS (SELECT column_name, CASE WHEN min(value) = max(value) THEN 0.0 ELSE skewness(value) END AS skewness
      FROM l WHERE value IS NOT NULL GROUP BY column_name HAVING count(DISTINCT value) > 2)
SELECT column_name, skewness, CASE WHEN skewness > 1 THEN 'highly right-skewed' WHEN skewness > 0.5 THEN 'right-skewed'
       WHEN skewness < -0.5 THEN 'left-skewed' ELSE 'normal' END AS label FROM s
"""


def density_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaussian kernel density of staff income at 200 points."""
    return explore.density_curve(staff(spark, tables_dir), "income")


DENSITY_CURVE_SQL = """
WITH v AS (SELECT CAST(income AS DOUBLE) AS x FROM staff WHERE income IS NOT NULL),
s AS (SELECT count(*) AS m, stddev_samp(x) AS sd, min(x) AS lo, max(x) AS hi FROM v),
g AS (SELECT CAST(j AS INTEGER) AS point, lo + j * (hi - lo) / 199 AS gx, m, sd * pow(m, -0.2) AS h
      FROM s, range(200) t(j))
SELECT point, gx AS x, sum(exp(-0.5 * pow((gx - v.x) / h, 2))) / (m * h * sqrt(2 * pi())) AS density
FROM g, v GROUP BY point, gx, m, h
"""


def box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box-plot numbers of the first three numeric staff columns with more than ten values."""
    return explore.box_stats(staff(spark, tables_dir), NUMERIC)


BOX_STATS_SQL = """
WITH l AS (""" + _long_sql(NUMERIC) + """),
v AS (SELECT * FROM l WHERE value IS NOT NULL),
q AS (SELECT column_name, min(pos) AS pos, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
             quantile_cont(value, 0.75) AS q3 FROM v GROUP BY column_name HAVING count(DISTINCT value) > 10
      ORDER BY pos LIMIT 3),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q)
SELECT f.column_name, q1, median, q3, lower_fence, upper_fence,
       min(value) FILTER (WHERE value >= lower_fence) AS whisker_low,
       max(value) FILTER (WHERE value <= upper_fence) AS whisker_high,
       CAST(count(*) FILTER (WHERE value < lower_fence) AS BIGINT) AS n_below,
       CAST(count(*) FILTER (WHERE value > upper_fence) AS BIGINT) AS n_above
FROM f JOIN v USING (column_name) GROUP BY ALL
"""


def ols_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares trend of staff income on experience."""
    return explore.ols_trend(staff(spark, tables_dir), "experience", "income").select(
        F.col("n").cast("long"), "slope", "intercept", "r2")


OLS_TREND_SQL = """
WITH v AS (SELECT CASE WHEN CAST(experience AS VARCHAR) = 'nan' THEN NULL ELSE experience END AS x, CAST(income AS DOUBLE) AS y FROM staff)
SELECT CAST(regr_count(y, x) AS BIGINT) AS n, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
       regr_r2(y, x) AS r2 FROM v
"""


def xy_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total staff income per department, as stacked bars."""
    return explore.xy_bar_series(staff(spark, tables_dir), "department", "income")


XY_SERIES_SQL = """
SELECT department, CAST(count(*) AS BIGINT) AS n_rows, CAST(sum(income) AS BIGINT) AS total_income
FROM staff WHERE department IS NOT NULL GROUP BY department
"""


def segment_summary_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary statistics of staff income per department (null department its own group)."""
    df = staff(spark, tables_dir)
    long_df = to_long(df, ["income"], keys=["department"])
    moments = long_df.groupBy("department").agg(
        F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"), F.min("value").alias("min"),
        F.max("value").alias("max"))
    quant = interpolated_quantiles(long_df, ["department"], "value")
    groups = df.select("department").distinct()
    stats = moments.join(quant, moments["department"].eqNullSafe(quant["department"])).drop(quant["department"])
    out = groups.join(stats, groups["department"].eqNullSafe(stats["department"]), "left").drop(stats["department"])
    return out.select("department", F.coalesce("m", F.lit(0)).cast("long").alias("n"), "mean", "std", "min",
                      F.col("q0").alias("q1"), F.col("q1").alias("median"), F.col("q2").alias("q3"), "max")


SEGMENT_SUMMARY_STATS_SQL = """
SELECT department, CAST(count(income) AS BIGINT) AS n, avg(income) AS mean, stddev_samp(income) AS std,
       CAST(min(income) AS DOUBLE) AS min, quantile_cont(income, 0.25) AS q1, quantile_cont(income, 0.5) AS median,
       quantile_cont(income, 0.75) AS q3, CAST(max(income) AS DOUBLE) AS max
FROM staff GROUP BY department
"""
