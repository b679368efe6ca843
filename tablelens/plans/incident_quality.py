"""Cleaning steps, hypothesis tests and large-input variants over the incident feed."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.functions.columns import as_double, col, has_date_term, has_positive_term, is_age_name
from tablelens.functions.stats import corrected_skewness, fences, interpolated_quantiles, safe_corr, to_long
from tablelens.operators import cleaning, hypothesis, modeling
from tablelens.operators.audit import fence_values, numeric_distinct, outlier_counts, qualifying_quantiles
from tablelens.operators.duplicates import distinct_rows
from tablelens.operators.explore import skew_label
from tablelens.plans.incident_profile import (
    FEATURES, FLOATING, NUMERIC, SCALAR_COLUMNS, STRING_COLUMNS, TARGET_CLASSES, TARGET_REGRESSION, _nan_null,
    incidents,
)
from tablelens.plans.staff_profile import staff
from tablelens.session import run_dir

ROW_CAP = 200_000


def site_key():
    """Site code trimmed and upper-cased, which merges its dirty spellings."""
    return F.upper(F.trim(F.col("site_code")))


def coerce_numeric(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per text incidents column: values present, values that parse as numbers, and whether it converts.

    The incidents with the converted columns as double are written to ``incidents`` in ``out_dir``, which is a new
    folder of the run unless given.
    """
    df, out_dir = incidents(spark, tables_dir), out_dir or run_dir(spark, "coerce_numeric", tables_dir)
    rates = cleaning.numeric_parse_rates(df, STRING_COLUMNS)
    decided = rates.collect()
    cleaning.coerce_numeric(df, STRING_COLUMNS, rates=decided).df.write.parquet(os.path.join(out_dir, "incidents"))
    return spark.createDataFrame(decided, rates.schema)


_NUMBER_SQL = r"regexp_full_match(trim({c}), '[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|[iI][nN][fF]([iI][nN][iI][tT][yY])?)')"

COERCE_NUMERIC_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(count({c}) AS BIGINT) AS n_present, "
    f"CAST(count(*) FILTER (WHERE {_NUMBER_SQL.format(c=c)}) AS BIGINT) AS n_parsed, "
    f"count(*) FILTER (WHERE {_NUMBER_SQL.format(c=c)}) > 0.8 * count({c}) AS converted FROM incidents"
    for c in STRING_COLUMNS)


def _date_candidates(df: DataFrame, text_columns: list[str]) -> list[str]:
    rates = cleaning.numeric_parse_rates(df, text_columns).collect()
    numeric = {r["column_name"] for r in rates if r["converted"]}
    return [c for c in text_columns if has_date_term(c) and c not in numeric]


def coerce_datetime(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """For date-named text columns of staff and incidents: best date format, parse counts and the decision.

    Both tables, the converted columns as timestamps, are written under their names to ``out_dir``, which is a new
    folder of the run unless given.
    """
    out_dir, out = out_dir or run_dir(spark, "coerce_datetime", tables_dir), []
    for name, df in (("staff", staff(spark, tables_dir)), ("incidents", incidents(spark, tables_dir))):
        text = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
        names = _date_candidates(df, text)
        rates = cleaning.date_parse_rates(df, names).collect()
        cleaning.coerce_datetime(df, names, rates=rates).df.write.parquet(os.path.join(out_dir, name))
        out += [(name, r["column_name"], r["best_format"], r["n_present"], r["n_parsed"], r["converted"]) for r in rates]
    return spark.createDataFrame(out, "table_name string, column_name string, best_format string, n_present bigint, "
                                      "n_parsed bigint, converted boolean")


def _date_sql(table: str, c: str) -> str:
    fmts = [("yyyy-MM-dd", r"\d{4}-\d{2}-\d{2}", "%Y-%m-%d"), ("MM/dd/yyyy", r"\d{2}/\d{2}/\d{4}", "%m/%d/%Y"),
            ("dd/MM/yyyy", r"\d{2}/\d{2}/\d{4}", "%d/%m/%Y")]
    counts = ", ".join(
        f"count(*) FILTER (WHERE regexp_full_match(trim({c}), '{pat}') AND try_strptime(trim({c}), '{fmt}') IS NOT NULL) AS k{i}"
        for i, (_, pat, fmt) in enumerate(fmts))
    return (f"SELECT '{table}' AS table_name, '{c}' AS column_name, "
            f"CASE WHEN k0 >= k1 AND k0 >= k2 THEN 'yyyy-MM-dd' WHEN k1 >= k2 THEN 'MM/dd/yyyy' ELSE 'dd/MM/yyyy' END "
            f"AS best_format, CAST(p AS BIGINT) AS n_present, CAST(greatest(k0, k1, k2) AS BIGINT) AS n_parsed, "
            f"greatest(k0, k1, k2) > 0.8 * p AS converted FROM (SELECT count({c}) AS p, {counts} FROM {table})")


COERCE_DATETIME_SQL = _date_sql("staff", "hire_date") + "\nUNION ALL\n" + _date_sql("incidents", "closed_date")


def fix_negatives(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Negative values made positive in incident columns named as non-negative quantities.

    The number of values changed per column (column_name, cells) is written to ``report`` in ``out_dir``, which is a
    new folder of the run unless given.
    """
    names = [c for c in NUMERIC + ["incident_id"] if has_positive_term(c) and not is_age_name(c)]
    fixed = cleaning.fix_negatives(incidents(spark, tables_dir), names)
    fixed.report.select("column_name", "cells").write.json(
        os.path.join(out_dir or run_dir(spark, "fix_negatives", tables_dir), "report"))
    return fixed.df.select("incident_id", "received_at", "duration_hours", "affected_count")


FIX_NEGATIVES_SQL = """
SELECT incident_id, received_at, CASE WHEN duration_hours < 0 THEN -duration_hours ELSE duration_hours END AS duration_hours,
       CASE WHEN affected_count < 0 THEN -affected_count ELSE affected_count END AS affected_count FROM incidents
"""


def remove_duplicates(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The incident feed with exact repeated rows collapsed to one.

    The table is written to ``incidents``, and its row counts (rows_before, rows_after, rows_removed) to ``report``,
    in ``out_dir``, which is a new folder of the run unless given.
    """
    df, out_dir = incidents(spark, tables_dir), out_dir or run_dir(spark, "remove_duplicates", tables_dir)
    path = os.path.join(out_dir, "incidents")
    distinct_rows(df).write.parquet(path)
    kept = spark.read.schema(df.schema).parquet(path)
    before, after = df.count(), kept.count()
    (spark.createDataFrame([(before, after, before - after)], "rows_before bigint, rows_after bigint, rows_removed bigint")
     .write.json(os.path.join(out_dir, "report")))
    return kept


REMOVE_DUPLICATES_SQL = "SELECT DISTINCT * FROM incidents"


def row_cap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 200,000 incident rows by arrival (received_at, then incident_id), all columns."""
    return first_arrivals(incidents(spark, tables_dir), ROW_CAP)


def first_arrivals(df: DataFrame, n: int) -> DataFrame:
    """The first ``n`` rows by received_at and incident_id, rows without a time first.

    Counts per day tell which days are kept whole; only the rows of the day on which the limit falls are sorted.
    """
    day = F.coalesce(F.unix_date(F.col("received_at").cast("date")), F.lit(-(1 << 31)))
    before = 0
    for r in df.groupBy(day.alias("day")).count().orderBy("day").collect():
        if before + r["count"] > n:
            last = df.where(day == r["day"]).orderBy("received_at", "incident_id").limit(n - before)
            return df.where(day < r["day"]).unionByName(last)
        before += r["count"]
    return df


ROW_CAP_SQL = "SELECT * FROM incidents ORDER BY received_at, incident_id LIMIT 200000"


def anova(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-way ANOVA of each numeric incident column across severity classes."""
    return hypothesis.anova(incidents(spark, tables_dir), TARGET_CLASSES, NUMERIC)


def contingency_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents by category and severity over the full grid of observed values."""
    cells = hypothesis.contingency_counts(incidents(spark, tables_dir), TARGET_CLASSES, ["category"])
    return cells.select(F.col("value").alias("category"), F.col("cls").alias("severity"), "n")


CONTINGENCY_TABLE_SQL = """
WITH b AS (SELECT category, severity FROM incidents WHERE category IS NOT NULL AND severity IS NOT NULL),
g AS (SELECT c.category, s.severity FROM (SELECT DISTINCT category FROM b) c, (SELECT DISTINCT severity FROM b) s),
n AS (SELECT category, severity, count(*) AS n FROM b GROUP BY ALL)
SELECT g.category, g.severity, CAST(coalesce(n.n, 0) AS BIGINT) AS n FROM g LEFT JOIN n USING (category, severity)
"""


def chi_square(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chi-square independence of severity with category, status, site_code and priority_text."""
    return hypothesis.chi_square(incidents(spark, tables_dir), TARGET_CLASSES,
                                 ["category", "status", "site_code", "priority_text"])


def feature_screen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per numeric incident feature: correlation with Monetary_Impact, leak flag, skewness label, outliers.

    Distinct counts, correlations, skewness and fences are each one small
    fitted result; the outlier counts are then one pass over the table.
    """
    df = incidents(spark, tables_dir)
    t = as_double(df, TARGET_REGRESSION)
    ndv = numeric_distinct(df, FEATURES)
    corr = df.agg(*[safe_corr(as_double(df, c), t).alias(c) for c in FEATURES]).first().asDict()
    m = F.count("value")
    skew = {r["column_name"]: r["s"] for r in to_long(df, FEATURES).groupBy("column_name").agg(
        corrected_skewness(m, F.skewness("value")).alias("s")).collect()}
    outliers = outlier_counts(df, fence_values(qualifying_quantiles(df, FEATURES, ndv=ndv)))
    rows = [(c, corr[c], skew.get(c) if ndv.get(c, 0) > 2 else None, outliers.get(c, 0)) for c in FEATURES]
    out = spark.createDataFrame(rows, "column_name string, r double, skewness double, n_outliers bigint")
    return out.select("column_name", "r", F.coalesce(F.abs("r") > 0.98, F.lit(False)).alias("leak"), "skewness",
                      F.when(F.col("skewness").isNotNull(), skew_label(F.col("skewness"))).alias("skew_label"),
                      "n_outliers")


FEATURE_SCREEN_SQL = """
WITH b AS (SELECT """ + ", ".join(f"CAST({_nan_null(c)} AS DOUBLE) AS {c}" for c in FEATURES) + f""",
                  {_nan_null(TARGET_REGRESSION)} AS t FROM incidents),
l AS (""" + "\n  UNION ALL\n".join(f"  SELECT '{c}' AS column_name, {c} AS value, t FROM b" for c in FEATURES) + """),
s AS (SELECT column_name,
             CASE WHEN var_pop(value) FILTER (WHERE t IS NOT NULL) > 0 AND var_pop(t) FILTER (WHERE value IS NOT NULL) > 0
                  THEN corr(value, t) END AS r,
             count(DISTINCT value) AS d,
             CASE WHEN min(value) = max(value) THEN 0.0 ELSE skewness(value) END AS sk,
             quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
      FROM l GROUP BY column_name),
o AS (SELECT l.column_name, count(*) FILTER (WHERE s.d > 10 AND (value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1))) AS n
      FROM l JOIN s USING (column_name) GROUP BY l.column_name)
SELECT s.column_name, r, coalesce(abs(r) > 0.98, FALSE) AS leak, CASE WHEN d > 2 THEN sk END AS skewness,
       CASE WHEN d <= 2 THEN NULL WHEN sk > 1 THEN 'highly right-skewed' WHEN sk > 0.5 THEN 'right-skewed'
            WHEN sk < -0.5 THEN 'left-skewed' ELSE 'normal' END AS skew_label, CAST(o.n AS BIGINT) AS n_outliers
FROM s JOIN o USING (column_name)
"""


def detect_task(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each candidate target of staff and incidents: classification or regression."""
    out = None
    for name, df, ids in (("staff", staff(spark, tables_dir), {"employee_id", "manager_id"}),
                          ("incidents", incidents(spark, tables_dir), {"incident_id"})):
        names = [f.name for f in df.schema.fields if f.name not in ids
                 and f.dataType.simpleString() in ("bigint", "int", "double", "float", "string", "boolean")]
        cast = df.select(*[as_double(df, n).alias(n) if n in FLOATING + ["experience", "weekly_hours", "satisfaction"]
                           else col(n) for n in names])
        part = modeling.detect_task(cast, names).select(F.lit(name).alias("table_name"), "column_name",
                                                        "n_distinct", "task")
        out = part if out is None else out.unionByName(part)
    return out


def _task_sql(table: str, c: str, kind: str, floating: bool) -> str:
    v = f"CASE WHEN CAST({c} AS VARCHAR) = 'nan' THEN NULL ELSE {c} END" if floating else c
    task = ("'classification'" if kind == "class" else
            f"CASE WHEN count(DISTINCT {v}) < 20 THEN 'classification' ELSE 'regression' END" if kind == "int"
            else "'regression'")
    return f"SELECT '{table}' AS table_name, '{c}' AS column_name, CAST(count(DISTINCT {v}) AS BIGINT) AS n_distinct, {task} AS task FROM {table}"


DETECT_TASK_SQL = "\nUNION ALL\n".join(
    [_task_sql("staff", c, k, c in ("experience", "weekly_hours", "satisfaction")) for c, k in
     [("age", "int"), ("income", "int"), ("education", "class"), ("experience", "float"), ("department", "class"),
      ("hire_date", "class"), ("bonus_text", "class"), ("weekly_hours", "float"), ("satisfaction", "float"),
      ("remote", "class"), ("performance_score", "class")]]
    + [_task_sql("incidents", c, k, c in FLOATING) for c, k in
       [("site_code", "class"), ("asset_tag", "class"), ("category", "class"), ("severity", "class"),
        ("priority_text", "class"), ("status", "class"), ("duration_hours", "float"), ("affected_count", "int"),
        ("repair_cost_text", "class"), ("closed_date", "class"), ("reporter_age", "int"), ("is_recurring", "class"),
        ("insured_loss", "float"), ("description", "class"), ("Monetary_Impact", "float")]])


def test_recurring_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns in which recurring incidents differ from others: t-tests of numbers, chi-square tests of texts.

    Each incident counts in its latest version.  Numbers that don't vary and columns without values have no test.
    """
    group = "is_recurring"
    used = incidents(spark, tables_dir).select("incident_id", "received_at", group, *NUMERIC, *STRING_COLUMNS)
    latest = modeling.latest_versions(used, "incident_id", "received_at").where(F.col(group).isNotNull()).checkpoint()
    numbers = hypothesis.welch_ttest(latest, group, NUMERIC, "false", "true").where("t is not null")
    texts = hypothesis.chi_square(latest, group, STRING_COLUMNS)
    columns = ["feature", "statistic", F.col("dof").cast("double").alias("dof"), "p_value", "significant"]
    return numbers.withColumnRenamed("t", "statistic").select(F.lit("t-test").alias("test"), *columns).unionAll(
        texts.select(F.lit("chi-square").alias("test"), *columns))


def random_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current incidents (latest version each) split 80/20 by seeded hash, exactly ceil(0.2 n) test rows."""
    current = incidents(spark, tables_dir).select("incident_id").distinct()
    return modeling.hashed_split(current, "incident_id").select("incident_id", "split")


HASH_SQL = "CAST(('0x' || substr(md5('42:' || CAST({key} AS VARCHAR)), 1, 15)) AS BIGINT)"

RANDOM_SPLIT_SQL = """
WITH c AS (SELECT DISTINCT incident_id FROM incidents),
h AS (SELECT incident_id, """ + HASH_SQL.format(key="incident_id") + """ AS h FROM c),
r AS (SELECT incident_id, row_number() OVER (ORDER BY h, incident_id) AS rn, count(*) OVER () AS n FROM h)
SELECT incident_id, CASE WHEN rn <= ceil(0.2 * n) THEN 'test' ELSE 'train' END AS split FROM r
"""


def approx_cardinality(spark: SparkSession, tables_dir: str, lg_k: int = 14) -> DataFrame:
    """HyperLogLog distinct estimates for every scalar incidents column (about 0.8% error at ``lg_k`` 14).

    Each column keeps one mergeable sketch of 2^lg_k registers per task, so
    memory does not grow with the rows or the distinct values.
    """
    df = incidents(spark, tables_dir)
    # The sketch skips empty strings, so every value gets a prefix.
    vals = {c: F.concat(F.lit("="), (as_double(df, c) if c in FLOATING else col(c)).cast("string"))
            for c in SCALAR_COLUMNS}
    agg = df.agg(*[F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(v, lg_k)), F.lit(0)).alias(f"_a{i}")
                   for i, v in enumerate(vals.values())])
    return agg.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                                  F.col(f"_a{i}").cast("double").alias("approx_distinct"))
                                         for i, c in enumerate(SCALAR_COLUMNS)])))


def approx_quantile_fences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outlier fences from approximate quartiles (rank error at most 0.1%), with exact counts for them.

    The sketch keeps a bounded summary per column and task, so the fences
    cost one pass whatever the size; the counts are a second pass.
    """
    df = incidents(spark, tables_dir)
    q = to_long(df, NUMERIC).groupBy("column_name").agg(
        F.percentile_approx("value", [0.25, 0.75], 10_000).alias("_q")).collect()
    fitted = {r["column_name"]: (r["_q"][0], r["_q"][1]) for r in q}
    bounds = {c: (q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)) for c, (q1, q3) in fitted.items()}
    counts = outlier_counts(df, bounds)
    rows = [(c, *fitted[c], *bounds[c], counts[c]) for c in NUMERIC if c in fitted]
    return spark.createDataFrame(
        rows, "column_name string, q1 double, q3 double, lower double, upper double, n_outliers bigint")


def approx_top_sites(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Sites (trimmed, upper-cased) holding at least ``share`` of all reports, with their counts.

    One aggregation with map-side combining: each task keeps one counter per
    site it sees, so a hot site costs one counter, not a hot shuffle key.
    """
    df = incidents(spark, tables_dir)
    counts = df.groupBy(site_key().alias("site")).agg(F.count(F.lit(1)).alias("est_count"))
    n = counts.agg(F.sum("est_count")).scalar()
    return counts.where(F.col("est_count") >= share * n).select("site", F.col("est_count").cast("double"))


def site_outlier_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site, fences and outlier counts of Monetary_Impact, for sites with more than 10 distinct values.

    Per-site quantiles use the exact distributed method, so the site holding
    a tenth of the feed is ranked in brackets rather than in one task; the
    fitted per-site fences are checkpointed once and joined back for the counts.
    """
    raw = incidents(spark, tables_dir)
    present = raw.select(site_key().alias("site"), as_double(raw, TARGET_REGRESSION).alias("v")).where(
        F.col("v").isNotNull())
    ndv = present.select("site", "v").distinct().groupBy("site").agg(F.count(F.lit(1)).alias("d"))
    ndv = ndv.checkpoint() if spark.sparkContext.getCheckpointDir() else ndv.cache()
    largest = ndv.agg(F.max("d")).first()[0] or 0
    chosen = present.join(ndv.where(F.col("d") > 10).select("site"), "site", "left_semi")
    quant = interpolated_quantiles(chosen, ["site"], "v", (0.25, 0.75), largest_distinct=largest)
    lo, hi = fences(F.col("q0"), F.col("q1"))
    spec = quant.select("site", F.col("m").alias("n"), F.col("q0").alias("q1"), F.col("q1").alias("q3"),
                        lo.alias("lower"), hi.alias("upper"))
    spec = spec.checkpoint() if spark.sparkContext.getCheckpointDir() else spec.cache()
    counts = (chosen.join(spec.select("site", "lower", "upper"), "site").groupBy("site")
              .agg(F.count_if((F.col("v") < F.col("lower")) | (F.col("v") > F.col("upper"))).alias("n_outliers")))
    return spec.join(counts, "site").select("site", "n", "q1", "q3", "lower", "upper", "n_outliers")


SITE_OUTLIER_PROFILE_SQL = """
WITH v AS (SELECT upper(trim(site_code)) AS site, Monetary_Impact AS v FROM incidents
           WHERE Monetary_Impact IS NOT NULL AND CAST(Monetary_Impact AS VARCHAR) <> 'nan'),
q AS (SELECT site, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3 FROM v GROUP BY site
      HAVING count(DISTINCT v) > 10),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM q)
SELECT f.site, CAST(f.n AS BIGINT) AS n, q1, q3, lower, upper,
       CAST(count(*) FILTER (WHERE v.v < lower OR v.v > upper) AS BIGINT) AS n_outliers
FROM f JOIN v USING (site) GROUP BY ALL
"""
