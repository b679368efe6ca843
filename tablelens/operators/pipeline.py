"""The cleaning chain and the table audit as composable steps over any DataFrame.

``clean`` runs impute, deduplicate, cap, coerce and fix in that fixed order,
each step fitting its statistics on the previous step's output, and returns
the cleaned table with one report of every change.  ``audit`` gathers the
per-column quality findings of the raw table in one long-form report.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelens.functions.columns import (
    AUDIT_AGE_RANGE, as_double, col, has_date_term, has_positive_term, is_age_name, is_missing, kind_of,
)
from tablelens.functions.rounding import pct
from tablelens.operators import audit, cleaning


@dataclass
class Cleaned:
    df: DataFrame
    report: DataFrame
    rows_before: int
    rows_after: int


def _persist(df: DataFrame) -> DataFrame:
    return df.checkpoint() if df.sparkSession.sparkContext.getCheckpointDir() else df.cache()


def clean(df: DataFrame, keep: list[str] | None = None) -> Cleaned:
    """Impute, deduplicate, cap, coerce and fix; ``keep`` columns (keys, target) pass unchanged."""
    keep = set(keep or [])
    fields = [f for f in df.schema.fields if f.name not in keep]
    numeric = [f.name for f in fields if kind_of(f.dataType) == "numeric"]
    other = [f.name for f in fields if kind_of(f.dataType) in ("categorical", "boolean", "datetime")]
    reports = []
    step = cleaning.impute_median(df, numeric)
    reports.append(step.report)
    step2 = cleaning.impute_mode(step.df, other)
    reports.append(step2.report)
    imputed = _persist(step2.df)
    rows_before = df.count()
    deduped = _persist(imputed.dropDuplicates())
    rows_after = deduped.count()
    reports.append(df.sparkSession.createDataFrame(
        [("dedupe", None, "drop_duplicates", None, None, rows_before - rows_after)], cleaning.REPORT_SCHEMA))
    capped = cleaning.cap_outliers(deduped, numeric)
    reports.append(capped.report)
    text = [f.name for f in fields if isinstance(f.dataType, T.StringType)]
    coerced = cleaning.coerce_numeric(capped.df, text)
    reports.append(coerced.report)
    converted = {r["column_name"] for r in coerced.report.collect()}
    dates = [c for c in text if has_date_term(c) and c not in converted]
    coerced2 = cleaning.coerce_datetime(coerced.df, dates)
    reports.append(coerced2.report)
    positive = [c for c in numeric if has_positive_term(c) and not is_age_name(c)]
    ages = [c for c in numeric if is_age_name(c)]
    fixed = cleaning.fix_negatives(coerced2.df, positive)
    reports.append(fixed.report)
    clamped = cleaning.clamp_age(fixed.df, ages)
    reports.append(clamped.report)
    report = reports[0]
    for r in reports[1:]:
        report = report.unionByName(r)
    report = report.withColumn("rows_before", F.lit(rows_before).cast("long")).withColumn(
        "rows_after", F.lit(rows_after).cast("long"))
    return Cleaned(_persist(clamped.df), report, rows_before, rows_after)


def audit_columns(df: DataFrame, target: str | None, exclude: list[str] | None = None) -> DataFrame:
    """Per column: kind, missing count and share, distinct values, outliers, domain violations, leakage."""
    exclude = set(exclude or [])
    fields = [f for f in df.schema.fields if f.name not in exclude
              and not isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType))]
    names = [f.name for f in fields]
    numeric = [f.name for f in fields if kind_of(f.dataType) == "numeric"]
    n = df.count()
    aggs = []
    for f in fields:
        aggs.append(F.count_if(is_missing(df, f.name)).alias(f"m::{f.name}"))
        v = as_double(df, f.name) if f.name in numeric else None
        if v is not None and is_age_name(f.name):
            aggs.append(F.count_if((v < AUDIT_AGE_RANGE[0]) | (v > AUDIT_AGE_RANGE[1])).alias(f"v::{f.name}"))
        elif v is not None and has_positive_term(f.name):
            aggs.append(F.count_if(v < 0).alias(f"v::{f.name}"))
    leak_cols = []
    t = col(target).cast("string") if target else None
    target_numeric = bool(target) and kind_of(df.schema[target].dataType) == "numeric"
    for f in fields:
        if target and f.name != target and isinstance(f.dataType, T.StringType):
            both = col(f.name).isNotNull() & t.isNotNull()
            aggs += [F.count_if(both).alias(f"lp::{f.name}"), F.count_if(both & (col(f.name) != t)).alias(f"ld::{f.name}")]
            leak_cols.append(f.name)
    row = df.agg(*aggs).first().asDict()
    others = [n for n in numeric if n != target]
    leaks = {r["column_name"] for r in audit.leakage_numeric(df, target, others).where("leak").collect()} \
        if target_numeric and others else set()
    distinct = {r["column_name"]: r["n_distinct"] for r in audit.distinct_counts(df, names).collect()}
    outliers = {r["column_name"]: r["n_outliers"] for r in
                audit.iqr_outliers(df, numeric).select("column_name", "n_outliers").collect()} if numeric else {}
    out = []
    for f in fields:
        kind = kind_of(f.dataType)
        m = row[f"m::{f.name}"]
        leak = f.name in leaks or bool(f.name in leak_cols and row[f"lp::{f.name}"] >= 1 and row[f"ld::{f.name}"] == 0)
        out.append((f.name, kind, m, n, distinct.get(f.name, 0), outliers.get(f.name, 0),
                    row.get(f"v::{f.name}", 0), leak))
    schema = ("column_name string, kind string, n_missing bigint, n bigint, n_distinct bigint, "
              "outliers bigint, violations bigint, leak boolean")
    found = df.sparkSession.createDataFrame(out, schema)
    return found.select("column_name", "kind", "n_missing", pct(F.col("n_missing"), F.col("n")).alias("missing_pct"),
                        "n_distinct", "outliers", "violations", "leak")


def table_counts(df: DataFrame) -> DataFrame:
    """Rows, columns, exact repeated rows beyond the first and their share."""
    dup = audit.duplicate_rows(df)
    return dup.select(F.col("n_rows").alias("rows"), F.lit(len(df.columns)).cast("long").alias("columns"),
                      "duplicate_rows", "duplicate_pct")


def missing_by_column(df: DataFrame) -> DataFrame:
    """Missing values of every column (null, or NaN in floating columns), zeros included."""
    agg = df.agg(*[F.count_if(is_missing(df, n)).alias(f"_m{i}") for i, n in enumerate(df.columns)])
    return agg.select(F.inline(F.array(*[F.struct(F.lit(n).alias("column_name"), F.col(f"_m{i}").alias("n_missing"))
                                         for i, n in enumerate(df.columns)])))
