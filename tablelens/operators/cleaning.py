"""Cleaning steps: impute, deduplicate, cap, coerce and fix.

Every step is split into a *fit* (one aggregation over all columns, whose
small result — medians, modes, fences, parse rates — comes back to the
driver) and an *apply* (one projection), and returns the new DataFrame with a
long-form report of what changed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelens.functions.columns import CLEAN_AGE_RANGE, as_double, col
from tablelens.functions.stats import interpolated_quantiles, to_long
from tablelens.operators.audit import fence_values, outlier_counts, qualifying_quantiles

# A decimal number after trimming spaces: sign, digits with an optional point
# and fraction (or a point and fraction), optional exponent; or inf/infinity.
NUMBER_PATTERN = r"^[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|[iI][nN][fF]([iI][nN][iI][tT][yY])?)$"

# Date formats tried for date-named text columns, in order of preference,
# each with the pattern a whole trimmed value must match.
DATE_FORMATS = (
    ("yyyy-MM-dd", r"^\d{4}-\d{2}-\d{2}$"),
    ("MM/dd/yyyy", r"^\d{2}/\d{2}/\d{4}$"),
    ("dd/MM/yyyy", r"^\d{2}/\d{2}/\d{4}$"),
)

REPORT_SCHEMA = ("step string, column_name string, method string, fill_number double, fill_text string, "
                 "cells bigint")


@dataclass
class Step:
    """The output of one cleaning step and its report rows."""
    df: DataFrame
    report: DataFrame


def _report(spark, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def parses_as_number(c: Column) -> Column:
    return F.trim(c).rlike(NUMBER_PATTERN)


def to_number(c: Column) -> Column:
    return F.when(parses_as_number(c), F.trim(c).try_cast("double"))


def medians(df: DataFrame, names: list[str]) -> dict[str, float]:
    """Interpolated median of each column that has a value (NaN is missing)."""
    if not names:
        return {}
    q = interpolated_quantiles(to_long(df, names), ["column_name"], "value", (0.5,))
    return {r["column_name"]: r["q0"] for r in q.collect()}


def impute_median(df: DataFrame, names: list[str], step: str = "impute") -> Step:
    """Fill numeric columns (as double) with their median; an all-missing column stays missing."""
    spark = df.sparkSession
    fills = medians(df, names)
    missing = df.agg(*[F.count_if(as_double(df, n).isNull()).alias(f"_m{i}") for i, n in enumerate(names)]).first()
    out = df.withColumns({n: F.coalesce(as_double(df, n), F.lit(fills.get(n)).cast("double")) for n in names})
    rows = [(step, n, "median", fills.get(n), None, int(missing[i]) if n in fills else 0)
            for i, n in enumerate(names) if missing[i]]
    return Step(out, _report(spark, rows))


def modes(df: DataFrame, names: list[str]) -> dict[str, str | None]:
    """Most frequent non-null value of each column as text; the smallest on a tie."""
    if not names:
        return {}
    projected = df.select(*[col(n).cast("string").alias(f"_k{i}") for i, n in enumerate(names)])
    long_df = projected.unpivot([], [F.col(f"_k{i}") for i in range(len(names))], "_col", "_val")
    counts = long_df.where(F.col("_val").isNotNull()).groupBy("_col", "_val").agg(F.count(F.lit(1)).alias("n"))
    best = counts.groupBy("_col").agg(F.min_by("_val", F.struct(-F.col("n"), F.col("_val"))).alias("mode"))
    found = {r["_col"]: r["mode"] for r in best.collect()}
    return {n: found.get(f"_k{i}") for i, n in enumerate(names)}


def impute_mode(df: DataFrame, names: list[str], step: str = "impute", unknown: str = "Unknown") -> Step:
    """Fill columns with their mode, or ``Unknown`` where a column has no value."""
    spark = df.sparkSession
    fills = modes(df, names)
    missing = df.agg(*[F.count_if(col(n).isNull()).alias(f"_m{i}") for i, n in enumerate(names)]).first()
    exprs, rows = {}, []
    for i, n in enumerate(names):
        if not missing[i]:
            continue
        value = fills.get(n)
        value = unknown if value is None else value
        dtype = df.schema[n].dataType
        fill = F.lit(value).try_cast(dtype) if not isinstance(dtype, T.StringType) else F.lit(value)
        exprs[n] = F.coalesce(col(n), fill)
        rows.append((step, n, "mode", None, value, int(missing[i])))
    return Step(df.withColumns(exprs) if exprs else df, _report(spark, rows))


def remove_duplicates(df: DataFrame, step: str = "dedupe") -> Step:
    """Collapse identical rows to one (null equals null, NaN equals NaN) and report rows removed."""
    out = df.dropDuplicates()
    before = df.agg(F.count(F.lit(1))).scalar()
    counts = out.agg(F.count(F.lit(1)).alias("after")).withColumn("before", before)
    report = counts.select(F.lit(step).alias("step"), F.lit(None).cast("string").alias("column_name"),
                           F.lit("drop_duplicates").alias("method"), F.lit(None).cast("double").alias("fill_number"),
                           F.lit(None).cast("string").alias("fill_text"),
                           (F.col("before") - F.col("after")).alias("cells"))
    return Step(out, report)


def iqr_fences(df: DataFrame, names: list[str], factor: float = 1.5, min_distinct: int = 11) -> dict:
    """Unrounded fences of the columns with more than 10 distinct values."""
    return fence_values(qualifying_quantiles(df, names, min_distinct), factor)


def clip_to_fences(df: DataFrame, names: list[str], fence_map: dict) -> DataFrame:
    """The columns as double, values outside a column's fences moved to the nearer one; missing stays missing."""
    exprs = {n: col(n).cast("double") for n in names}
    for n in set(names) & set(fence_map):
        (lo, hi), v = fence_map[n], as_double(df, n)
        exprs[n] = F.when(v < lo, F.lit(lo)).when(v > hi, F.lit(hi)).otherwise(exprs[n])
    return df.withColumns(exprs)


def cap_outliers(df: DataFrame, names: list[str], step: str = "cap", fence_map: dict | None = None) -> Step:
    """Clip columns with more than 10 distinct values to their fences; missing stays missing."""
    spark = df.sparkSession
    fence_map = iqr_fences(df, names) if fence_map is None else fence_map
    rows = [(step, n, "iqr_cap", None, None, capped)
            for n, capped in outlier_counts(df, {n: fence_map[n] for n in names if n in fence_map}).items() if capped]
    return Step(clip_to_fences(df, names, fence_map), _report(spark, rows))


def fence_report(df: DataFrame, names: list[str], fence_map: dict) -> DataFrame:
    """Per column the fences used and the values capped."""
    spark = df.sparkSession
    items = [n for n in names if n in fence_map]
    if not items:
        return spark.createDataFrame([], "column_name string, lower double, upper double, n_capped bigint")
    agg = df.agg(*[F.count_if((as_double(df, n) < fence_map[n][0]) | (as_double(df, n) > fence_map[n][1]))
                   .alias(f"_c{i}") for i, n in enumerate(items)])
    structs = [F.struct(F.lit(n).alias("column_name"), F.lit(fence_map[n][0]).cast("double").alias("lower"),
                        F.lit(fence_map[n][1]).cast("double").alias("upper"), F.col(f"_c{i}").alias("n_capped"))
               for i, n in enumerate(items)]
    return agg.select(F.inline(F.array(*structs)))


def numeric_parse_rates(df: DataFrame, names: list[str], threshold: float = 0.8) -> DataFrame:
    """Per text column: present values, values that parse as numbers, and whether to convert."""
    if not names:
        return df.sparkSession.createDataFrame(
            [], "column_name string, n_present bigint, n_parsed bigint, converted boolean")
    agg = df.agg(*[F.count(col(n)).alias(f"_p{i}") for i, n in enumerate(names)],
                 *[F.count_if(parses_as_number(col(n))).alias(f"_k{i}") for i, n in enumerate(names)])
    structs = [F.struct(F.lit(n).alias("column_name"), F.col(f"_p{i}").alias("n_present"),
                        F.col(f"_k{i}").alias("n_parsed")) for i, n in enumerate(names)]
    return agg.select(F.inline(F.array(*structs))).withColumn(
        "converted", F.col("n_parsed") > threshold * F.col("n_present"))


def coerce_numeric(df: DataFrame, names: list[str], step: str = "coerce", threshold: float = 0.8,
                   rates: list | None = None) -> Step:
    """Convert text columns whose values mostly parse as numbers to double; the rest become null."""
    spark = df.sparkSession
    rates = numeric_parse_rates(df, names, threshold).collect() if rates is None else rates
    converted = [r for r in rates if r["converted"]]
    out = df.withColumns({r["column_name"]: to_number(col(r["column_name"])) for r in converted}) if converted else df
    rows = [(step, r["column_name"], "to_numeric", None, None, int(r["n_present"] - r["n_parsed"]))
            for r in converted]
    return Step(out, _report(spark, rows))


def parse_date(c: Column, fmt: str, pattern: str) -> Column:
    """The trimmed text as a timestamp at midnight when it is a real date in ``fmt``, else null."""
    t = F.trim(c)
    return F.when(t.rlike(pattern), F.try_to_timestamp(t, F.lit(fmt)).cast("date").cast("timestamp_ntz"))


def date_parse_rates(df: DataFrame, names: list[str], threshold: float = 0.8) -> DataFrame:
    """Per candidate column the best format, present values, values parsed in it and the decision."""
    if not names:
        return df.sparkSession.createDataFrame(
            [], "column_name string, best_format string, n_present bigint, n_parsed bigint, converted boolean")
    aggs = []
    for i, n in enumerate(names):
        aggs.append(F.count(col(n)).alias(f"_p{i}"))
        for j, (fmt, pat) in enumerate(DATE_FORMATS):
            aggs.append(F.count(parse_date(col(n), fmt, pat)).alias(f"_k{i}_{j}"))
    agg = df.agg(*aggs)
    structs = []
    for i, n in enumerate(names):
        counts = F.array(*[F.struct(F.col(f"_k{i}_{j}").alias("n"), F.lit(-j).alias("neg"), F.lit(fmt).alias("fmt"))
                           for j, (fmt, _) in enumerate(DATE_FORMATS)])
        best = F.array_max(counts)
        structs.append(F.struct(F.lit(n).alias("column_name"), best["fmt"].alias("best_format"),
                                F.col(f"_p{i}").alias("n_present"), best["n"].alias("n_parsed")))
    return agg.select(F.inline(F.array(*structs))).withColumn(
        "converted", F.col("n_parsed") > threshold * F.col("n_present"))


def coerce_datetime(df: DataFrame, names: list[str], step: str = "coerce", threshold: float = 0.8,
                    rates: list | None = None) -> Step:
    """Convert date-named text columns whose values are mostly dates in one format to timestamps."""
    spark = df.sparkSession
    rates = date_parse_rates(df, names, threshold).collect() if rates is None else rates
    patterns = dict(DATE_FORMATS)
    converted = [r for r in rates if r["converted"]]
    out = (df.withColumns({r["column_name"]: parse_date(col(r["column_name"]), r["best_format"],
                                                        patterns[r["best_format"]]) for r in converted})
           if converted else df)
    rows = [(step, r["column_name"], "to_datetime", None, None, int(r["n_present"] - r["n_parsed"]))
            for r in converted]
    return Step(out, _report(spark, rows))


def fix_negatives(df: DataFrame, names: list[str], step: str = "fix") -> Step:
    """Replace negative values by their absolute value; nulls and NaN stay."""
    spark = df.sparkSession
    if not names:
        return Step(df, _report(spark, []))
    agg = df.agg(*[F.count_if(col(n) < 0).alias(f"_c{i}") for i, n in enumerate(names)]).first()
    out = df.withColumns({n: F.when(col(n) < 0, -col(n)).otherwise(col(n)) for n in names})
    rows = [(step, n, "abs", None, None, int(agg[i])) for i, n in enumerate(names) if agg[i]]
    return Step(out, _report(spark, rows))


def clamp_age_column(c: Column, low: float = CLEAN_AGE_RANGE[0], high: float = CLEAN_AGE_RANGE[1]) -> tuple:
    """Absolute value, then clamped to [low, high]; returns (value, fixes applied to the row)."""
    a = F.abs(c)
    clamped = F.when(a > high, F.lit(high)).when(a < low, F.lit(low)).otherwise(a)
    fixes = (F.when(c < 0, 1).otherwise(0) + F.when((a > high) | (a < low), 1).otherwise(0)).cast("int")
    return clamped, fixes


def clamp_age(df: DataFrame, names: list[str], step: str = "fix") -> Step:
    """Make ages non-negative, then clamp to 0..120, reporting both fixes per column."""
    spark = df.sparkSession
    if not names:
        return Step(df, _report(spark, []))
    aggs = []
    for n in names:
        a = F.abs(col(n))
        aggs += [F.count_if(col(n) < 0), F.count_if((a > CLEAN_AGE_RANGE[1]) | (a < CLEAN_AGE_RANGE[0]))]
    agg = df.agg(*[c.alias(f"_c{i}") for i, c in enumerate(aggs)]).first()
    exprs = {}
    for n in names:
        value, _ = clamp_age_column(col(n))
        exprs[n] = value.cast(df.schema[n].dataType)
    rows = []
    for i, n in enumerate(names):
        if agg[2 * i]:
            rows.append((step, n, "abs", None, None, int(agg[2 * i])))
        if agg[2 * i + 1]:
            rows.append((step, n, "clamp", None, None, int(agg[2 * i + 1])))
    return Step(df.withColumns(exprs), _report(spark, rows))
