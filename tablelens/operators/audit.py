"""Data-quality audit of a raw table.

Each report is one Spark aggregation over all columns at once (never one job
per column), reshaped into long form: one row per column, pair or finding.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelens.functions.columns import (
    AUDIT_AGE_RANGE, as_double, col, columns_of_kind, has_positive_term, is_age_name, is_missing, kind_of,
)
from tablelens.functions.rounding import pct
from tablelens.functions.stats import interpolated_quantiles, safe_corr, to_long
from tablelens.operators.duplicates import split_repeated


def _long(agg_row: DataFrame, items: list[tuple[str, list[Column]]], schema: list[str]) -> DataFrame:
    """Turn a one-row aggregate into one row per item: ``items`` are ``(name, [columns])``."""
    structs = [F.struct(F.lit(name).alias(schema[0]), *[c.alias(s) for c, s in zip(cols, schema[1:])])
               for name, cols in items]
    return agg_row.select(F.inline(F.array(*structs)))


def column_kinds(df: DataFrame) -> DataFrame:
    """Kind of every column from its type alone, with the number of columns of that kind."""
    spark = df.sparkSession
    rows = [(i + 1, f.name, kind_of(f.dataType)) for i, f in enumerate(df.schema.fields)]
    counts = {}
    for _, _, k in rows:
        counts[k] = counts.get(k, 0) + 1
    return spark.createDataFrame([(p, n, k, counts[k]) for p, n, k in rows],
                                 "position int, column_name string, kind string, kind_count bigint")


def missing_values(df: DataFrame) -> DataFrame:
    """Missing cells per column (null, or NaN in floating columns) for columns with any."""
    names = df.columns
    agg = df.agg(F.count(F.lit(1)).alias("_n"),
                 *[F.count_if(is_missing(df, n)).alias(f"_m{i}") for i, n in enumerate(names)])
    long_df = _long(agg, [(n, [F.col(f"_m{i}"), F.col("_n")]) for i, n in enumerate(names)],
                    ["column_name", "n_missing", "n"])
    found = long_df.where(F.col("n_missing") > 0)
    return found.select(
        "column_name", "n_missing", pct(F.col("n_missing"), F.col("n")).alias("missing_pct"),
        F.sum("n_missing").over(_whole()).alias("total_missing"),
        F.count(F.lit(1)).over(_whole()).alias("columns_affected"))


def _whole():
    from pyspark.sql import Window
    # A window over the few rows of a finished report (one per column), not over table rows.
    return Window.partitionBy(F.lit(0))


def duplicate_rows(df: DataFrame) -> DataFrame:
    """Rows beyond the first of each group of identical rows (null equals null, NaN equals NaN)."""
    parts = split_repeated(df)
    groups = (parts[1] if parts else df).groupBy(*[col(n) for n in df.columns]).agg(F.count(F.lit(1)).alias("_c"))
    beyond = groups.agg(F.coalesce(F.sum(F.col("_c") - 1), F.lit(0)).cast("long").alias("duplicate_rows"))
    total = df.agg(F.count(F.lit(1)).alias("n_rows")).scalar()
    return beyond.select(total.alias("n_rows"), "duplicate_rows", pct(F.col("duplicate_rows"), total).alias("duplicate_pct"))


def distinct_counts(df: DataFrame, names: list[str]) -> DataFrame:
    """Exact distinct non-missing values per column, from one shared table of (column, value).

    Values are compared exactly as text; long texts are compared by SHA-256
    so the shuffle carries short keys.
    """
    spark = df.sparkSession
    if not names:
        return spark.createDataFrame([], "column_name string, n_distinct bigint")

    def as_key(n: str) -> Column:
        dtype = df.schema[n].dataType
        c = col(n)
        if isinstance(dtype, (T.DoubleType, T.FloatType)):
            c = F.nanvl(c.cast("double"), F.lit(None).cast("double")) + F.lit(0.0)
        s = c.cast("string")
        if isinstance(dtype, T.StringType):
            s = F.when(F.length(c) > 64, F.concat(F.lit("\u0000#"), F.sha2(c, 256))).otherwise(c)
        return s

    projected = df.select(*[as_key(n).alias(f"_k{i}") for i, n in enumerate(names)])
    long_df = projected.unpivot([], [F.col(f"_k{i}") for i in range(len(names))], "_col", "_val")
    pairs = long_df.where(F.col("_val").isNotNull()).select("_col", "_val").distinct()
    counted = pairs.groupBy("_col").agg(F.count(F.lit(1)).alias("n_distinct"))
    name_map = spark.createDataFrame([(f"_k{i}", n, i) for i, n in enumerate(names)],
                                     "_col string, column_name string, position int")
    return (F.broadcast(name_map).join(counted, "_col", "left")
            .select("column_name", "position", F.coalesce("n_distinct", F.lit(0)).cast("long").alias("n_distinct")))


def cardinality(df: DataFrame, names: list[str] | None = None) -> DataFrame:
    """Distinct non-missing values per column and their share of all rows; flags mostly-unique strings."""
    names = names or [f.name for f in df.schema.fields
                      if not isinstance(f.dataType, (T.ArrayType, T.StructType, T.MapType))]
    n = df.agg(F.count(F.lit(1))).scalar()
    strings = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    flags = df.sparkSession.createDataFrame([(c, c in strings) for c in names], "column_name string, is_text boolean")
    counts = distinct_counts(df, names).join(F.broadcast(flags), "column_name")
    share = pct(F.col("n_distinct"), n)
    return counts.select("column_name", "n_distinct", share.alias("distinct_pct"),
                         (F.col("is_text") & F.coalesce(share > 50, F.lit(False))).alias("high_cardinality"))


def qualifying_quantiles(df: DataFrame, names: list[str], min_distinct: int = 11,
                         probs: tuple[float, ...] = (0.25, 0.75), ndv: dict[str, int] | None = None) -> list:
    """Fitted quantiles (rows of ``column_name, position, m, n_distinct, q0, ...``) of the numeric columns
    with at least ``min_distinct`` distinct present values, in column order.

    The distinct counts are needed for the threshold anyway, so they also size
    the quantile method; the result is one small row per column.
    """
    ndv = ndv if ndv is not None else numeric_distinct(df, names)
    chosen = [n for n in names if ndv.get(n, 0) >= min_distinct]
    if not chosen:
        return []
    quant = interpolated_quantiles(to_long(df, chosen), ["column_name"], "value", probs,
                                   largest_distinct=max(ndv[n] for n in chosen)).collect()
    by_name = {r["column_name"]: r.asDict() for r in quant}
    return [dict(by_name[n], position=names.index(n), n_distinct=ndv[n]) for n in chosen if n in by_name]


# Distinct values up to which ``numeric_distinct`` is exact.
EXACT_DISTINCT = 1000


def numeric_distinct(df: DataFrame, names: list[str]) -> dict[str, int]:
    """Distinct present values per numeric column (NaN missing): exact for few values, an estimate for many.

    One pass estimates all columns.  Only those with about ``EXACT_DISTINCT`` values or fewer are counted, so
    thresholds far below that are decided exactly without shuffling the values of the others.
    """
    if not names:
        return {}
    values = df.select(*[as_double(df, n).alias(n) for n in names])
    found = dict(zip(names, values.agg(*[F.approx_count_distinct(col(n)).alias(f"_d{i}")
                                         for i, n in enumerate(names)]).first()))
    few = [n for n in names if found[n] <= EXACT_DISTINCT]
    return found | {r["column_name"]: r["n_distinct"] for r in distinct_counts(values.select(*map(col, few)), few).collect()}


def fence_values(rows: list, factor: float = 1.5) -> dict[str, tuple[float, float]]:
    return {r["column_name"]: (r["q0"] - factor * (r["q1"] - r["q0"]), r["q1"] + factor * (r["q1"] - r["q0"]))
            for r in rows}


def outlier_counts(df: DataFrame, bounds: dict[str, tuple[float, float]]) -> dict[str, int]:
    """Values strictly outside each column's fences, for all columns in one pass."""
    if not bounds:
        return {}
    row = df.agg(*[F.count_if((as_double(df, n) < lo) | (as_double(df, n) > hi)).alias(f"_o{i}")
                   for i, (n, (lo, hi)) in enumerate(bounds.items())]).first()
    return {n: row[i] for i, n in enumerate(bounds)}


def iqr_outliers(df: DataFrame, names: list[str], factor: float = 1.5, min_distinct: int = 11) -> DataFrame:
    """Values strictly outside the 1.5 IQR fences, for columns with more than 10 distinct values."""
    fitted = qualifying_quantiles(df, names, min_distinct)
    bounds = fence_values(fitted, factor)
    counts = outlier_counts(df, bounds)
    rows = [(r["column_name"], counts[r["column_name"]], r["m"], *bounds[r["column_name"]]) for r in fitted]
    out = df.sparkSession.createDataFrame(
        rows, "column_name string, n_outliers bigint, m bigint, lower double, upper double")
    return out.where(F.col("n_outliers") > 0).select(
        "column_name", "n_outliers", pct(F.col("n_outliers"), F.col("m")).alias("pct"),
        F.round("lower", 2).alias("lower"), F.round("upper", 2).alias("upper"))


def domain_violations(df: DataFrame, names: list[str] | None = None) -> DataFrame:
    """Negative values in columns named as positive quantities; impossible values in age columns."""
    names = names if names is not None else columns_of_kind(df, "numeric")
    items = []
    for n in names:
        v = as_double(df, n)
        if is_age_name(n):
            items.append((n, "unrealistic_age_values", F.count_if((v < AUDIT_AGE_RANGE[0]) | (v > AUDIT_AGE_RANGE[1]))))
        elif has_positive_term(n):
            items.append((n, "negative_values_found", F.count_if(v < 0)))
    if not items:
        return df.sparkSession.createDataFrame([], "column_name string, issue string, n_values bigint")
    agg = df.agg(*[c.alias(f"_v{i}") for i, (_, _, c) in enumerate(items)])
    structs = [F.struct(F.lit(n).alias("column_name"), F.lit(issue).alias("issue"), F.col(f"_v{i}").alias("n_values"))
               for i, (n, issue, _) in enumerate(items)]
    return agg.select(F.inline(F.array(*structs))).where(F.col("n_values") > 0)


def summary_stats(df: DataFrame, names: list[str], digits: int | None = 2) -> DataFrame:
    """Mean, sample standard deviation, min, quartiles and max of numeric columns, rounded."""
    long_df = to_long(df, names)
    moments = long_df.groupBy("column_name").agg(
        F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max"))
    quant = interpolated_quantiles(long_df, ["column_name"], "value")
    out = moments.join(quant, "column_name").select(
        "column_name", "mean", "std", "min", F.col("q0").alias("q1"), F.col("q1").alias("median"),
        F.col("q2").alias("q3"), "max")
    if digits is None:
        return out
    return out.select("column_name", *[F.round(c, digits).alias(c)
                                       for c in ("mean", "std", "min", "q1", "median", "q3", "max")])


def leakage_numeric(df: DataFrame, target: str, candidates: list[str], threshold: float = 0.98) -> DataFrame:
    """Pearson r of each candidate with a numeric target over complete pairs; leak when abs(r) > threshold."""
    t = as_double(df, target)
    items = []
    for n in candidates:
        x = as_double(df, n)
        both = x.isNotNull() & t.isNotNull()
        items.append((n, [F.count_if(both), safe_corr(x, t)]))
    agg = df.agg(*[c.alias(f"_c{i}_{j}") for i, (_, cs) in enumerate(items) for j, c in enumerate(cs)])
    long_df = _long(agg, [(n, [F.col(f"_c{i}_0"), F.col(f"_c{i}_1")]) for i, (n, _) in enumerate(items)],
                    ["column_name", "n_pairs", "r"])
    return long_df.select("column_name", "n_pairs", "r",
                          F.coalesce(F.abs("r") > threshold, F.lit(False)).alias("leak"))


def leakage_categorical(df: DataFrame, target: str, candidates: list[str]) -> DataFrame:
    """Text columns equal to the target on every row where both are present."""
    t = col(target).cast("string")
    items = []
    for n in candidates:
        c = col(n)
        both = c.isNotNull() & t.isNotNull()
        items.append((n, [F.count_if(both), F.count_if(both & (c != t))]))
    agg = df.agg(*[c.alias(f"_c{i}_{j}") for i, (_, cs) in enumerate(items) for j, c in enumerate(cs)])
    long_df = _long(agg, [(n, [F.col(f"_c{i}_0"), F.col(f"_c{i}_1")]) for i, (n, _) in enumerate(items)],
                    ["column_name", "n_pairs", "n_diff"])
    return long_df.select("column_name", "n_pairs", ((F.col("n_pairs") >= 1) & (F.col("n_diff") == 0)).alias("leak"))


def missing_ratio(df: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Share of all cells that are missing, flagged above ``threshold``."""
    names = df.columns
    missing = sum((F.count_if(is_missing(df, n)) for n in names), F.lit(0))
    agg = df.agg((F.count(F.lit(1)) * len(names)).alias("total_cells"), missing.alias("missing_cells"))
    ratio = F.try_divide(F.col("missing_cells").cast("double"), F.col("total_cells").cast("double"))
    return agg.select(F.col("total_cells").cast("long"), F.col("missing_cells").cast("long"),
                      ratio.alias("ratio"), F.coalesce(ratio > threshold, F.lit(False)).alias("high"))
