"""Exploration of a cleaned table: statistics, frequencies, correlations and chart numbers.

Chart-producing steps return the numbers a chart is drawn from (bins, curve
points, box statistics, trend lines), never images.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablelens.functions.columns import as_double, col
from tablelens.functions.rounding import pct
from tablelens.functions.stats import (
    corrected_kurtosis, corrected_skewness, interpolated_quantiles, safe_corr, to_long,
)
from tablelens.operators.audit import distinct_counts, numeric_distinct


def _positions(spark, names: list[str]) -> DataFrame:
    return spark.createDataFrame([(n, i) for i, n in enumerate(names)], "column_name string, position int")


def describe_numeric(df: DataFrame, names: list[str]) -> DataFrame:
    """Count, mean, std, min, quartiles, max, corrected skewness and excess kurtosis per column."""
    long_df = to_long(df, names)
    m = F.count("value")
    moments = long_df.groupBy("column_name").agg(
        m.alias("n"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max"),
        corrected_skewness(m, F.skewness("value")).alias("skewness"),
        corrected_kurtosis(m, F.kurtosis("value")).alias("kurtosis"))
    quant = interpolated_quantiles(long_df, ["column_name"], "value")
    return moments.join(quant.drop("m"), "column_name").select(
        "column_name", "n", "mean", "std", "min", F.col("q0").alias("q1"), F.col("q1").alias("median"),
        F.col("q2").alias("q3"), "max", "skewness", "kurtosis")


def value_counts(df: DataFrame, names: list[str]) -> DataFrame:
    """``(column_name, value, n)`` for every non-null value of the text columns, exact comparison."""
    projected = df.select(*[col(n).cast("string").alias(n) for n in names])
    long_df = projected.unpivot([], [col(n) for n in names], "column_name", "value")
    return long_df.where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("n"))


def describe_categorical(df: DataFrame, names: list[str]) -> DataFrame:
    """Distinct count, most frequent value (smallest on a tie) and its count per column."""
    counts = value_counts(df, names)
    best = F.min_by(F.struct("value", "n"), F.struct(-F.col("n"), F.col("value")))
    return counts.groupBy("column_name").agg(F.count(F.lit(1)).alias("n_distinct"), best.alias("_b")).select(
        "column_name", "n_distinct", F.col("_b.value").alias("top"), F.col("_b.n").alias("top_count"))


def top_values(df: DataFrame, names: list[str], k: int = 10) -> DataFrame:
    """The ``k`` most frequent values per column, by count then value.

    The rank filter lets Spark limit each group before the shuffle
    (WindowGroupLimit), so a column with millions of values ships only k rows
    per partition.
    """
    counts = value_counts(df, names)
    w = Window.partitionBy("column_name").orderBy(F.desc("n"), F.asc("value"))
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("column_name", "rank", "value", "n"))


def correlation_matrix(df: DataFrame, names: list[str]) -> DataFrame:
    """Pearson r for each pair in column order, each over the rows complete for that pair; one pass."""
    pairs = [(i, j) for i in range(len(names)) for j in range(i + 1, len(names))]
    if not pairs:
        return df.sparkSession.createDataFrame([], "col_a string, col_b string, n_pairs bigint, r double")
    vals = {n: as_double(df, n) for n in names}
    aggs = []
    for i, j in pairs:
        a, b = vals[names[i]], vals[names[j]]
        aggs += [F.count_if(a.isNotNull() & b.isNotNull()).alias(f"_n{i}_{j}"), safe_corr(a, b).alias(f"_r{i}_{j}")]
    agg = df.agg(*aggs)
    structs = [F.struct(F.lit(names[i]).alias("col_a"), F.lit(names[j]).alias("col_b"),
                        F.lit(i).alias("pos_a"), F.lit(j).alias("pos_b"),
                        F.col(f"_n{i}_{j}").alias("n_pairs"), F.col(f"_r{i}_{j}").alias("r")) for i, j in pairs]
    return agg.select(F.inline(F.array(*structs)))


def top_correlations(matrix: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` strongest positive and negative pairs, ties by column position."""
    ranked = matrix.where(F.col("r").isNotNull() & (F.col("r") != 0)).withColumn(
        "sign", F.when(F.col("r") > 0, "positive").otherwise("negative"))
    w = Window.partitionBy("sign").orderBy(F.abs("r").desc(), "pos_a", "pos_b")
    return (ranked.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("sign", "rank", "col_a", "col_b", "r"))


def class_distribution(df: DataFrame, target: str, low: float = 20.0, high: float = 80.0) -> DataFrame:
    """Count and share of each class, with present and missing totals and a balance flag."""
    t = col(target).cast("string")
    counts = df.groupBy(t.alias("class_label")).agg(F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy(F.lit(0))
    present = F.sum(F.when(F.col("class_label").isNotNull(), F.col("n"))).over(whole)
    missing = F.coalesce(F.sum(F.when(F.col("class_label").isNull(), F.col("n"))).over(whole), F.lit(0))
    out = counts.select("class_label", "n", present.alias("n_present"), missing.alias("n_missing"))
    out = out.where(F.col("class_label").isNotNull()).withColumn("pct", pct(F.col("n"), F.col("n_present")))
    classes = F.count(F.lit(1)).over(whole)
    balanced = F.min(((F.col("pct") >= low) & (F.col("pct") <= high)).cast("int")).over(whole) == 1
    return out.select("class_label", "n", "pct", "n_present", F.col("n_missing").cast("long"),
                      classes.alias("n_classes"), balanced.alias("balanced"))


def target_summary(df: DataFrame, target: str) -> DataFrame:
    """Count, mean, median, std, min, max and corrected skewness of a numeric target."""
    long_df = to_long(df, [target])
    m = F.count("value")
    moments = long_df.groupBy("column_name").agg(
        m.alias("n"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max"),
        corrected_skewness(m, F.skewness("value")).alias("skewness"))
    med = interpolated_quantiles(long_df, ["column_name"], "value", (0.5,))
    return moments.join(med, "column_name", "left").select(
        "n", "mean", F.col("q0").alias("median"), "std", "min", "max", "skewness")


def target_correlations(df: DataFrame, target: str, candidates: list[str], k: int = 10) -> DataFrame:
    """Candidates by absolute correlation with the target, strongest first, sign kept."""
    t = as_double(df, target)
    agg = df.agg(*[safe_corr(as_double(df, n), t).alias(f"_r{i}") for i, n in enumerate(candidates)])
    structs = [F.struct(F.lit(n).alias("column_name"), F.lit(i).alias("pos"), F.col(f"_r{i}").alias("r"))
               for i, n in enumerate(candidates)]
    long_df = agg.select(F.inline(F.array(*structs))).where(F.col("r").isNotNull())
    w = Window.partitionBy(F.lit(0)).orderBy(F.abs("r").desc(), "pos")
    return long_df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "rank", "column_name", "r")


def skew_label(s):
    return (F.when(s > 1, "highly right-skewed").when(s > 0.5, "right-skewed")
            .when(s < -0.5, "left-skewed").otherwise("normal"))


def skewness_table(df: DataFrame, names: list[str]) -> DataFrame:
    """Corrected skewness, present count and distinct count (see ``numeric_distinct``) of each numeric column."""
    long_df = to_long(df, names)
    m = F.count("value")
    sk = long_df.groupBy("column_name").agg(m.alias("m"), corrected_skewness(m, F.skewness("value")).alias("skewness"))
    ndv = numeric_distinct(df, names)
    counted = df.sparkSession.createDataFrame([(n, i, ndv[n]) for i, n in enumerate(names)],
                                              "column_name string, position int, n_distinct bigint")
    return F.broadcast(counted).join(sk, "column_name", "left")


def skew_profile(df: DataFrame, names: list[str]) -> DataFrame:
    """Skewness and its label for columns with more than two distinct values."""
    t = skewness_table(df, names).where(F.col("n_distinct") > 2)
    return t.select("column_name", "skewness", skew_label(F.col("skewness")).alias("label"))


def histogram(df: DataFrame, names: list[str], first: int = 5, min_distinct: int = 11) -> DataFrame:
    """Equal-width bins with NumPy's automatic width for the first qualifying columns, empty bins included.

    The bin layout (min, max, quartiles, count per column) is fitted first and
    comes back as one small row per column; binning is then one pass.
    """
    spark = df.sparkSession
    ndv = numeric_distinct(df, names)
    qualified = [n for n in names if ndv.get(n, 0) >= min_distinct][:first]
    if not qualified:
        return spark.createDataFrame([], "column_name string, bin int, lower double, upper double, n bigint")
    long_df = to_long(df, qualified)
    stats = {r["column_name"]: r for r in long_df.groupBy("column_name").agg(
        F.min("value").alias("vmin"), F.max("value").alias("vmax")).collect()}
    quant = interpolated_quantiles(long_df, ["column_name"], "value", (0.25, 0.75),
                                   largest_distinct=max(ndv[n] for n in qualified)).collect()
    fitted = spark.createDataFrame(
        [(r["column_name"], stats[r["column_name"]]["vmin"], stats[r["column_name"]]["vmax"], r["m"], r["q0"], r["q1"])
         for r in quant], "column_name string, vmin double, vmax double, m bigint, q0 double, q1 double")
    m = F.col("m").cast("double")
    rng = F.col("vmax") - F.col("vmin")
    fd = 2.0 * (F.col("q1") - F.col("q0")) * F.pow(m, -1.0 / 3.0)
    sw = rng / F.sqrt(m)
    st = rng / (F.log2(m) + 1.0)
    width = F.least(F.greatest(fd, sw / 2.0), st)
    k = F.when(width > 0, F.greatest(F.ceil(rng / width), F.lit(1))).otherwise(F.lit(1)).cast("int")
    spec = fitted.withColumn("k", k).select("column_name", "vmin", "vmax", "k")
    bins = spec.select("column_name", "vmin", "vmax", "k", F.explode(F.sequence(F.lit(1), F.col("k"))).alias("bin"))
    bins = bins.withColumn("lower", F.col("vmin") + (F.col("bin") - 1) * (F.col("vmax") - F.col("vmin")) / F.col("k"))
    bins = bins.withColumn("upper", F.col("vmin") + F.col("bin") * (F.col("vmax") - F.col("vmin")) / F.col("k"))
    b = F.floor((F.col("value") - F.col("vmin")) / (F.col("vmax") - F.col("vmin")) * F.col("k")) + 1
    assigned = (long_df.join(F.broadcast(spec), "column_name")
                .withColumn("bin", F.when(F.col("vmax") > F.col("vmin"), F.least(b, F.col("k"))).otherwise(1)
                            .cast("int"))
                .groupBy("column_name", "bin").agg(F.count(F.lit(1)).alias("n")))
    return (bins.join(assigned, ["column_name", "bin"], "left")
            .select("column_name", "bin", "lower", "upper", F.coalesce("n", F.lit(0)).cast("long").alias("n")))


def density_curve(df: DataFrame, name: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density with Scott-style bandwidth ``s * m^(-1/5)`` at ``points`` grid points.

    The grid comes from one small aggregate; the density is then one more
    pass holding ``points`` sums, so the work is linear in the rows.
    """
    spark = df.sparkSession
    v = as_double(df, name)
    s = df.agg(F.count(v).alias("m"), F.stddev_samp(v).alias("s"), F.min(v).alias("lo"), F.max(v).alias("hi")).first()
    if not s["m"]:
        return spark.createDataFrame([], "point int, x double, density double")
    m, sd, lo, hi = s["m"], s["s"], s["lo"], s["hi"]
    grid = [lo + j * (hi - lo) / (points - 1) for j in range(points)]
    if sd is None or sd == 0:
        return spark.createDataFrame([(j, x, None) for j, x in enumerate(grid)], "point int, x double, density double")
    h = sd * m ** (-1.0 / 5.0)
    norm = 1.0 / (m * h * math.sqrt(2.0 * math.pi))
    agg = df.where(v.isNotNull()).agg(
        *[F.sum(F.exp(-0.5 * F.pow((F.lit(x) - v) / h, 2))).alias(f"_d{j}") for j, x in enumerate(grid)])
    structs = [F.struct(F.lit(j).alias("point"), F.lit(x).cast("double").alias("x"),
                        (F.col(f"_d{j}") * norm).alias("density")) for j, x in enumerate(grid)]
    return agg.select(F.inline(F.array(*structs)))


def box_stats(df: DataFrame, names: list[str], first: int = 3, min_distinct: int = 11) -> DataFrame:
    """Quartiles, fences, whiskers and counts beyond for the first qualifying columns.

    Quartiles are fitted first (one small row per column); whiskers and
    counts beyond the fences are then one aggregation over the table.
    """
    spark = df.sparkSession
    ndv = numeric_distinct(df, names)
    qualified = [n for n in names if ndv.get(n, 0) >= min_distinct][:first]
    schema = ("column_name string, q1 double, median double, q3 double, lower_fence double, upper_fence double, "
              "whisker_low double, whisker_high double, n_below bigint, n_above bigint")
    if not qualified:
        return spark.createDataFrame([], schema)
    quant = {r["column_name"]: r for r in interpolated_quantiles(
        to_long(df, qualified), ["column_name"], "value", largest_distinct=max(ndv[n] for n in qualified)).collect()}
    fitted = {n: (quant[n]["q0"] - 1.5 * (quant[n]["q2"] - quant[n]["q0"]),
                  quant[n]["q2"] + 1.5 * (quant[n]["q2"] - quant[n]["q0"])) for n in qualified if n in quant}
    aggs = []
    for i, (n, (lo, hi)) in enumerate(fitted.items()):
        v = as_double(df, n)
        aggs += [F.min(F.when(v >= lo, v)).alias(f"_wl{i}"), F.max(F.when(v <= hi, v)).alias(f"_wh{i}"),
                 F.count_if(v < lo).alias(f"_nb{i}"), F.count_if(v > hi).alias(f"_na{i}")]
    row = df.agg(*aggs).first()
    rows = [(n, quant[n]["q0"], quant[n]["q1"], quant[n]["q2"], lo, hi, row[f"_wl{i}"], row[f"_wh{i}"],
             row[f"_nb{i}"], row[f"_na{i}"]) for i, (n, (lo, hi)) in enumerate(fitted.items())]
    return spark.createDataFrame(rows, schema)


def ols_trend(df: DataFrame, x: str, y: str) -> DataFrame:
    """Least-squares line of ``y`` on ``x`` with its R²; nulls when x is constant or n < 2."""
    xv, yv = as_double(df, x), as_double(df, y)
    return df.agg(F.regr_count(yv, xv).alias("n"), F.regr_slope(yv, xv).alias("slope"),
                  F.regr_intercept(yv, xv).alias("intercept"), F.regr_r2(yv, xv).alias("r2"))


def xy_bar_series(df: DataFrame, x: str, y: str) -> DataFrame:
    """Bars of ``y`` summed per ``x`` (stacked bars of one ``x`` become one), with row counts."""
    return (df.where(col(x).isNotNull()).groupBy(col(x).alias(x))
            .agg(F.count(F.lit(1)).alias("n_rows"), F.sum(col(y)).alias(f"total_{y}")))
