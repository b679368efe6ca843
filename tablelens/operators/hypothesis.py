"""Hypothesis tests: Welch's t, one-way ANOVA and chi-square independence.

Spark reduces the table to per-(feature, group) moments or counts; only one
row per feature reaches the Python p-value functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelens.functions.columns import col
from tablelens.functions.distributions import chi2_pvalue, f_pvalue, t_pvalue
from tablelens.functions.stats import to_long

ALPHA = 0.05


def _persist(df: DataFrame) -> DataFrame:
    """Materialize a small table that several branches of the plan read (checkpointed when a folder is set)."""
    return df.checkpoint() if df.sparkSession.sparkContext.getCheckpointDir() else df.cache()


def group_moments(df: DataFrame, group: str, names: list[str]) -> DataFrame:
    """Count, mean and sample variance per (feature, group) over present values (NaN missing)."""
    long_df = to_long(df.withColumn("_g", col(group).cast("string")), names, keys=["_g"])
    return long_df.where(F.col("_g").isNotNull()).groupBy("column_name", "_g").agg(
        F.count("value").alias("n"), F.avg("value").alias("mean"), F.var_samp("value").alias("var"))


def welch_ttest(df: DataFrame, group: str, names: list[str], first: str, second: str) -> DataFrame:
    """Two-sided Welch t-test of each feature between two groups; needs two values in each."""
    m = group_moments(df, group, names)
    a = m.where(F.col("_g") == first).select("column_name", F.col("n").alias("n1"), F.col("mean").alias("m1"),
                                              F.col("var").alias("v1"))
    b = m.where(F.col("_g") == second).select("column_name", F.col("n").alias("n2"), F.col("mean").alias("m2"),
                                               F.col("var").alias("v2"))
    j = a.join(b, "column_name").where((F.col("n1") >= 2) & (F.col("n2") >= 2))
    sa, sb = F.col("v1") / F.col("n1"), F.col("v2") / F.col("n2")
    j = j.withColumn("t", F.try_divide(F.col("m1") - F.col("m2"), F.sqrt(sa + sb)))
    j = j.withColumn("dof", F.try_divide(F.pow(sa + sb, 2), F.pow(sa, 2) / (F.col("n1") - 1)
                                         + F.pow(sb, 2) / (F.col("n2") - 1)))
    j = j.withColumn("p", t_pvalue(F.col("t"), F.col("dof")))
    return j.select(F.col("column_name").alias("feature"), F.round("t", 4).alias("t"), "dof",
                    F.round("p", 6).alias("p_value"), F.coalesce(F.col("p") < ALPHA, F.lit(False)).alias("significant"))


def anova(df: DataFrame, group: str, names: list[str]) -> DataFrame:
    """One-way ANOVA per feature over groups with at least two values; needs two such groups."""
    m = _persist(group_moments(df, group, names).where(F.col("n") >= 2))
    per = m.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("k"), F.sum("n").alias("n"),
        (F.sum(F.col("n") * F.col("mean")) / F.sum("n")).alias("grand"),
        F.sum((F.col("n") - 1) * F.col("var")).alias("ssw"))
    ssb = m.join(per.select("column_name", "grand"), "column_name").groupBy("column_name").agg(
        F.sum(F.col("n") * F.pow(F.col("mean") - F.col("grand"), 2)).alias("ssb"))
    j = per.join(ssb, "column_name").where(F.col("k") >= 2)
    f = F.try_divide(F.col("ssb") / (F.col("k") - 1), F.col("ssw") / (F.col("n") - F.col("k")))
    j = j.withColumn("f", f).withColumn("dof1", (F.col("k") - 1).cast("long")).withColumn(
        "dof2", (F.col("n") - F.col("k")).cast("long"))
    j = j.withColumn("p", f_pvalue(F.col("f"), F.col("dof1").cast("double"), F.col("dof2").cast("double")))
    return j.select(F.col("column_name").alias("feature"), F.round("f", 4).alias("f_statistic"), "dof1", "dof2",
                    F.round("p", 6).alias("p_value"), F.coalesce(F.col("p") < ALPHA, F.lit(False)).alias("significant"))


def class_totals(df: DataFrame, target: str, names: list[str]) -> DataFrame:
    """``(feature, cls, class_n)``: rows of each class in which the feature is present, for classes that have any."""
    wide = df.groupBy(col(target).cast("string").alias("_t")).agg(*[F.count(col(n)).alias(n) for n in names])
    long_df = wide.where(F.col("_t").isNotNull()).unpivot(["_t"], [col(n) for n in names], "feature", "class_n")
    return long_df.where(F.col("class_n") > 0).select("feature", F.col("_t").alias("cls"), "class_n")


def contingency_counts(df: DataFrame, target: str, names: list[str], totals: DataFrame | None = None) -> DataFrame:
    """``(feature, value, cls, n, value_n)`` over the full grid of observed values by observed classes, zeros included.

    ``value_n`` is the value's count over all classes.  Classes are those seen with the feature present, as in ``totals``
    (``class_totals`` unless given).  Only they are broadcast, so values are shuffled for counting and not for joins.
    """
    totals = class_totals(df, target, names) if totals is None else totals
    projected = df.select(col(target).cast("string").alias("_t"), *[col(n).cast("string").alias(n) for n in names])
    long_df = (projected.unpivot(["_t"], [col(n) for n in names], "feature", "value")
               .where(F.col("value").isNotNull() & F.col("_t").isNotNull()))
    counts = long_df.groupBy("feature", "value", F.col("_t").alias("cls")).agg(F.count(F.lit(1)).alias("n"))
    values = counts.groupBy("feature", "value").agg(
        F.collect_list(F.struct("cls", "n")).alias("_seen"), F.sum("n").alias("value_n"))
    classes = totals.groupBy("feature").agg(F.collect_set("cls").alias("_classes"))
    unseen = F.transform(F.array_except("_classes", "_seen.cls"),
                         lambda c: F.struct(c.alias("cls"), F.lit(0).cast("long").alias("n")))
    return values.join(F.broadcast(classes), "feature").select(
        "feature", "value", F.inline(F.concat("_seen", unseen)), "value_n")


def chi_square(df: DataFrame, target: str, names: list[str]) -> DataFrame:
    """Chi-square independence test of each feature with the target; Yates' correction at 1 dof.

    The statistic is added up with and without the correction in one pass over the grid, as the degrees of freedom are
    known only at its end.
    """
    totals = _persist(class_totals(df, target, names))
    dims = totals.groupBy("feature").agg(F.sum("class_n").alias("tot"), F.count(F.lit(1)).alias("c"))
    cells = contingency_counts(df, target, names, totals).join(F.broadcast(totals.join(dims, "feature")), ["feature", "cls"])
    expected = F.col("value_n") * F.col("class_n") / F.col("tot")
    d = F.abs(F.col("n") - expected)
    less = F.greatest(d - 0.5, F.lit(0.0))
    per = _persist(cells.groupBy("feature", "c").agg(
        F.count(F.lit(1)).alias("cells"), F.sum(d * d / expected).alias("plain"), F.sum(less * less / expected).alias("corrected")))
    per = per.withColumn("dof", ((F.col("cells") / F.col("c") - 1) * (F.col("c") - 1)).cast("long"))
    per = per.withColumn("stat", F.when(F.col("dof") == 0, F.lit(0.0)).when(F.col("dof") == 1, F.col("corrected"))
                         .otherwise(F.col("plain")))
    per = per.withColumn("p", F.when(F.col("dof") == 0, F.lit(1.0))
                         .otherwise(chi2_pvalue(F.col("stat"), F.col("dof").cast("double"))))
    return per.select("feature", F.round("stat", 4).alias("statistic"), "dof", F.round("p", 6).alias("p_value"),
                      F.coalesce(F.col("p") < ALPHA, F.lit(False)).alias("significant"))
