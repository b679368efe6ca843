"""Preparing a table for a model, splitting it, and scoring predictions.

Splits and samples are repeatable without depending on row order or
partitioning: each row's position comes from an MD5 hash of ``seed:key``.
Exact split sizes are cut at a rank found from per-bucket counts, so no task
ever ranks more than one hash bucket of one class.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelens.functions.columns import as_double, col, is_integral
from tablelens.operators.audit import distinct_counts

SEED = 42
TEST_FRACTION = 0.2
CLASSIFICATION_MAX_INTEGER_VALUES = 20
MAX_ONE_HOT_VALUES = 50


def seeded_hash(key: Column, seed: int = SEED) -> Column:
    """First 15 hex digits of ``md5('<seed>:<key>')`` as a non-negative bigint."""
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), key.cast("string")))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def detect_task(df: DataFrame, names: list[str]) -> DataFrame:
    """Classification for text, boolean and integer columns with fewer than 20 values, else regression."""
    ndv = distinct_counts(df, names)
    kinds = df.sparkSession.createDataFrame(
        [(n, isinstance(df.schema[n].dataType, (T.StringType, T.BooleanType)), is_integral(df.schema[n].dataType))
         for n in names], "column_name string, is_class boolean, is_int boolean")
    out = ndv.join(F.broadcast(kinds), "column_name")
    task = F.when(F.col("is_class") | (F.col("is_int") & (F.col("n_distinct") < CLASSIFICATION_MAX_INTEGER_VALUES)),
                  "classification").otherwise("regression")
    return out.select("column_name", "n_distinct", task.alias("task"))


def high_cardinality_columns(df: DataFrame, names: list[str], limit: int = MAX_ONE_HOT_VALUES) -> DataFrame:
    """Text columns with more than ``limit`` distinct values; they are dropped before one-hot encoding."""
    return distinct_counts(df, names).where(F.col("n_distinct") > limit).select("column_name", "n_distinct")


def one_hot_vocabulary(df: DataFrame, names: list[str], limit: int = MAX_ONE_HOT_VALUES) -> DataFrame:
    """Sorted distinct values of each column with at most ``limit`` values, with their row counts."""
    projected = df.select(*[col(n).cast("string").alias(n) for n in names])
    long_df = projected.unpivot([], [col(n) for n in names], "column_name", "value")
    counts = long_df.where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("n_ones"))
    sizes = counts.groupBy("column_name").agg(F.count(F.lit(1)).alias("_size"))
    kept = counts.join(F.broadcast(sizes.where(F.col("_size") <= limit)), "column_name")
    # Positions are ranked only within vocabularies of at most ``limit`` values.
    ordered = Window.partitionBy("column_name").orderBy("value")
    return (kept.withColumn("position", F.row_number().over(ordered))
            .select("column_name", "position", "value",
                    F.concat(F.col("column_name"), F.lit("_"), F.col("value")).alias("feature_name"), "n_ones"))


def apply_one_hot(df: DataFrame, vocabulary: list[tuple[str, str, str]], drop: bool = True) -> DataFrame:
    """Add a 0/1 column per ``(column, value, feature_name)``; a null or unseen value sets none."""
    exprs = {feat: F.coalesce((col(c).cast("string") == F.lit(v)).cast("int"), F.lit(0))
             for c, v, feat in vocabulary}
    out = df.withColumns(exprs)
    if drop:
        out = out.drop(*sorted({c for c, _, _ in vocabulary}))
    return out


def label_mapping(df: DataFrame, target: str) -> DataFrame:
    """Classes in code-point order with integer labels from 0 and their row counts."""
    counts = df.where(col(target).isNotNull()).groupBy(col(target).cast("string").alias("class_label")).agg(
        F.count(F.lit(1)).alias("n"))
    # One row per class: the window runs over the classes, not the table.
    w = Window.partitionBy(F.lit(0)).orderBy("class_label")
    return counts.select("class_label", (F.row_number().over(w) - 1).cast("long").alias("label"), "n")


def latest_versions(df: DataFrame, key: str, order: str) -> DataFrame:
    """One row per key: the row with the largest ``order`` (an aggregate, so a hot key is combined map-side)."""
    cols = df.columns
    best = F.max_by(F.struct(*[col(c) for c in cols]), col(order))
    return df.groupBy(col(key).alias("_key")).agg(best.alias("_row")).select("_row.*")


def _quotas(spark, sizes: DataFrame, fraction: float) -> DataFrame:
    """Test rows per stratum by largest remainder: the total is ceil(fraction * n), each within 1 of its share."""
    rows = sizes.collect()
    n = sum(r["n"] for r in rows)
    total = math.ceil(round(fraction * n, 9))
    base = {r["_stratum"]: math.floor(round(fraction * r["n"], 9)) for r in rows}
    rest = total - sum(base.values())
    order = sorted(rows, key=lambda r: (-(fraction * r["n"] - base[r["_stratum"]]), str(r["_stratum"])))
    for r in order[:rest]:
        base[r["_stratum"]] += 1
    return spark.createDataFrame([(k, v) for k, v in base.items()], "_stratum string, quota long")


def hashed_split(df: DataFrame, key: str, fraction: float = TEST_FRACTION, seed: int = SEED,
                 strata: str | None = None, rows_per_bucket: int = 100_000) -> DataFrame:
    """Add ``split`` ('train'/'test') with exactly ``ceil(fraction * n)`` test rows, by seeded hash order.

    With ``strata``, each stratum's test count is within one row of its share;
    if a stratum has fewer than two rows only the total is kept.
    """
    spark = df.sparkSession
    keyed = df.withColumn("_h", seeded_hash(col(key), seed))
    stratum = col(strata).cast("string") if strata else F.lit("all")
    keyed = keyed.withColumn("_stratum", F.coalesce(stratum, F.lit("")))
    sizes = keyed.groupBy("_stratum").agg(F.count(F.lit(1)).alias("n"))
    size_rows = sizes.collect()
    if strata and any(r["n"] < 2 for r in size_rows):
        keyed = keyed.withColumn("_stratum", F.lit("all"))
        sizes = keyed.groupBy("_stratum").agg(F.count(F.lit(1)).alias("n"))
        size_rows = sizes.collect()
    n = sum(r["n"] for r in size_rows)
    bits = max(0, min(40, math.ceil(math.log2(max(n, 1) / rows_per_bucket)))) if n > rows_per_bucket else 0
    quotas = _quotas(spark, spark.createDataFrame(size_rows, sizes.schema), fraction)
    keyed = keyed.withColumn("_bucket", F.shiftright(F.col("_h"), 60 - bits) if bits else F.lit(0).cast("long"))
    counts = keyed.groupBy("_stratum", "_bucket").agg(F.count(F.lit(1)).alias("_c"))
    # One row per (stratum, bucket): at most about n / rows_per_bucket rows per stratum.
    cum = Window.partitionBy("_stratum").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # The one bucket per stratum where the quota is reached, and how many of its rows are test rows.
    cut = (counts.withColumn("_upto", F.sum("_c").over(cum)).withColumn("_from", F.col("_upto") - F.col("_c"))
           .join(F.broadcast(quotas), "_stratum")
           .where((F.col("_from") < F.col("quota")) & (F.col("quota") <= F.col("_upto")))
           .select("_stratum", F.col("_bucket").alias("_cut"), (F.col("quota") - F.col("_from")).alias("_take")))
    # One row per stratum, found once for both parts below.
    cuts = cut.collect()
    cut = spark.createDataFrame(cuts, cut.schema)
    marked = keyed.join(F.broadcast(cut), "_stratum", "left")
    # Only the cut bucket needs a rank, and it holds about rows_per_bucket rows.
    rank = Window.partitionBy("_stratum", "_bucket").orderBy("_h", col(key))
    # Left out before the join, the rows of other buckets don't have their columns computed a second time.
    near = keyed.where(F.col("_bucket").isin(sorted({r["_cut"] for r in cuts})))
    partial = near.join(F.broadcast(cut), "_stratum").where(F.col("_bucket") == F.col("_cut"))
    whole = marked.where(F.col("_cut").isNull() | (F.col("_bucket") != F.col("_cut")))
    partial = partial.withColumn("split", F.when(F.row_number().over(rank) <= F.col("_take"), "test")
                                 .otherwise("train"))
    whole = whole.withColumn("split", F.when(F.col("_bucket") < F.col("_cut"), "test").otherwise("train"))
    return partial.unionByName(whole).drop("_h", "_stratum", "_bucket", "_take", "_cut")


def class_weights(df: DataFrame, target: str) -> DataFrame:
    """Balanced weights ``n / (k * n_class)`` per class."""
    counts = df.where(col(target).isNotNull()).groupBy(col(target).cast("string").alias("class_label")).agg(
        F.count(F.lit(1)).alias("n_class"))
    whole = Window.partitionBy(F.lit(0))
    return counts.select("class_label", "n_class",
                         (F.sum("n_class").over(whole) / (F.count(F.lit(1)).over(whole) * F.col("n_class")))
                         .alias("weight"))


def complete_cases(df: DataFrame, required: list[str]) -> DataFrame:
    """Rows where every required column is present (NaN counts as missing)."""
    cond = F.lit(True)
    for n in required:
        cond = cond & as_double(df, n).isNotNull() if not isinstance(df.schema[n].dataType, T.StringType) \
            else cond & col(n).isNotNull()
    return df.where(cond)


# Scoring stored predictions --------------------------------------------------------------------------------


def confusion_matrix(pred: DataFrame, group: str, actual: str, predicted: str) -> DataFrame:
    """Counts per group over the full grid of classes seen in actual or predicted, zeros included."""
    counts = pred.groupBy(group, actual, predicted).agg(F.count(F.lit(1)).alias("n"))
    seen = counts.groupBy(group).agg(F.array_union(F.collect_set(actual), F.collect_set(predicted)).alias("_seen"))
    grid = seen.select(group, "_seen", F.explode("_seen").alias(actual)).select(
        group, actual, F.explode("_seen").alias(predicted))
    return grid.join(counts, [group, actual, predicted], "left").select(
        group, actual, predicted, F.coalesce("n", F.lit(0)).cast("long").alias("n"))


def per_class_scores(pred: DataFrame, group: str, actual: str, predicted: str) -> DataFrame:
    """tp, fp, fn, support, precision, recall and F1 per group and class (0 where 0/0)."""
    counts = pred.groupBy(group, actual, predicted).agg(F.count(F.lit(1)).alias("n"))
    none, n = F.lit(0).cast("long"), F.col("n")
    hit = F.when(F.col(actual) == F.col(predicted), n).otherwise(none)
    sides = counts.select(group, F.inline(F.array(
        F.struct(F.col(actual).alias("cls"), hit.alias("tp"), n.alias("support"), none.alias("npred")),
        F.struct(F.col(predicted).alias("cls"), none.alias("tp"), none.alias("support"), n.alias("npred")))))
    t = sides.groupBy(group, "cls").agg(*[F.sum(c).alias(c) for c in ("tp", "support", "npred")])
    p = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("npred").cast("double")), F.lit(0.0))
    r = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("support").cast("double")), F.lit(0.0))
    t = t.withColumn("precision", p).withColumn("recall", r)
    f1 = F.coalesce(F.try_divide(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")),
                    F.lit(0.0))
    return t.withColumn("f1", f1)


def regression_scores(pred: DataFrame, group: list[str], actual: str, predicted: str) -> DataFrame:
    """RMSE, R², MAE and MAPE (over non-zero actuals) per group."""
    err = F.col(predicted) - F.col(actual)
    return pred.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        (1 - F.try_divide(F.sum(err * err), F.var_pop(actual) * F.count(F.lit(1)))).alias("r2"),
        F.avg(F.abs(err)).alias("mae"),
        (100 * F.avg(F.when(F.col(actual) != 0, F.abs(err) / F.abs(F.col(actual))))).alias("mape"))


LEAKAGE_SCORE = 0.99
OVERFIT_GAP = 0.15
SMALL_ROWS = 500
GRADES = ((0.99, "suspicious"), (0.85, "strong"), (0.70, "moderate"))


def health_flags(scores: DataFrame) -> DataFrame:
    """Add leakage, overfitting and small-data flags and a grade to rows of ``n``, ``score`` and ``train_score``."""
    score = F.col("score")
    grade = F.when(score.isNull(), None)
    for least, name in GRADES:
        grade = grade.when(score >= least, name)
    return scores.select(
        "*", F.coalesce(score >= LEAKAGE_SCORE, F.lit(False)).alias("leakage"),
        F.coalesce(F.col("train_score") - score > OVERFIT_GAP, F.lit(False)).alias("overfit"),
        (F.col("n") < SMALL_ROWS).alias("small"), grade.otherwise("low").alias("grade"))
