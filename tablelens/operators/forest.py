"""Random forests as MLlib models: training, evaluation, cross-validation and persistence.

Default settings: 50 trees, depth at most 10, at least 5 rows per
leaf, seed 42; classifiers weight rows by balanced class weights and try
``sqrt`` features per split, regressors try every feature.  A fitted model
is saved with its feature names and class order so it can score new rows.
"""

from __future__ import annotations

import json
import logging
import math
import os
from dataclasses import dataclass, field

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from tablelens.operators.forest_training import ForestClassifier, ForestRegressor, Outcome, Trial, try_forests
from tablelens.operators.modeling import SEED, hashed_split, per_class_scores, regression_scores, seeded_hash

log = logging.getLogger(__name__)

NUM_TREES = 50
MAX_DEPTH = 10
MIN_ROWS_PER_LEAF = 5
FOLDS = 5
# Forests of more rows are trained one after the other: each fills the cluster, and its rows should stay in memory.
ROWS_SIDE_BY_SIDE = 1_000_000


def at_once(n_rows: int, most: int) -> int:
    """How many forests of ``n_rows`` rows to train side by side, ``most`` at most."""
    return max(1, min(most, ROWS_SIDE_BY_SIDE // max(n_rows, 1)))


@dataclass
class FittedForest:
    """A fitted forest with what is needed to score and explain new rows."""
    model: object
    feature_names: list[str]
    classes: list[str] = field(default_factory=list)
    task: str = "classification"


def classifier(weight_col: str | None = "weight") -> ForestClassifier:
    rf = ForestClassifier(numTrees=NUM_TREES, maxDepth=MAX_DEPTH, minInstancesPerNode=MIN_ROWS_PER_LEAF,
                          featureSubsetStrategy="sqrt", seed=SEED, labelCol="label", featuresCol="vec")
    if weight_col:
        rf = rf.setWeightCol(weight_col)
    return rf


def regressor() -> ForestRegressor:
    return ForestRegressor(numTrees=NUM_TREES, maxDepth=MAX_DEPTH, minInstancesPerNode=MIN_ROWS_PER_LEAF,
                           featureSubsetStrategy="all", seed=SEED, labelCol="label", featuresCol="vec")


def with_vector(df: DataFrame) -> DataFrame:
    return df.withColumn("vec", array_to_vector("features"))


def fit(estimator: ForestClassifier | ForestRegressor, rows: DataFrame):
    """The model of ``rows``, whose ``features`` are read as they are: vectors would be made and unmade in every pass."""
    return estimator.fit(rows.withColumn("vec", F.col("features")))


def balanced_weights(df: DataFrame) -> DataFrame:
    """Add ``weight = n / (k * n_class)``, counted once on these rows, so that later passes don't count again."""
    label = F.col("label")
    counts = {r["label"]: r["count"] for r in df.where(label.isNotNull()).groupBy("label").count().collect()}
    weight = F.lit(None).cast("double")
    for value, n in counts.items():
        weight = F.when(label == F.lit(value), F.lit(sum(counts.values()) / (len(counts) * n))).otherwise(weight)
    return df.where(label.isNotNull()).select("label", *[c for c in df.columns if c != "label"], weight.alias("weight"))


def hashed_folds(df: DataFrame, key: str, strata: str, k: int = FOLDS, seed: int = SEED,
                 rows_per_bucket: int = 100_000) -> DataFrame:
    """Add ``fold`` 1..k: within each stratum, rows in seeded-hash order are dealt round-robin.

    Ranks are per-bucket offsets plus a rank inside one hash bucket, so no
    task ranks a whole stratum.
    """
    n = df.count()
    bits = max(0, min(40, math.ceil(math.log2(max(n, 1) / rows_per_bucket)))) if n > rows_per_bucket else 0
    h = df.withColumn("_h", seeded_hash(F.col(key), seed))
    h = h.withColumn("_b", F.shiftright("_h", 60 - bits) if bits else F.lit(0).cast("long"))
    counts = h.groupBy(strata, "_b").agg(F.count(F.lit(1)).alias("_c"))
    # One row per (stratum, bucket), not per table row.
    cum = Window.partitionBy(strata).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_c").over(cum), F.lit(0)))
    ranked = h.join(offsets.select(strata, "_b", "_off"), [strata, "_b"])
    w = Window.partitionBy(strata, "_b").orderBy("_h", key)
    ranked = ranked.withColumn("fold", ((F.col("_off") + F.row_number().over(w) - 1) % k + 1).cast("int"))
    return ranked.drop("_h", "_b", "_off")


def accuracy(pred: DataFrame) -> float | None:
    return pred.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]


def r2_score(pred: DataFrame) -> float | None:
    row = pred.agg(F.sum(F.pow(F.col("prediction") - F.col("label"), 2)).alias("sse"),
                   (F.var_pop("label") * F.count(F.lit(1))).alias("sst")).first()
    return None if not row["sst"] else 1 - row["sse"] / row["sst"]


def try_each(estimator, rows: DataFrame, trials: list[Trial], depths: tuple[int, ...] | None = None) -> list[list[Outcome] | None]:
    """``try_forests``, but None for a forest that can't be trained: if training all at once fails, each is tried alone."""
    try:
        return try_forests(estimator, rows, trials, depths)
    except Exception as error:
        if len(trials) > 1:
            return [found for trial in trials for found in try_each(estimator, rows, [trial], depths)]
        log.warning("no forest for %s: %s", trials[0], error)
        return [None]


def cross_validate(train: DataFrame, task: str, key: str, k: int = FOLDS) -> list[tuple[int, int, float | None]]:
    """Fit on k-1 folds and score the held-out fold; a failed fold gives a null score."""
    strata = "label" if task == "classification" else "_all"
    folds = hashed_folds(train.withColumn("_all", F.lit(0)), key, strata, k).select("features", "label", "fold")
    folds = folds.checkpoint() if train.sparkSession.sparkContext.getCheckpointDir() else folds.cache()
    n_rows = {r["fold"]: r["n"] for r in folds.groupBy("fold").agg(F.count("*").alias("n")).collect()}
    estimator = classifier(None) if task == "classification" else regressor()

    def score(found: list[Outcome] | None) -> float | None:
        if not found or not found[0].n:
            return None
        if task == "classification":
            return found[0].right / found[0].n
        return 1 - found[0].errors / found[0].spread if found[0].spread else None

    scores = map(score, try_each(estimator, folds, [Trial(fold) for fold in range(1, k + 1)]))
    return [(fold, n_rows.get(fold, 0), found) for fold, found in enumerate(scores, 1)]


def quality_metrics(pred: DataFrame, task: str, folds: list[tuple[int, int, float | None]]) -> DataFrame:
    """``(metric, value)`` of a model from its predictions of both splits and its fold scores.

    Classes: accuracy of both splits, macro precision, recall and F1 of the
    test rows.  Numbers: RMSE and R² of both splits, MAE and MAPE of the test rows.
    """
    if task == "classification":
        by = {r["split"]: r for r in pred.groupBy("split").agg(
            F.count(F.lit(1)).alias("n"), F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("accuracy"))
            .collect()}
        per = per_class_scores(pred.where(F.col("split") == "test"), "split", "label", "prediction").agg(
            F.avg("precision").alias("precision"), F.avg("recall").alias("recall"), F.avg("f1").alias("f1")).first()
        wanted = [("train", "accuracy"), ("test", "accuracy")]
        extra = [(f"test_{m}", per[m]) for m in ("precision", "recall", "f1")]
    else:
        by = {r["split"]: r for r in regression_scores(pred, ["split"], "label", "prediction").collect()}
        wanted = [("train", "rmse"), ("train", "r2"), ("test", "rmse"), ("test", "mae"), ("test", "r2"), ("test", "mape")]
        extra = []
    scores = [score for _, _, score in folds if score is not None]
    mean = sum(scores) / len(scores) if scores else None
    std = math.sqrt(sum((s - mean) ** 2 for s in scores) / len(scores)) if scores else None
    rows = [(f"n_{s}", float(by[s]["n"]) if s in by else 0.0) for s in ("train", "test")]
    rows += [(f"{s}_{m}", by[s][m] if s in by else None) for s, m in wanted] + extra
    return pred.sparkSession.createDataFrame(rows + [("cv_mean", mean), ("cv_std", std)], "metric string, value double")


def split_train_test(rows: DataFrame, key: str, task: str) -> DataFrame:
    """Stratified (classification) or plain seeded split with exactly ceil(0.2 n) test rows."""
    if task == "classification":
        return hashed_split(rows, key, strata="label")
    return hashed_split(rows, key)


def save_forest(fitted: FittedForest, path: str) -> None:
    fitted.model.write().overwrite().save(os.path.join(path, "model"))
    spark = SparkSession.getActiveSession()
    meta = {"feature_names": fitted.feature_names, "classes": fitted.classes, "task": fitted.task}
    spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.mode("overwrite").text(
        os.path.join(path, "meta"))


def load_forest(spark: SparkSession, path: str) -> FittedForest:
    meta = json.loads(spark.read.text(os.path.join(path, "meta")).first()[0])
    cls = RandomForestClassificationModel if meta["task"] == "classification" else RandomForestRegressionModel
    return FittedForest(cls.load(os.path.join(path, "model")), meta["feature_names"], meta["classes"], meta["task"])


def saved(spark: SparkSession, path: str) -> bool:
    """True when a forest was completely saved at ``path`` (its metadata is written last)."""
    try:
        return spark.read.text(os.path.join(path, "meta")).count() == 1
    except AnalysisException:
        return False


def importances(fitted: FittedForest) -> list[tuple[str, float]]:
    """Mean impurity decrease per feature, normalized to sum to 1."""
    values = fitted.model.featureImportances.toArray()
    return list(zip(fitted.feature_names, [float(v) for v in values]))


def probabilities(pred: DataFrame) -> DataFrame:
    return pred.withColumn("prob", vector_to_array("probability"))
