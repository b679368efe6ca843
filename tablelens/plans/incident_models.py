"""Models of the incident feed: severity classes and monetary impact.

Both train on the current state of each incident (its latest version).
A fitted model is saved once per input under the shared work folder with its
feature list, class order, metrics and predictions; later jobs (importance,
explanations, scoring new incidents) load that saved model, so every job sees
the same forest.
"""

from __future__ import annotations

import logging
import os
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.functions.columns import as_double, col
from tablelens.operators import forest, modeling, treeshap
from tablelens.plans.incident_profile import STRING_COLUMNS, incidents
from tablelens.session import input_version, job_dir

log = logging.getLogger(__name__)

SEVERITY = "severity"
IMPACT = "Monetary_Impact"
SEVERITY_NUMERIC = ["duration_hours", "affected_count", "reporter_age", "insured_loss", "Monetary_Impact",
                    "is_recurring"]
IMPACT_NUMERIC = ["duration_hours", "affected_count", "reporter_age", "insured_loss", "is_recurring"]
SAMPLE_ROWS = 500
SHAP_BANDS = 10


def current_incidents(spark: SparkSession, tables_dir: str, numeric: list[str], *others: str,
                      texts: list[str] = STRING_COLUMNS) -> DataFrame:
    """One row per incident: its latest version by received_at, with the columns that its model uses."""
    used = ["incident_id", "received_at", *numeric, *others, *texts]
    return modeling.latest_versions(incidents(spark, tables_dir).select(*used), "incident_id", "received_at")


def vocabulary(rows: DataFrame, target: str | None) -> list:
    """``(column, value, feature name)`` of every value that gets an indicator."""
    texts = [c for c in STRING_COLUMNS if c != target]
    # Up to 50 values are never estimated as 100, so columns of ids and free text need no exact count.
    sizes = rows.agg(*[F.approx_count_distinct(col(c)).alias(c) for c in texts]).first()
    vocab = modeling.one_hot_vocabulary(rows, [c for c in texts if sizes[c] < 2 * modeling.MAX_ONE_HOT_VALUES]).collect()
    order = {c: i for i, c in enumerate(texts)}
    return sorted(((r["column_name"], r["value"], r["feature_name"]) for r in vocab),
                  key=lambda v: (order[v[0]], v[1]))


def feature_columns(df: DataFrame, numeric: list[str], vocab: list) -> tuple[list[str], list]:
    """Feature names and expressions: numeric columns (NaN as null), then one 0/1 entry per vocabulary value."""
    exprs = [as_double(df, c) if c != "is_recurring" else col(c).cast("double") for c in numeric]
    exprs += [F.coalesce((col(c) == F.lit(v)).cast("double"), F.lit(0.0)) for c, v, _ in vocab]
    return numeric + [f for _, _, f in vocab], exprs


def _model_rows(rows: DataFrame, numeric: list[str], vocab: list, label: F.Column) -> DataFrame:
    _, exprs = feature_columns(rows, numeric, vocab)
    # Only numbers can be missing.  Steps that just count rows needn't make the features then.
    present = reduce(and_, [x.isNotNull() for x in (label, *exprs[:len(numeric)])])
    return rows.where(present).select("incident_id", label.alias("label"), F.array(*exprs).alias("features"))


class Trained:
    """A saved model with its training and test rows."""

    def __init__(self, fitted: forest.FittedForest, rows: DataFrame, path: str):
        self.fitted, self.rows, self.path = fitted, rows, path

    @property
    def train(self) -> DataFrame:
        return self.rows.where(F.col("split") == "train")

    @property
    def test(self) -> DataFrame:
        return self.rows.where(F.col("split") == "test")


def _stored(df: DataFrame, path: str) -> DataFrame:
    """``df`` from files by column: many passes follow, and few of them need the long texts."""
    df.write.mode("overwrite").parquet(os.path.join(path, "current"))
    return df.sparkSession.read.parquet(os.path.join(path, "current"))


def severity_model(spark: SparkSession, tables_dir: str) -> Trained:
    """The class-weighted severity forest, trained once per input and saved."""
    path = job_dir(spark, "severity_model", tables_dir, input_version(incidents(spark, tables_dir)))
    if forest.saved(spark, path):
        return Trained(forest.load_forest(spark, path), spark.read.parquet(os.path.join(path, "rows")), path)
    cur = current_incidents(spark, tables_dir, SEVERITY_NUMERIC).where(col(SEVERITY).isNotNull())
    cur = _stored(cur, path)
    vocab = vocabulary(cur, SEVERITY)
    classes = [r[0] for r in cur.select(SEVERITY).distinct().orderBy(SEVERITY).collect()]
    label = F.array_position(F.array(*[F.lit(c) for c in classes]), col(SEVERITY)) - 1
    rows = _model_rows(cur, SEVERITY_NUMERIC, vocab, label.cast("double"))
    forest.split_train_test(rows, "incident_id", "classification").write.mode("overwrite").parquet(
        os.path.join(path, "rows"))
    rows = spark.read.parquet(os.path.join(path, "rows"))
    names, _ = feature_columns(cur, SEVERITY_NUMERIC, vocab)
    train = forest.balanced_weights(rows.where(F.col("split") == "train"))
    model = forest.fit(forest.classifier(), train)
    fitted = forest.FittedForest(model, names, classes, "classification")
    _save_predictions(fitted, rows, path)
    forest.save_forest(fitted, path)
    return Trained(fitted, rows, path)


def _save_predictions(fitted: forest.FittedForest, rows: DataFrame, path: str) -> None:
    pred = fitted.model.transform(forest.with_vector(rows)).select(
        "incident_id", "split", "label", "prediction", *(["probability"] if fitted.task == "classification" else []))
    if fitted.task == "classification":
        pred = pred.withColumn("probability", forest.vector_to_array("probability"))
    pred.write.mode("overwrite").parquet(os.path.join(path, "predictions"))


def predictions(spark: SparkSession, trained: Trained) -> DataFrame:
    return spark.read.parquet(os.path.join(trained.path, "predictions"))


def _cv_results(spark: SparkSession, trained: Trained, task: str) -> list:
    path = os.path.join(trained.path, "cv")
    try:
        return [(r["fold"], r["n_rows"], r["score"]) for r in spark.read.parquet(path).collect()]
    except Exception:
        results = forest.cross_validate(trained.train.drop("split"), task, "incident_id")
        spark.createDataFrame(results, "fold int, n_rows bigint, score double").write.mode("overwrite").parquet(path)
        return results


def model_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train (or load) the severity forest and report held-out and cross-validated quality, one row per metric."""
    trained = severity_model(spark, tables_dir)
    return forest.quality_metrics(predictions(spark, trained), "classification",
                                  _cv_results(spark, trained, "classification"))


def cross_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy of the severity forest on each of five stratified folds of its training rows."""
    trained = severity_model(spark, tables_dir)
    res = _cv_results(spark, trained, "classification")
    return spark.createDataFrame([(f, n, s) for f, n, s in res], "fold int, n_rows bigint, accuracy double")


def impurity_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten most important features of the severity forest by mean impurity decrease."""
    trained = severity_model(spark, tables_dir)
    ranked = sorted(forest.importances(trained.fitted), key=lambda kv: (-round(kv[1], 4), kv[0]))[:10]
    return spark.createDataFrame([(i + 1, f, round(v, 4)) for i, (f, v) in enumerate(ranked)],
                                 "rank int, feature string, importance double")


def sample_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to 500 test incidents of the severity model, by seeded hash order (repeatable)."""
    trained = severity_model(spark, tables_dir)
    return _sample(trained.test).select("incident_id")


def _sample(test: DataFrame) -> DataFrame:
    return (test.withColumn("_h", modeling.seeded_hash(F.col("incident_id"))).orderBy("_h", "incident_id")
            .limit(SAMPLE_ROWS).drop("_h"))


def _shap(spark: SparkSession, trained: Trained, rows: DataFrame) -> DataFrame:
    trees = treeshap.read_trees(spark, os.path.join(trained.path, "model"))
    return treeshap.shap_rows(rows, "incident_id", trees, trained.fitted.feature_names, trained.fitted.classes)


def explain_severity_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact path-dependent tree SHAP of every test prediction, per class and feature."""
    trained = severity_model(spark, tables_dir)
    return _shap(spark, trained, trained.test)


def shap_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features ranked by mean |SHAP| over the sampled test incidents and all classes; top ten."""
    trained = severity_model(spark, tables_dir)
    try:
        values = _shap(spark, trained, _sample(trained.test))
        agg = values.groupBy("feature").agg(F.round(F.avg(F.abs("shap")), 4).alias("v")).collect()
        method = "shap"
        items = [(r["feature"], r["v"]) for r in agg]
    except Exception as error:
        log.warning("SHAP values failed, impurity is used instead: %s", error)
        method = "impurity"
        items = [(f, round(v, 4)) for f, v in forest.importances(trained.fitted)]
    ranked = sorted(items, key=lambda kv: (-kv[1], kv[0]))[:10]
    return spark.createDataFrame([(i + 1, f, v, method) for i, (f, v) in enumerate(ranked)],
                                 "rank int, feature string, mean_abs_shap double, method string")


def shap_summary(spark: SparkSession, tables_dir: str, class_index: int = 1) -> DataFrame:
    """SHAP quantiles per feature and equal-width value band, for the class with label index 1."""
    trained = severity_model(spark, tables_dir)
    sample = _sample(trained.test)
    cls = trained.fitted.classes[class_index]
    values = _shap(spark, trained, sample).where(F.col("class_label") == cls)
    names = trained.fitted.feature_names
    feats = sample.select("incident_id", F.posexplode("features").alias("i", "x")).withColumn(
        "feature", F.element_at(F.array(*[F.lit(n) for n in names]), F.col("i") + 1))
    joined = values.join(feats, ["incident_id", "feature"])
    span = joined.groupBy("feature").agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    width = (F.col("hi") - F.col("lo")) / SHAP_BANDS
    band = F.when(F.col("hi") > F.col("lo"), F.least(F.floor((F.col("x") - F.col("lo")) / width) + 1,
                                                     F.lit(SHAP_BANDS))).otherwise(1).cast("int")
    banded = joined.join(F.broadcast(span), "feature").withColumn("band", band)
    q = F.percentile_approx("shap", [0.1, 0.5, 0.9], 1000)
    return banded.groupBy("feature", "band").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "feature", "band", "n", F.col("_q")[0].alias("q10"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q90"))


def score_new_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted severity and its probability for every current incident, with the saved forest."""
    trained = severity_model(spark, tables_dir)
    fitted = trained.fitted
    vocab = _vocab_from_names(fitted.feature_names[len(SEVERITY_NUMERIC):])
    cur = current_incidents(spark, tables_dir, SEVERITY_NUMERIC, texts=sorted({c for c, _, _ in vocab}))
    names, exprs = feature_columns(cur, SEVERITY_NUMERIC, vocab)
    rows = cur.select("incident_id", F.array(*exprs).alias("features"))
    complete = F.forall("features", lambda x: x.isNotNull())
    scored = fitted.model.transform(forest.with_vector(rows.where(complete)))
    classes = F.array(*[F.lit(c) for c in fitted.classes])
    out = scored.select("incident_id", F.element_at(classes, F.col("prediction").cast("int") + 1).alias("predicted_label"),
                        F.array_max(forest.vector_to_array("probability")).alias("probability"))
    missing = rows.where(~complete).select("incident_id", F.lit(None).cast("string").alias("predicted_label"),
                                           F.lit(None).cast("double").alias("probability"))
    return out.unionByName(missing)


def _vocab_from_names(names: list[str]) -> list:
    """Recover ``(column, value, name)`` of one-hot features saved as ``<column>_<value>``."""
    out = []
    for n in names:
        for c in sorted(STRING_COLUMNS, key=len, reverse=True):
            if n.startswith(c + "_"):
                out.append((c, n[len(c) + 1:], n))
                break
    return out


def source_columns(fitted: forest.FittedForest, numeric: list[str]) -> list[str]:
    """The column that each of a forest's features is made from."""
    return numeric + [c for c, _, _ in _vocab_from_names(fitted.feature_names[len(numeric):])]


def impact_model(spark: SparkSession, tables_dir: str) -> Trained:
    """The Monetary_Impact regression forest, trained once per input and saved."""
    path = job_dir(spark, "impact_model", tables_dir, input_version(incidents(spark, tables_dir)))
    if forest.saved(spark, path):
        return Trained(forest.load_forest(spark, path), spark.read.parquet(os.path.join(path, "rows")), path)
    cur = current_incidents(spark, tables_dir, IMPACT_NUMERIC, IMPACT)
    cur = _stored(cur.where(as_double(cur, IMPACT).isNotNull()), path)
    vocab = vocabulary(cur, None)
    rows = _model_rows(cur, IMPACT_NUMERIC, vocab, as_double(cur, IMPACT))
    forest.split_train_test(rows, "incident_id", "regression").write.mode("overwrite").parquet(
        os.path.join(path, "rows"))
    rows = spark.read.parquet(os.path.join(path, "rows"))
    names, _ = feature_columns(cur, IMPACT_NUMERIC, vocab)
    model = forest.fit(forest.regressor(), rows.where(F.col("split") == "train"))
    fitted = forest.FittedForest(model, names, [], "regression")
    _save_predictions(fitted, rows, path)
    forest.save_forest(fitted, path)
    return Trained(fitted, rows, path)


def model_monetary_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train (or load) the Monetary_Impact forest and report held-out and cross-validated error."""
    trained = impact_model(spark, tables_dir)
    return forest.quality_metrics(predictions(spark, trained), "regression",
                                  _cv_results(spark, trained, "regression"))


def explain_impact_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tree SHAP of the Monetary_Impact forest for every test row (one output, the prediction)."""
    trained = impact_model(spark, tables_dir)
    trees = treeshap.read_trees(spark, os.path.join(trained.path, "model"), "regression")
    return treeshap.shap_rows(trained.test, "incident_id", trees, trained.fitted.feature_names, [IMPACT])


def shap_regression_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features of the Monetary_Impact forest ranked by mean |SHAP| over its test rows; top ten."""
    values = explain_impact_model(spark, tables_dir)
    agg = values.groupBy("feature").agg(F.round(F.avg(F.abs("shap")), 4).alias("v")).collect()
    ranked = sorted(((r["feature"], r["v"]) for r in agg), key=lambda kv: (-kv[1], kv[0]))[:10]
    return spark.createDataFrame([(i + 1, f, v) for i, (f, v) in enumerate(ranked)],
                                 "rank int, feature string, mean_abs_shap double")
