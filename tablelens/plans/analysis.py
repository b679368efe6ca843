"""The full analysis of one requested upload: load, drop, audit, clean, explore, features, model, explain, test.

Every stage's report is saved as JSON under the run id, and the job returns
one row per saved report.  A stage that fails is recorded with its error and
the next stage still runs; only a failed load stops the
run.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelens.functions.columns import as_double, col, kind_of
from tablelens.operators import explore, features, forest, hypothesis, modeling, pipeline, treeshap
from tablelens.operators.audit import distinct_counts
from tablelens.plans.upload_jobs import process_analysis_requests
from tablelens.session import job_dir
from tablelens.sources import sinks, uploads
from tablelens.sources.tables import read_table

log = logging.getLogger(__name__)


def load_upload(spark: SparkSession, upload_rows: DataFrame) -> DataFrame:
    """One upload as a typed table: CSV and xlsx columns typed bigint/double/string, Parquet as stored."""
    status = uploads.upload_status(upload_rows).first()
    if status is None or status["status"] != "loaded":
        raise ValueError(f"upload not loadable: {status['status'] if status else 'unknown'}")
    fmt, header = status["format"], list(status["header"])
    if fmt in ("parquet", "pq"):
        profile = uploads.parquet_profile(upload_rows).orderBy("position").collect()
        ddl = ", ".join(f"`{r['column_name']}` {r['data_type']}" for r in profile)

        def run(batches):
            import io

            import pyarrow.parquet as pq
            for batch in batches:
                for body in batch.column(0):
                    yield from pq.read_table(io.BytesIO(body.as_py())).to_batches()

        return upload_rows.select("body").mapInArrow(run, ddl)
    cells = uploads.upload_cells(upload_rows, (fmt,))
    types = {r["column_name"]: r["column_type"] for r in cells.select("column_name", "column_type").distinct().collect()}
    wide = cells.groupBy("row_no").pivot("column_name", header).agg(F.first("value"))
    return wide.select(*[col(h).try_cast(types.get(h, "string")).alias(h) for h in header])


def _save(report: DataFrame, folder: str, name: str, run_id: str) -> int:
    out = report.withColumn("run_id", F.lit(run_id))
    sinks.write_run_partition(out, os.path.join(folder, name), "run_id")
    return report.count()


def model_frame(df: DataFrame, target: str, task: str, key: str | None = None) -> tuple[DataFrame, list[str], list[str]]:
    """``(row_key, label, features)`` with numeric and boolean features and one-hot text features (<= 50 values).

    ``key`` names the column that identifies a row; it is no feature.
    """
    fields = [f for f in df.schema.fields if f.name not in (target, key)]
    numeric = [f.name for f in fields if kind_of(f.dataType) in ("numeric", "boolean")]
    texts = [f.name for f in fields if isinstance(f.dataType, T.StringType)]
    small = [r["column_name"] for r in distinct_counts(df, texts).collect()
             if r["n_distinct"] <= modeling.MAX_ONE_HOT_VALUES] if texts else []
    vocab = modeling.one_hot_vocabulary(df, small).orderBy("column_name", "position").collect() if small else []
    names = numeric + [r["feature_name"] for r in vocab]
    exprs = [as_double(df, n) for n in numeric] + [
        F.coalesce((col(r["column_name"]) == F.lit(r["value"])).cast("double"), F.lit(0.0)) for r in vocab]
    classes = []
    if task == "classification":
        classes = [r[0] for r in df.where(col(target).isNotNull()).select(col(target).cast("string"))
                   .distinct().orderBy(1).collect()]
        label = (F.array_position(F.array(*[F.lit(c) for c in classes]), col(target).cast("string")) - 1).cast("double")
    else:
        label = as_double(df, target)
    # Without a key column, equal rows share a key; they are interchangeable, so splits and folds stay repeatable.
    row_key = (col(key) if key else F.xxhash64(*[col(c) for c in df.columns])).cast("string")
    frame = df.select(row_key.alias("row_key"), label.alias("label"), F.array(*exprs).alias("features"))
    frame = frame.where(F.col("label").isNotNull() & F.forall("features", lambda x: x.isNotNull()))
    return frame, names, classes


def _feature_entries(df: DataFrame, numeric: list[str], mins: dict, plans: DataFrame) -> list:
    """The newest valid proposed plan, or logs of the skewed columns and squares of the first two."""
    if not numeric:
        return []
    entries = features.validate_plans(plans.orderBy(F.desc("proposed_at")).limit(1), numeric, mins).collect()
    return entries or default_entries(df, numeric)


def default_entries(df: DataFrame, numeric: list[str]) -> list:
    """Logs of up to five skewed columns and squares of the first two."""
    skew = {r["column_name"]: r for r in explore.skewness_table(df, numeric).collect()}
    logs = [c for c in numeric if skew[c]["n_distinct"] > 2 and (skew[c]["skewness"] or 0) > 1][:5]
    chosen = [("log", 0, i, c) for i, c in enumerate(logs)] + [("square", 1, i, c) for i, c in enumerate(numeric[:2])]
    return [{"kind": kind, "sources": [c], "order": order, "pos": i, "bins": None, "labels": None}
            for kind, order, i, c in chosen]


def _explore_reports(df: DataFrame, numeric: list[str], texts: list[str], target: str | None, task: str | None):
    yield "describe_numeric", explore.describe_numeric(df, numeric)
    yield "describe_categorical", explore.describe_categorical(df, texts)
    yield "top_values", explore.top_values(df, texts)
    correlations = _kept(explore.correlation_matrix(df, numeric))
    yield "correlations", correlations
    yield "top_correlations", explore.top_correlations(correlations)
    yield "skewness", explore.skew_profile(df, numeric)
    yield "histogram", explore.histogram(df, numeric)
    yield "box_stats", explore.box_stats(df, numeric)
    if task == "classification":
        yield "class_distribution", explore.class_distribution(df, target)
    elif task == "regression":
        yield "target_summary", explore.target_summary(df, target)
        yield "target_correlations", explore.target_correlations(df, target, numeric)


def _model_reports(fitted: forest.FittedForest, frame: DataFrame):
    """Scores with cross-validation, per class where there are classes, health flags and importances."""
    pred = _kept(fitted.model.transform(forest.with_vector(frame)).select("row_key", "split", "label", "prediction"))
    folds = forest.cross_validate(frame.where(F.col("split") == "train").drop("split"), fitted.task, "row_key")
    metrics = forest.quality_metrics(pred, fitted.task, folds)
    yield "model_scores", metrics
    spark = frame.sparkSession
    yield "cross_validation", spark.createDataFrame(folds, "fold int, n_rows bigint, score double")
    if fitted.task == "classification":
        name = F.element_at(F.array(*[F.lit(c) for c in fitted.classes]), F.col("actual").cast("int") + 1)
        other = F.element_at(F.array(*[F.lit(c) for c in fitted.classes]), F.col("predicted").cast("int") + 1)
        test = pred.where(F.col("split") == "test").select(
            "split", F.col("label").alias("actual"), F.col("prediction").alias("predicted")).select(
            "split", name.alias("actual"), other.alias("predicted"))
        yield "confusion_matrix", modeling.confusion_matrix(test, "split", "actual", "predicted")
        yield "class_scores", modeling.per_class_scores(test, "split", "actual", "predicted")
    found = {r["metric"]: r["value"] for r in metrics.collect()}
    kind = "accuracy" if fitted.task == "classification" else "r2"
    n = int(found["n_train"] + found["n_test"])
    yield "model_health", modeling.health_flags(spark.createDataFrame(
        [(n, found[f"test_{kind}"], found[f"train_{kind}"])], "n bigint, score double, train_score double"))
    yield "impurity_importance", spark.createDataFrame(
        sorted(forest.importances(fitted), key=lambda kv: -kv[1])[:10], "feature string, importance double")


def attribution_reports(fitted: forest.FittedForest, frame: DataFrame, path: str, target: str):
    """Features by mean |SHAP| over all test rows, or by impurity where the forest can't be explained."""
    spark = frame.sparkSession
    try:
        trees = treeshap.read_trees(spark, os.path.join(path, "model"), fitted.task)
        values = treeshap.shap_rows(frame.where(F.col("split") == "test"), "row_key", trees, fitted.feature_names,
                                    fitted.classes or [target])
        ranked = [(r["feature"], r["v"], "shap") for r in values.groupBy("feature").agg(
            F.round(F.avg(F.abs("shap")), 4).alias("v")).collect()]
    except Exception as error:
        log.warning("SHAP values failed, impurity is used instead: %s", error)
        ranked = [(name, round(v, 4), "impurity") for name, v in forest.importances(fitted)]
    yield "shap_importance", spark.createDataFrame(sorted(ranked, key=lambda r: (-r[1], r[0]))[:10],
                                                   "feature string, mean_abs_shap double, method string")


def _test_reports(df: DataFrame, target: str, numeric: list[str], texts: list[str]):
    """Numeric columns by t-test between two classes or ANOVA between more; text columns by chi-square."""
    classes = [r[0] for r in df.where(col(target).isNotNull()).select(col(target).cast("string")).distinct()
               .orderBy(1).limit(3).collect()]
    if len(classes) == 2:
        yield "welch_ttest", hypothesis.welch_ttest(df, target, numeric, *classes)
    else:
        yield "anova", hypothesis.anova(df, target, numeric)
    yield "chi_square", hypothesis.chi_square(df, target, texts)


def _kept(df: DataFrame) -> DataFrame:
    return df.checkpoint() if df.sparkSession.sparkContext.getCheckpointDir() else df.cache()


def analyze_request(spark: SparkSession, tables_dir: str, request_id: int | None = None,
                    run_id: str | None = None) -> DataFrame:
    """Run every stage for one ready request (the earliest ready request with a target by default)."""
    decisions = process_analysis_requests(spark, tables_dir).where(F.col("status") == "ready")
    if request_id is None:
        chosen = decisions.orderBy(F.col("target").isNull(), "first_submitted_at", "request_id").first()
    else:
        chosen = decisions.where(F.col("request_id") == request_id).first()
    if chosen is None:
        return spark.createDataFrame([], "run_id string, stage string, report string, status string, n_rows bigint")
    run_id = run_id or f"request-{chosen['request_id']}"
    folder = job_dir(spark, "analyze_dataset", tables_dir)
    target, dropped = chosen["target"], list(chosen["dropped"] or [])
    upload = read_table(spark, tables_dir, "uploads").where(F.col("upload_id") == chosen["upload_id"])
    results = []

    def stage(name: str, reports) -> None:
        """Save the reports as they come; an error ends this stage alone."""
        try:
            for report_name, frame in reports:
                results.append((run_id, name, report_name, "ok", _save(frame, folder, report_name, run_id)))
        except Exception as e:
            results.append((run_id, name, str(e), "failed", 0))

    raw = _kept(load_upload(spark, upload).drop(*dropped))
    results.append((run_id, "ingest", "raw", "ok", raw.count()))
    df = engineered = raw
    task = fitted = frame = None
    model_path = os.path.join(folder, "models", run_id)

    def audit():
        yield "quality_audit", pipeline.audit_columns(raw, target)
        yield "table_counts", pipeline.table_counts(raw)

    def clean():
        nonlocal df, engineered, task
        cleaned = pipeline.clean(raw, keep=[target] if target else [])
        df = engineered = cleaned.df
        if target:
            found = modeling.detect_task(df, [target]).first()
            task = found["task"] if found else None
        yield "cleaning_report", cleaned.report

    def engineer():
        nonlocal engineered
        plans = read_table(spark, tables_dir, "feature_plans").where(F.col("request_id") == chosen["request_id"])
        mins = features.column_minimums(df, numeric) if numeric else {}
        entries = _feature_entries(df, numeric, mins, plans)
        engineered = features.apply_plan(df, entries, mins)
        yield "features", spark.createDataFrame([(e["kind"], list(e["sources"])) for e in entries],
                                                "kind string, sources array<string>")
        sinks.write_csv(engineered, os.path.join(folder, "cleaned", run_id))

    def model():
        nonlocal fitted, frame
        rows, names, classes = model_frame(engineered, target, task)
        frame = _kept(forest.split_train_test(rows, "row_key", task))
        train = frame.where(F.col("split") == "train")
        trained = (forest.classifier().fit(forest.with_vector(forest.balanced_weights(train)))
                   if task == "classification" else forest.regressor().fit(forest.with_vector(train)))
        fitted = forest.FittedForest(trained, names, classes, task)
        forest.save_forest(fitted, model_path)
        yield from _model_reports(fitted, frame)

    stage("audit", audit())
    stage("clean", clean())
    numeric = [f.name for f in df.schema.fields if kind_of(f.dataType) == "numeric" and f.name != target]
    texts = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    stage("explore", _explore_reports(df, numeric, texts, target, task))
    stage("features", engineer())
    if task:
        stage("model", model())
    if fitted:
        stage("attribute", attribution_reports(fitted, frame, model_path, target))
    if task == "classification":
        stage("test", _test_reports(engineered, target, numeric, [t for t in texts if t != target]))
    return spark.createDataFrame(results, "run_id string, stage string, report string, status string, n_rows bigint")


def analyze_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full analysis of the earliest ready analysis request that names a target."""
    return analyze_request(spark, tables_dir)
