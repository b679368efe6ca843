"""End-to-end staff jobs: audit, clean and publish, reports, exploration, tests and the model."""

from __future__ import annotations

import datetime
import math
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelens.functions.columns import col
from tablelens.operators import explore, forest, hypothesis, modeling, pipeline
from tablelens.plans.staff_features import feature_matrix_with_names
from tablelens.plans.staff_profile import NUMERIC, TARGET, TEXT, staff
from tablelens.session import input_version, job_dir
from tablelens.sources import sinks
from tablelens.sources.tables import read_table

KEYS = ["employee_id", "manager_id"]
STAFF_COLUMNS = ["employee_id", "age", "income", "education", "experience", "department", "hire_date", "bonus_text",
                 "weekly_hours", "satisfaction", "remote", "manager_id", "performance_score"]


def _cleaned(spark: SparkSession, tables_dir: str) -> pipeline.Cleaned:
    return pipeline.clean(staff(spark, tables_dir), keep=KEYS + [TARGET])


def clean_staff_publish(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean staff (impute, deduplicate, cap, coerce, fix), publish it as CSV, and return the cleaned table."""
    cleaned = _cleaned(spark, tables_dir)
    out_dir = out_dir or job_dir(spark, "clean_staff_publish", tables_dir)
    table = cleaned.df.select(*STAFF_COLUMNS)
    if cleaned.rows_after:
        sinks.write_csv(table, os.path.join(out_dir, "cleaned"))
    cleaned.report.write.mode("overwrite").json(os.path.join(out_dir, "cleaning_report"))
    return table


def cleaning_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the staff cleaning changed, per step and column, with row counts before and after."""
    return _cleaned(spark, tables_dir).report


def quality_before_after(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values per staff column before and after cleaning, with row counts."""
    raw = staff(spark, tables_dir)
    cleaned = _cleaned(spark, tables_dir)
    before = pipeline.missing_by_column(raw).withColumnRenamed("n_missing", "missing_before")
    after = pipeline.missing_by_column(cleaned.df.select(*STAFF_COLUMNS)).withColumnRenamed("n_missing", "missing_after")
    return before.join(after, "column_name").select(
        "column_name", "missing_before", "missing_after", F.lit(cleaned.rows_before).cast("long").alias("rows_before"),
        F.lit(cleaned.rows_after).cast("long").alias("rows_after"))


AUDIT_SCHEMA = ("column_name string, kind string, n_missing bigint, missing_pct double, n_distinct bigint, "
                "outliers bigint, violations bigint, leak boolean, run_id string")


def audit_staff_quality(spark: SparkSession, tables_dir: str, run_id: str = "staff-audit",
                        out_dir: str | None = None) -> DataFrame:
    """Quality audit of raw staff with target performance_score: one row per column but employee_id.

    The report is stored in ``quality`` and the table's counts (rows, columns, duplicate_rows, duplicate_pct) in
    ``tables``, both partitioned by run id, so that a repeated run replaces only its own rows.
    """
    out_dir, df = out_dir or job_dir(spark, "staff_audit", tables_dir), staff(spark, tables_dir)
    report = pipeline.audit_columns(df, TARGET, exclude=["employee_id"])
    for name, part in (("quality", report), ("tables", pipeline.table_counts(df))):
        sinks.write_run_partition(part.withColumn("run_id", F.lit(run_id)), os.path.join(out_dir, name))
    stored = spark.read.schema(AUDIT_SCHEMA).json(os.path.join(out_dir, "quality"))
    return stored.where(F.col("run_id") == run_id).drop("run_id")


def publish_run_reports(spark: SparkSession, tables_dir: str, run_id: str = "staff-audit",
                        out_dir: str | None = None) -> DataFrame:
    """Store the staff audit under ``run_id`` (JSON partitioned by run id) and read that run back.

    The run's partition is overwritten as a whole, so a restarted run
    replaces its own rows and never duplicates them; other runs stay as
    they are.  Run metadata (start, end, rows and columns analysed) is stored
    beside the reports.
    """
    out_dir = out_dir or job_dir(spark, "run_reports", tables_dir)
    started = datetime.datetime.now(datetime.timezone.utc).replace(tzinfo=None)
    report = audit_staff_quality(spark, tables_dir, run_id, out_dir)
    counts = (spark.read.schema("rows bigint, columns bigint, run_id string").json(os.path.join(out_dir, "tables"))
              .where(F.col("run_id") == run_id).first())
    meta = spark.createDataFrame(
        [(run_id, started, datetime.datetime.now(datetime.timezone.utc).replace(tzinfo=None), counts["rows"],
          counts["columns"])],
        "run_id string, started_at timestamp_ntz, finished_at timestamp_ntz, rows bigint, columns bigint")
    sinks.write_run_partition(meta, os.path.join(out_dir, "runs"), "run_id")
    return report.select(F.lit(run_id).alias("run_id"), "*")


def explore_staff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exploratory report of the cleaned staff table in long form: ``(section, item, key, value, text)``.

    Sections: descriptive statistics, top values, correlations, target
    distribution, skewness, histograms, densities and box statistics.
    """
    df = _cleaned(spark, tables_dir).df
    numeric = NUMERIC
    text = [c for c in TEXT if dict(df.dtypes).get(c) == "string"]
    parts = []

    def add(section: str, frame: DataFrame, item: str, key: str | None, values: list[str], texts: list[str] = ()):
        null = F.lit(None)
        metrics = [F.struct(F.lit(v).alias("metric"), F.col(v).cast("double").alias("value"),
                            null.cast("string").alias("text")) for v in values]
        metrics += [F.struct(F.lit(t).alias("metric"), null.cast("double").alias("value"),
                             F.col(t).cast("string").alias("text")) for t in texts]
        parts.append(frame.select(F.lit(section).alias("section"), F.col(item).cast("string").alias("item"),
                                  (F.col(key) if key else null).cast("string").alias("key"), F.inline(F.array(*metrics))))

    add("describe_numeric", explore.describe_numeric(df, numeric), "column_name", None,
        ["n", "mean", "std", "min", "q1", "median", "q3", "max", "skewness", "kurtosis"])
    add("describe_categorical", explore.describe_categorical(df, text), "column_name", None,
        ["n_distinct", "top_count"], ["top"])
    add("top_values", explore.top_values(df, text), "column_name", "rank", ["n"], ["value"])
    add("correlations", explore.correlation_matrix(df, numeric), "col_a", "col_b", ["n_pairs", "r"])
    add("target_distribution", explore.class_distribution(df, TARGET), "class_label", None, ["n", "pct"],
        ["balanced"])
    add("skewness", explore.skew_profile(df, numeric), "column_name", None, ["skewness"], ["label"])
    add("histogram", explore.histogram(df, numeric), "column_name", "bin", ["lower", "upper", "n"])
    add("density", explore.density_curve(df, "income").withColumn("column_name", F.lit("income")), "column_name",
        "point", ["x", "density"])
    add("box", explore.box_stats(df, numeric), "column_name", None,
        ["q1", "median", "q3", "lower_fence", "upper_fence", "whisker_low", "whisker_high", "n_below", "n_above"])
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def test_staff_hypotheses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ANOVA of numeric staff columns and chi-square of text columns against performance_score."""
    df = staff(spark, tables_dir).where(col(TARGET).isNotNull())
    a = hypothesis.anova(df, TARGET, NUMERIC).select(
        F.lit("anova").alias("test"), "feature", F.col("f_statistic").alias("statistic"), "p_value", "dof1", "dof2",
        "significant")
    c = hypothesis.chi_square(df, TARGET, ["education", "department", "hire_date", "bonus_text"]).select(
        F.lit("chi_square").alias("test"), "feature", "statistic", "p_value", F.col("dof").alias("dof1"),
        F.lit(None).cast("long").alias("dof2"), "significant")
    return a.unionByName(c)


def model_staff_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train the class-weighted forest for performance_score and report its quality, one row per metric."""
    path = job_dir(spark, "staff_model", tables_dir, input_version(read_table(spark, tables_dir, "staff")))
    matrix, names, classes = feature_matrix_with_names(staff(spark, tables_dir))
    rows = matrix.withColumn("label", F.col("label").cast("double"))
    rows = forest.split_train_test(rows, "employee_id", "classification")
    rows = rows.checkpoint() if spark.sparkContext.getCheckpointDir() else rows.cache()
    train = rows.where(F.col("split") == "train")
    if forest.saved(spark, path):
        fitted = forest.load_forest(spark, path)
    else:
        model = forest.classifier().fit(forest.with_vector(forest.balanced_weights(train)))
        fitted = forest.FittedForest(model, names, classes, "classification")
        forest.save_forest(fitted, path)
    pred = fitted.model.transform(forest.with_vector(rows)).select("employee_id", "split", "label", "prediction")
    return forest.quality_metrics(pred, "classification",
                                  forest.cross_validate(train.drop("split"), "classification", "employee_id"))


def significant_features(spark: SparkSession, tables_dir: str, alpha: float = 0.05) -> DataFrame:
    """Per test type: tests run, features with p below ``alpha`` (smallest p first) and their count."""
    tests = test_staff_hypotheses(spark, tables_dir)
    return tests.groupBy("test").agg(
        F.count(F.lit(1)).alias("n_tests"), F.count_if(F.col("significant")).alias("n_significant"),
        F.transform(F.array_sort(F.collect_list(F.when(F.col("significant"), F.struct("p_value", "feature")))),
                    lambda s: s["feature"]).alias("features"))


def smallest_pvalues(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` smallest p-values per test type of the staff hypothesis tests, ties by feature name."""
    tests = test_staff_hypotheses(spark, tables_dir)
    # One row per test: the window runs over the few test results, not over table rows.
    w = Window.partitionBy("test").orderBy(F.col("p_value").asc_nulls_last(), "feature")
    return (tests.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("test", "rank", "feature", "statistic", "p_value", "significant"))
