"""Evaluating stored predictions (``scored_rows``) per model, split and segment.

A score may be delivered more than once; rows sharing a ``score_id`` are
copies and count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.operators import modeling
from tablelens.sources.tables import read_table


def scored_rows(spark: SparkSession, tables_dir: str, condition=None) -> DataFrame:
    """Scored rows, each score once.  Rows sharing a score id are identical copies, so a row filter may run
    before the de-duplication, where it reaches the Parquet scan and shrinks the shuffle."""
    rows = read_table(spark, tables_dir, "scored_rows")
    if condition is not None:
        rows = rows.where(condition)
    return rows.dropDuplicates(["score_id"])


def _labelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scored_rows(spark, tables_dir, (F.col("task") == "classification") & F.col("actual_label").isNotNull()
                       & F.col("predicted_label").isNotNull())


_DEDUP = "WITH s AS (SELECT * FROM scored_rows QUALIFY row_number() OVER (PARTITION BY score_id ORDER BY score_id) = 1)"
_LAB = _DEDUP + """,
c AS (SELECT * FROM s WHERE task = 'classification' AND actual_label IS NOT NULL AND predicted_label IS NOT NULL)"""


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test-set confusion matrix per classification model over the full grid of its classes."""
    test = scored_rows(spark, tables_dir, (F.col("task") == "classification") & (F.col("split") == "test")
                       & F.col("actual_label").isNotNull() & F.col("predicted_label").isNotNull()).select(
        "model_id", F.col("actual_label").alias("actual"), F.col("predicted_label").alias("predicted"))
    return modeling.confusion_matrix(test, "model_id", "actual", "predicted")


CONFUSION_MATRIX_SQL = _LAB + """,
t AS (SELECT model_id, actual_label AS actual, predicted_label AS predicted FROM c WHERE split = 'test'),
k AS (SELECT DISTINCT model_id, actual AS cls FROM t UNION SELECT DISTINCT model_id, predicted FROM t),
n AS (SELECT model_id, actual, predicted, count(*) AS n FROM t GROUP BY ALL)
SELECT a.model_id, a.cls AS actual, p.cls AS predicted, CAST(coalesce(n.n, 0) AS BIGINT) AS n
FROM k a JOIN k p USING (model_id) LEFT JOIN n ON n.model_id = a.model_id AND n.actual = a.cls AND n.predicted = p.cls
"""


def classification_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train/test accuracy and test precision, recall and F1 per classification model, 4 decimals.

    With exactly two actual classes the scores are for the positive class
    ('1' if present, else the larger label); otherwise macro averages.
    """
    rows = _labelled(spark, tables_dir)
    acc = rows.groupBy("model_id").agg(
        F.avg(F.when(F.col("split") == "train", (F.col("actual_label") == F.col("predicted_label")).cast("double")))
        .alias("train_accuracy"),
        F.avg(F.when(F.col("split") == "test", (F.col("actual_label") == F.col("predicted_label")).cast("double")))
        .alias("test_accuracy"),
        F.array_sort(F.collect_set("actual_label")).alias("_actual"))
    acc = acc.withColumn("_binary", F.size("_actual") == 2).withColumn(
        "_positive", F.when(F.array_contains("_actual", "1"), F.lit("1")).otherwise(F.element_at("_actual", -1)))
    test = rows.where(F.col("split") == "test")
    per = modeling.per_class_scores(test, "model_id", "actual_label", "predicted_label")
    joined = per.join(acc.select("model_id", "_binary", "_positive"), "model_id")
    scores = joined.groupBy("model_id").agg(
        *[F.coalesce(F.max(F.when(F.col("_binary") & (F.col("cls") == F.col("_positive")), F.col(m))),
                     F.when(F.first("_binary"), F.lit(0.0)),
                     F.avg(F.when(~F.col("_binary"), F.col(m)))).alias(m) for m in ("precision", "recall", "f1")])
    out = acc.join(scores, "model_id", "left")
    return out.select("model_id", *[F.round(c, 4).alias(c) for c in
                                    ("train_accuracy", "test_accuracy", "precision", "recall", "f1")])


def _per_class_sql(source: str) -> str:
    return f"""
k AS (SELECT DISTINCT model_id, actual_label AS cls FROM {source} UNION SELECT DISTINCT model_id, predicted_label FROM {source}),
p AS (SELECT k.model_id, k.cls,
             (SELECT count(*) FROM {source} x WHERE x.model_id = k.model_id AND x.actual_label = k.cls AND x.predicted_label = k.cls) AS tp,
             (SELECT count(*) FROM {source} x WHERE x.model_id = k.model_id AND x.actual_label = k.cls) AS support,
             (SELECT count(*) FROM {source} x WHERE x.model_id = k.model_id AND x.predicted_label = k.cls) AS npred FROM k),
q AS (SELECT *, CASE WHEN npred > 0 THEN tp / npred ELSE 0.0 END AS precision,
             CASE WHEN support > 0 THEN tp / support ELSE 0.0 END AS recall FROM p),
r AS (SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1 FROM q)"""


CLASSIFICATION_METRICS_SQL = _LAB + """,
t AS (SELECT * FROM c WHERE split = 'test'),
a AS (SELECT model_id, avg(CASE WHEN split = 'train' THEN CAST(actual_label = predicted_label AS DOUBLE) END) AS tr,
             avg(CASE WHEN split = 'test' THEN CAST(actual_label = predicted_label AS DOUBLE) END) AS te,
             count(DISTINCT actual_label) AS nc,
             CASE WHEN bool_or(actual_label = '1') THEN '1' ELSE max(actual_label) END AS pos FROM c GROUP BY model_id),""" \
    + _per_class_sql("t") + """
SELECT a.model_id, round(tr, 4) AS train_accuracy, round(te, 4) AS test_accuracy,
       round(CASE WHEN nc = 2 THEN coalesce(max(r.precision) FILTER (WHERE r.cls = pos), 0.0) ELSE avg(r.precision) END, 4) AS precision,
       round(CASE WHEN nc = 2 THEN coalesce(max(r.recall) FILTER (WHERE r.cls = pos), 0.0) ELSE avg(r.recall) END, 4) AS recall,
       round(CASE WHEN nc = 2 THEN coalesce(max(r.f1) FILTER (WHERE r.cls = pos), 0.0) ELSE avg(r.f1) END, 4) AS f1
FROM a LEFT JOIN r USING (model_id) GROUP BY a.model_id, tr, te, nc, pos
"""


def classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support on test rows, plus accuracy, macro and weighted averages."""
    test = _labelled(spark, tables_dir).where(F.col("split") == "test")
    per = modeling.per_class_scores(test, "model_id", "actual_label", "predicted_label")
    null, n = F.lit(None).cast("double"), F.sum("support").cast("long")

    def row(label, precision, recall, f1, support):
        values = zip(("row_label", "precision", "recall", "f1", "support"), (label, precision, recall, f1, support))
        return F.struct(*[v.alias(name) for name, v in values])

    weighted = [F.sum(F.col(c) * F.col("support")) / F.sum("support") for c in ("precision", "recall", "f1")]
    classes = F.collect_list(row(F.col("cls"), F.col("precision"), F.col("recall"), F.col("f1"), F.col("support").cast("long")))
    averages = F.array(row(F.lit("accuracy"), null, null, F.sum("tp") / F.sum("support"), n),
                       row(F.lit("macro avg"), F.avg("precision"), F.avg("recall"), F.avg("f1"), n),
                       row(F.lit("weighted avg"), *weighted, n))
    return per.groupBy("model_id").agg(F.concat(classes, averages).alias("rows")).select("model_id", F.inline("rows"))


CLASSIFICATION_REPORT_SQL = _LAB + """,
t AS (SELECT * FROM c WHERE split = 'test'),""" + _per_class_sql("t") + """
SELECT model_id, cls AS row_label, precision, recall, f1, CAST(support AS BIGINT) AS support FROM r
UNION ALL
SELECT model_id, 'accuracy', NULL, NULL, sum(tp) / sum(support), CAST(sum(support) AS BIGINT) FROM r GROUP BY model_id
UNION ALL
SELECT model_id, 'macro avg', avg(precision), avg(recall), avg(f1), CAST(sum(support) AS BIGINT) FROM r GROUP BY model_id
UNION ALL
SELECT model_id, 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
       sum(f1 * support) / sum(support), CAST(sum(support) AS BIGINT) FROM r GROUP BY model_id
"""


def _regression_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scored_rows(spark, tables_dir, (F.col("task") == "regression") & F.col("actual_value").isNotNull()
                       & F.col("predicted_value").isNotNull())


def regression_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RMSE and R² on training and test rows, and test MAE and MAPE, per regression model (4 decimals)."""
    s = modeling.regression_scores(_regression_rows(spark, tables_dir), ["model_id", "split"], "actual_value",
                                   "predicted_value")
    piv = s.groupBy("model_id").agg(
        *[F.max(F.when(F.col("split") == sp, F.col(m))).alias(f"{sp}_{m}")
          for sp, m in (("train", "rmse"), ("train", "r2"), ("test", "rmse"), ("test", "mae"), ("test", "r2"),
                        ("test", "mape"))])
    return piv.select("model_id", *[F.round(c, 4).alias(c) for c in
                                    ("train_rmse", "train_r2", "test_rmse", "test_mae", "test_r2", "test_mape")])


REGRESSION_METRICS_SQL = _DEDUP + """,
r AS (SELECT *, predicted_value - actual_value AS e FROM s
      WHERE task = 'regression' AND actual_value IS NOT NULL AND predicted_value IS NOT NULL),
g AS (SELECT model_id, split, sqrt(avg(e * e)) AS rmse,
             1 - sum(e * e) / nullif(var_pop(actual_value) * count(*), 0) AS r2, avg(abs(e)) AS mae,
             100 * avg(CASE WHEN actual_value <> 0 THEN abs(e) / abs(actual_value) END) AS mape FROM r GROUP BY ALL)
SELECT model_id, round(max(rmse) FILTER (WHERE split = 'train'), 4) AS train_rmse,
       round(max(r2) FILTER (WHERE split = 'train'), 4) AS train_r2,
       round(max(rmse) FILTER (WHERE split = 'test'), 4) AS test_rmse,
       round(max(mae) FILTER (WHERE split = 'test'), 4) AS test_mae,
       round(max(r2) FILTER (WHERE split = 'test'), 4) AS test_r2,
       round(max(mape) FILTER (WHERE split = 'test'), 4) AS test_mape FROM g GROUP BY model_id
"""


def model_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leakage, overfitting and small-data flags with a grade, per model and segment."""
    rows = scored_rows(spark, tables_dir)
    is_cls = F.col("task") == "classification"
    has_lab = F.col("actual_label").isNotNull() & F.col("predicted_label").isNotNull()
    has_val = F.col("actual_value").isNotNull() & F.col("predicted_value").isNotNull()
    correct = (F.col("actual_label") == F.col("predicted_label")).cast("double")
    err2 = F.pow(F.col("predicted_value") - F.col("actual_value"), 2)

    def split_stats(sp: str):
        on = F.col("split") == sp
        acc = F.avg(F.when(on & is_cls & has_lab, correct))
        reg = on & ~is_cls & has_val
        sse = F.sum(F.when(reg, err2))
        sst = F.var_pop(F.when(reg, F.col("actual_value"))) * F.count(F.when(reg, F.lit(1)))
        return acc, sse, sst

    te_acc, te_sse, te_sst = split_stats("test")
    tr_acc, tr_sse, tr_sst = split_stats("train")
    g = rows.groupBy("model_id", "segment").agg(
        F.count(F.lit(1)).alias("n"), F.max(is_cls.cast("int")).alias("_cls"),
        te_acc.alias("_te_acc"), (1 - F.try_divide(te_sse, te_sst)).alias("_te_r2"),
        tr_acc.alias("_tr_acc"), (1 - F.try_divide(tr_sse, tr_sst)).alias("_tr_r2"))
    score = F.when(F.col("_cls") == 1, F.col("_te_acc")).otherwise(F.col("_te_r2"))
    train = F.when(F.col("_cls") == 1, F.col("_tr_acc")).otherwise(F.col("_tr_r2"))
    g = g.withColumn("score", score).withColumn("train_score", train)
    return modeling.health_flags(g.select("model_id", "segment", "n", "score", "train_score"))


MODEL_HEALTH_SQL = _DEDUP + """,
g AS (SELECT model_id, segment, count(*) AS n, max(CAST(task = 'classification' AS INTEGER)) AS cls,
  avg(CASE WHEN split = 'test' AND task = 'classification' AND actual_label IS NOT NULL AND predicted_label IS NOT NULL
           THEN CAST(actual_label = predicted_label AS DOUBLE) END) AS te_acc,
  avg(CASE WHEN split = 'train' AND task = 'classification' AND actual_label IS NOT NULL AND predicted_label IS NOT NULL
           THEN CAST(actual_label = predicted_label AS DOUBLE) END) AS tr_acc,
  1 - sum(pow(predicted_value - actual_value, 2)) FILTER (WHERE split = 'test' AND task = 'regression' AND actual_value IS NOT NULL AND predicted_value IS NOT NULL)
    / nullif(var_pop(actual_value) FILTER (WHERE split = 'test' AND task = 'regression' AND actual_value IS NOT NULL AND predicted_value IS NOT NULL)
      * count(*) FILTER (WHERE split = 'test' AND task = 'regression' AND actual_value IS NOT NULL AND predicted_value IS NOT NULL), 0) AS te_r2,
  1 - sum(pow(predicted_value - actual_value, 2)) FILTER (WHERE split = 'train' AND task = 'regression' AND actual_value IS NOT NULL AND predicted_value IS NOT NULL)
    / nullif(var_pop(actual_value) FILTER (WHERE split = 'train' AND task = 'regression' AND actual_value IS NOT NULL AND predicted_value IS NOT NULL)
      * count(*) FILTER (WHERE split = 'train' AND task = 'regression' AND actual_value IS NOT NULL AND predicted_value IS NOT NULL), 0) AS tr_r2
  FROM s GROUP BY model_id, segment),
h AS (SELECT *, CASE WHEN cls = 1 THEN te_acc ELSE te_r2 END AS score, CASE WHEN cls = 1 THEN tr_acc ELSE tr_r2 END AS train_score FROM g)
SELECT model_id, segment, CAST(n AS BIGINT) AS n, score, train_score, coalesce(score >= 0.99, FALSE) AS leakage,
       coalesce(train_score - score > 0.15, FALSE) AS overfit, n < 500 AS small,
       CASE WHEN score >= 0.99 THEN 'suspicious' WHEN score >= 0.85 THEN 'strong' WHEN score >= 0.70 THEN 'moderate'
            WHEN score IS NOT NULL THEN 'low' END AS grade FROM h
"""


def compare_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every two models of a task on the test incidents that both have scored: their errors, and how often each is better.

    An incident counts in its latest usable score by each model.  The scores of one incident, one for each model, are
    paired with one another, so no model's rows are joined with another's.
    """
    label = F.col("task") == "classification"
    number = lambda c: F.nanvl(F.col(c), F.lit(None).cast("double"))
    error = F.when(label, (F.col("actual_label") != F.col("predicted_label")).cast("double")).otherwise(
        F.abs(number("predicted_value") - number("actual_value")))
    last = F.max(F.struct("scored_at", "score_id", "error"))["error"].alias("error")
    scores = (read_table(spark, tables_dir, "scored_rows").where("split = 'test'").withColumn("error", error)
              .where("error is not null").groupBy("task", "incident_id", "model_id").agg(last)
              .groupBy("task", "incident_id").agg(F.sort_array(F.collect_list(F.struct("model_id", "error"))).alias("scores")))
    pairs = (scores.select("task", "scores", F.posexplode("scores").alias("place", "a"))
             .select("task", "a", F.explode(F.slice("scores", F.col("place") + 2, F.size("scores"))).alias("b")))
    mean = lambda x: F.when(label, F.avg(f"{x}.error")).otherwise(F.sqrt(F.avg(F.pow(f"{x}.error", F.lit(2))))).alias(f"error_{x}")
    return pairs.groupBy("task", F.col("a.model_id").alias("model_a"), F.col("b.model_id").alias("model_b")).agg(
        F.count("*").alias("n"), mean("a"), mean("b"), F.count_if(F.col("a.error") < F.col("b.error")).alias("a_better"),
        F.count_if(F.col("b.error") < F.col("a.error")).alias("b_better"))


COMPARE_MODELS_SQL = """
WITH e AS (SELECT *, CASE WHEN task = 'classification' THEN CAST(actual_label <> predicted_label AS DOUBLE)
    WHEN CAST(actual_value AS VARCHAR) <> 'nan' AND CAST(predicted_value AS VARCHAR) <> 'nan' THEN abs(predicted_value - actual_value) END AS error
  FROM scored_rows WHERE split = 'test'),
l AS (SELECT * FROM e WHERE error IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY task, model_id, incident_id ORDER BY scored_at DESC, score_id DESC) = 1)
SELECT a.task, a.model_id AS model_a, b.model_id AS model_b, CAST(count(*) AS BIGINT) AS n,
       CASE WHEN a.task = 'classification' THEN avg(a.error) ELSE sqrt(avg(a.error * a.error)) END AS error_a,
       CASE WHEN a.task = 'classification' THEN avg(b.error) ELSE sqrt(avg(b.error * b.error)) END AS error_b,
       CAST(count(*) FILTER (WHERE a.error < b.error) AS BIGINT) AS a_better, CAST(count(*) FILTER (WHERE b.error < a.error) AS BIGINT) AS b_better
FROM l a JOIN l b ON a.task = b.task AND a.incident_id = b.incident_id AND a.model_id < b.model_id GROUP BY 1, 2, 3
"""
