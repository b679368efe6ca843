"""Splits, folds, weights and prediction scoring: exact sizes, repeatability and hand-checked values."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tablelens.operators import forest, modeling
from tablelens.plans.incident_models import vocabulary
from tablelens.plans.incident_profile import STRING_COLUMNS


def test_seeded_hash_value(spark):
    v = spark.range(1).select(modeling.seeded_hash(F.lit(7))).first()[0]
    assert v == 378345120718761312


@pytest.mark.parametrize("n,rows_per_bucket", [(1, 100_000), (37, 100_000), (5000, 300)])
def test_split_has_exact_test_size_and_ignores_partitioning(spark, n, rows_per_bucket):
    df = spark.range(n).withColumnRenamed("id", "key")
    a = modeling.hashed_split(df, "key", rows_per_bucket=rows_per_bucket)
    b = modeling.hashed_split(df.repartition(7), "key", rows_per_bucket=rows_per_bucket)
    assert a.where("split = 'test'").count() == math.ceil(0.2 * n)
    ta = {r[0] for r in a.where("split = 'test'").select("key").collect()}
    tb = {r[0] for r in b.where("split = 'test'").select("key").collect()}
    assert ta == tb


def test_stratified_split_keeps_class_shares(spark):
    rows = [(i, "a" if i % 10 < 6 else ("b" if i % 10 < 9 else "c")) for i in range(1003)]
    df = spark.createDataFrame(rows, "key bigint, cls string")
    out = modeling.hashed_split(df, "key", strata="cls", rows_per_bucket=50)
    assert out.where("split = 'test'").count() == math.ceil(0.2 * 1003)
    for r in out.groupBy("cls").agg(F.count_if(F.col("split") == "test").alias("t"), F.count("*").alias("n")).collect():
        assert abs(r["t"] - 0.2 * r["n"]) < 1


def test_tiny_class_falls_back_to_plain_split(spark):
    df = spark.createDataFrame([(i, "big" if i else "tiny") for i in range(20)], "key bigint, cls string")
    out = modeling.hashed_split(df, "key", strata="cls")
    assert out.where("split = 'test'").count() == 4


def test_folds_partition_rows_and_balance_classes(spark):
    df = spark.createDataFrame([(i, float(i % 3)) for i in range(301)], "key bigint, label double")
    folds = forest.hashed_folds(df, "key", "label", 5, rows_per_bucket=20)
    assert folds.count() == 301 and folds.select("key").distinct().count() == 301
    per = folds.groupBy("label", "fold").count().collect()
    for lab in (0.0, 1.0, 2.0):
        sizes = [r["count"] for r in per if r["label"] == lab]
        assert len(sizes) == 5 and max(sizes) - min(sizes) <= 1


def test_class_weights_sum_to_rows(spark):
    df = spark.createDataFrame([("a",)] * 6 + [("b",)] * 3 + [("c",)] + [(None,)], "y string")
    w = {r["class_label"]: r["weight"] for r in modeling.class_weights(df, "y").collect()}
    assert w["c"] == pytest.approx(10 / 3) and 6 * w["a"] + 3 * w["b"] + w["c"] == pytest.approx(10)


def test_latest_versions_picks_newest_row(spark):
    df = spark.createDataFrame([(1, 1, "old"), (1, 3, "new"), (1, 2, "mid"), (2, 5, "only")], "k bigint, t int, s string")
    got = {r["k"]: r["s"] for r in modeling.latest_versions(df, "k", "t").collect()}
    assert got == {1: "new", 2: "only"}


def test_confusion_grid_and_binary_scores(spark):
    pred = spark.createDataFrame([("m", "1", "1"), ("m", "1", "0"), ("m", "0", "0"), ("m", "0", "0")],
                                 "model_id string, actual string, predicted string")
    grid = {(r["actual"], r["predicted"]): r["n"] for r in
            modeling.confusion_matrix(pred, "model_id", "actual", "predicted").collect()}
    assert grid == {("1", "1"): 1, ("1", "0"): 1, ("0", "0"): 2, ("0", "1"): 0}
    scores = {r["cls"]: r for r in modeling.per_class_scores(pred, "model_id", "actual", "predicted").collect()}
    assert scores["1"]["precision"] == 1.0 and scores["1"]["recall"] == 0.5
    assert scores["1"]["f1"] == pytest.approx(2 / 3)


def test_zero_over_zero_scores_are_zero(spark):
    pred = spark.createDataFrame([("m", "a", "b")], "model_id string, actual string, predicted string")
    scores = {r["cls"]: r for r in modeling.per_class_scores(pred, "model_id", "actual", "predicted").collect()}
    assert scores["a"]["precision"] == 0.0 and scores["b"]["recall"] == 0.0 and scores["a"]["f1"] == 0.0


def test_regression_scores(spark):
    pred = spark.createDataFrame([("m", 0.0, 1.0), ("m", 2.0, 2.0), ("m", 4.0, 3.0)], "g string, y double, p double")
    r = modeling.regression_scores(pred, ["g"], "y", "p").first()
    assert r["rmse"] == pytest.approx(math.sqrt(2 / 3)) and r["mae"] == pytest.approx(2 / 3)
    assert r["r2"] == pytest.approx(1 - 2 / 8) and r["mape"] == pytest.approx(100 * (0 + 0.25) / 2)


def test_forest_beats_constant_on_planted_signal(spark):
    rows = [(i, float(i % 2), [float(i % 2) + (i % 7) * 0.01, float(i % 5)]) for i in range(400)]
    df = spark.createDataFrame(rows, "key bigint, label double, features array<double>")
    split = modeling.hashed_split(df, "key", strata="label")
    train = forest.balanced_weights(split.where("split = 'train'"))
    model = forest.classifier().fit(forest.with_vector(train))
    acc = forest.accuracy(model.transform(forest.with_vector(split.where("split = 'test'"))))
    assert acc > 0.9
    imp = forest.importances(forest.FittedForest(model, ["signal", "noise"]))
    assert sum(v for _, v in imp) == pytest.approx(1.0) and imp[0][1] > imp[1][1]


def test_large_forests_are_trained_one_by_one():
    assert [forest.at_once(n, 5) for n in (0, 200_000, 400_000, 5_000_000)] == [5, 5, 2, 1]


def test_columns_of_up_to_fifty_values_get_indicators(spark):
    texts = dict(zip(STRING_COLUMNS, (50, 51, 3, 1000, 0, 1, 99, 100, 2)))
    rows = spark.range(3000).select(*[F.when(F.lit(n > 0), F.concat(F.lit("v"), F.col("id") % max(n, 1))).alias(c) for c, n in texts.items()])
    found = [c for c, _, _ in vocabulary(rows, None)]
    assert {c: found.count(c) for c in set(found)} == {c: n for c, n in texts.items() if 0 < n <= 50}


def test_class_weights_are_counted_once(spark):
    rows = spark.createDataFrame([(1, 0.0), (2, 0.0), (3, 0.0), (4, 1.0), (5, None)], "id long, label double")
    weighted = forest.balanced_weights(rows)
    assert "Aggregate" not in weighted._jdf.queryExecution().optimizedPlan().toString()  # passes over the result don't count again
    assert {r["id"]: round(r["weight"], 6) for r in weighted.collect()} == {1: 0.666667, 2: 0.666667, 3: 0.666667, 4: 2.0}


def test_split_computes_columns_once(spark):
    seen = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def costly(x):
        seen.add(1)
        return float(x)

    rows = spark.range(4000).withColumn("label", F.col("id") % 3).withColumn("feature", costly("id"))
    split = modeling.hashed_split(rows, "id", strata="label", rows_per_bucket=100)
    seen.value = 0
    assert Counter(r.split for r in split.collect()) == {"train": 3200, "test": 800}
    assert 4000 <= seen.value < 5000  # only rows near the cut are read for a rank of their own
