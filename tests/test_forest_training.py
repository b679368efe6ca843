"""Coded rows must allow the same splits as their features, and forests must find rare but decisive values."""

import numpy as np
from pyspark.sql import functions as F

from tablelens.operators import forest, forest_training
from tablelens.operators.forest_training import Coding, Rules, Trial, best_splits, exclusive_sets, packed, try_forests


def test_codes_split_rows_as_their_features_do():
    rng = np.random.default_rng(1)
    text, other, free = rng.integers(0, 5, 400), rng.integers(0, 4, 400), rng.integers(0, 2, 400)
    x = np.column_stack([rng.normal(size=400), *[text == i for i in range(4)], *[other == i for i in range(3)], free]).astype(float)
    sets = exclusive_sets(np.arange(1, 9), x.T @ x)
    assert sorted(map(sorted, sets)) == [[1, 2, 3, 4], [5, 6, 7], [8]]
    coding = Coding([([np.array([0])], np.array([-0.5, 0.3])), *[(s, None) for s in packed(sets)]], 9)
    assert coding.bins == [3, 2 * 4 * 5]  # all indicators fit into one byte
    codes = coding.encode(x)
    for split, (feature, threshold, column) in enumerate(zip(coding.feature, coding.threshold, coding.column)):
        assert np.array_equal(coding.right[split, codes[column]] == 1, x[:, feature] > threshold)
    # The best split by counts of codes is that with the least squared error over the rows themselves.
    y = 3.0 * (other == 1) + rng.normal(size=400) / 10
    counts = np.concatenate([np.stack([np.bincount(c, w, b) for w in (np.ones(400), y)], axis=1) for c, b in zip(codes, coding.bins)])
    _, best, gain, _, n_right = best_splits(counts[None], coding, Rules(42, 9, 5, 0.0, None), 0, np.array([0]))
    sides = x[:, coding.feature[best[0]]] > 0.5
    assert coding.feature[best[0]] == 6 and n_right[0] == sides.sum()
    assert np.isclose(gain[0], y.var() - sides.mean() * y[sides].var() - (~sides).mean() * y[~sides].var())


def test_forest_splits_off_a_few_very_large_values(spark):
    # Made-up rows: one in 500 is a thousand times larger, and so is its label.
    x = F.when(F.col("id") % 500 == 7, 1000.0 + F.col("id") % 10).otherwise((F.col("id") * 37 % 1000) / 1000)
    rows = spark.range(8000).select(F.array(x, (F.col("id") % 3).cast("double")).alias("features"), (10 * x).alias("label"))
    ready = forest.with_vector(rows)
    assert forest.r2_score(forest.regressor().setNumTrees(5).fit(ready).transform(ready)) > 0.99


def test_arrays_give_the_same_forest_as_vectors(spark):
    rows = spark.range(2000).select(F.array(F.sin("id"), (F.col("id") % 3).cast("double")).alias("features"), (F.sin("id") * (F.col("id") % 3)).alias("label"))
    small, ready = forest.regressor().setNumTrees(3), forest.with_vector(rows)
    by_array, by_vector = (model.transform(ready).orderBy("features").collect() for model in (forest.fit(small, rows), small.fit(ready)))
    assert [r.prediction for r in by_array] == [r.prediction for r in by_vector]


def test_one_training_gives_the_forests_of_all_depths(spark):
    rows = spark.range(3000).select(F.array(F.sin("id"), F.cos(F.col("id") * 3), (F.col("id") % 2).cast("double")).alias("features"),
                                    F.floor(F.abs(F.sin("id") + F.cos(F.col("id") * 3)) * 1.4).cast("double").alias("label"))
    ready, trainer = forest.with_vector(rows), forest.classifier(weight_col=None).setNumTrees(3)
    shallow, deep = trainer.fit_depths(ready, (2, 6))
    alone = trainer.setMaxDepth(2).fit(ready)
    assert (shallow.getMaxDepth(), deep.getMaxDepth()) == (2, 6)
    assert shallow.toDebugString.split("\n")[1:] == alone.toDebugString.split("\n")[1:] != deep.toDebugString.split("\n")[1:]


def test_forests_can_be_trained_side_by_side(spark):
    rows = spark.range(600).select("id", F.array(F.sin("id")).alias("features"), F.sin("id").alias("label"))
    assert all(score > 0.8 for _, _, score in forest.cross_validate(rows, "regression", "id", 2))


def test_tried_forests_do_as_trained_ones(spark):
    noise = F.sin(F.col("id") * 12.9898)
    label = F.when(F.col("id") % 3 == 0, 2.0).otherwise((noise > 0.2).cast("double"))
    rows = spark.range(4000).select(F.array(noise, F.cos(F.col("id") * 7), (F.col("id") % 3 == 0).cast("double")).alias("features"),
                                    label.alias("label"), (F.col("id") % 4 + 1).alias("fold")).cache()
    whole, without = try_forests(forest.classifier(None).setNumTrees(7), rows, [Trial(2), Trial(2, (2,))], (2, 6))
    learned = forest.with_vector(forest.balanced_weights(rows.where("fold != 2")))
    held = forest.with_vector(rows.where("fold = 2"))
    assert whole[1].n == 1000 and whole[1].right / 1000 > 0.97 > without[1].right / 1000
    model = forest.classifier().setNumTrees(7).fit(learned)
    assert abs(forest.accuracy(model.transform(held)) - whole[1].right / 1000) < 0.02
    numbers = rows.withColumn("label", 1000 + 5 * F.col("features")[0])
    (found,), (blind,) = try_forests(forest.regressor().setNumTrees(7), numbers, [Trial(2), Trial(2, (0,))])
    model = forest.regressor().setNumTrees(7).fit(forest.with_vector(numbers.where("fold != 2")))
    assert abs(forest.r2_score(model.transform(forest.with_vector(numbers.where("fold = 2")))) - 1 + found.errors / found.spread) < 0.01
    assert found.errors < 0.05 * found.spread < blind.errors


def test_all_folds_are_trained_in_the_passes_of_one_forest(spark):
    rows = spark.range(900).select("id", F.array(F.sin("id")).alias("features"), F.sin("id").alias("label"))

    def jobs(name: str, work) -> int:
        spark.sparkContext.setJobGroup(name, name)
        work()
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(name))

    folds = rows.withColumn("fold", F.col("id") % 5 + 1).cache()
    few, many = (jobs(f"folds-{n}", lambda: try_forests(forest.regressor().setNumTrees(2), folds, [Trial(k) for k in range(1, n + 1)])) for n in (1, 5))
    assert 0 < many <= few + 6  # levels may differ a little, a training for each fold would take several times the jobs


def test_whole_trees_are_those_grown_level_by_level(spark, monkeypatch):
    noise = F.sin(F.col("id") * 12.9898)
    rows = spark.range(3000).select(
        F.array(noise, F.cos(F.col("id") * 7), *[(F.col("id") % 5 == i).cast("double") for i in range(4)]).alias("features"),
        F.floor(F.abs(noise + F.cos(F.col("id") * 7)) + (F.col("id") % 5 == 2).cast("int")).cast("double").alias("label"))
    ready = forest.with_vector(rows).cache()

    def trained(trainer, depth: int, few: int) -> tuple:
        monkeypatch.setattr(forest_training, "ROWS_FOR_WHOLE_TREES", few)
        name = f"{type(trainer).__name__}-{depth}-{few}"
        spark.sparkContext.setJobGroup(name, name)
        model = trainer.setNumTrees(3).setMaxDepth(depth).fit(ready)
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return model, len(spark.sparkContext.statusTracker().getJobIdsForGroup(name))

    (whole, jobs), (by_level, _), (_, shallow_jobs) = (trained(forest.classifier(None), *how) for how in ((7, 3000), (7, 2999), (2, 3000)))
    assert jobs <= shallow_jobs + 2  # five more levels take no further passes
    assert whole.toDebugString.split("\n")[1:] == by_level.toDebugString.split("\n")[1:]
    found, expected = (forest.r2_score(trained(forest.regressor(), 7, few)[0].transform(ready)) for few in (3000, 2999))
    assert abs(found - expected) < 1e-4  # sums in another order may settle a tie otherwise
