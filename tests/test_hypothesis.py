"""Test statistics against the textbook formulas, worked out in plain Python."""

from __future__ import annotations

import math
from statistics import mean, variance

import pytest

from tablelens.operators import hypothesis

GROUPS = {"a": [1.0, 2.0, 4.0, 9.0], "b": [3.0, 8.0, 9.0, 10.0, 15.0], "c": [2.0, 2.5]}


def _table(spark, groups: dict):
    rows = [(g, v) for g, values in groups.items() for v in values]
    return spark.createDataFrame([*rows, ("a", None), ("b", float("nan")), (None, 5.0)], "g string, x double")


def test_welch(spark):
    r = hypothesis.welch_ttest(_table(spark, GROUPS), "g", ["x"], "a", "b").first()
    a, b = GROUPS["a"], GROUPS["b"]
    sa, sb = variance(a) / len(a), variance(b) / len(b)
    assert r["t"] == pytest.approx((mean(a) - mean(b)) / math.sqrt(sa + sb), abs=1e-4)
    assert r["dof"] == pytest.approx((sa + sb) ** 2 / (sa ** 2 / (len(a) - 1) + sb ** 2 / (len(b) - 1)))
    assert 0.05 < r["p_value"] < 0.2 and not r["significant"]


def test_anova_leaves_out_groups_of_one(spark):
    r = hypothesis.anova(_table(spark, {**GROUPS, "d": [1000.0]}), "g", ["x"]).first()
    values = [v for g in GROUPS.values() for v in g]
    between = sum(len(g) * (mean(g) - mean(values)) ** 2 for g in GROUPS.values()) / (len(GROUPS) - 1)
    within = sum((len(g) - 1) * variance(g) for g in GROUPS.values()) / (len(values) - len(GROUPS))
    assert r["f_statistic"] == pytest.approx(between / within, abs=1e-4)
    assert (r["dof1"], r["dof2"]) == (2, 8)
    # With 2 degrees of freedom above, the upper tail has a closed form.
    assert r["p_value"] == pytest.approx((1 + 2 * between / within / 8) ** -4, abs=1e-6)


@pytest.mark.parametrize("counts,correction", [({("x", "p"): 12, ("x", "q"): 5, ("y", "p"): 3, ("y", "q"): 9}, 0.5),
                                               ({("x", "p"): 8, ("y", "q"): 7, ("z", "q"): 2, ("z", "p"): 4}, 0.0)])
def test_chi_square(spark, counts, correction):
    df = spark.createDataFrame([k for k, n in counts.items() for _ in range(n)] + [("x", None), (None, "p")],
                               "v string, cls string")
    total = sum(counts.values())
    row = {v: sum(n for k, n in counts.items() if k[0] == v) for v, _ in counts}
    column = {c: sum(n for k, n in counts.items() if k[1] == c) for _, c in counts}
    expected = sum(max(abs(counts.get((v, c), 0) - row[v] * column[c] / total) - correction, 0) ** 2
                   / (row[v] * column[c] / total) for v in row for c in column)
    r = hypothesis.chi_square(df, "cls", ["v"]).first()
    assert r["statistic"] == pytest.approx(expected, abs=1e-4) and r["dof"] == len(row) - 1
    p = math.erfc(math.sqrt(expected / 2)) if r["dof"] == 1 else math.exp(-expected / 2)
    assert r["p_value"] == pytest.approx(p, abs=1e-6)


def test_contingency_grid_leaves_out_missing_values_and_classes(spark):
    rows = [("x", "k", "p"), ("x", "k", "p"), ("y", "", "p"), ("x", None, "q"), (None, None, "r"), ("z", "k", None), ("y", "", "s")]
    df = spark.createDataFrame(rows, "v string, w string, cls string")
    got = hypothesis.contingency_counts(df, "cls", ["v", "w"]).select("feature", "value", "cls", "n", "value_n").collect()
    want = [("v", "x", "p", 2, 3), ("v", "x", "q", 1, 3), ("v", "x", "s", 0, 3), ("v", "y", "p", 1, 2), ("v", "y", "q", 0, 2), ("v", "y", "s", 1, 2),
            ("w", "", "p", 1, 2), ("w", "", "s", 1, 2), ("w", "k", "p", 2, 2), ("w", "k", "s", 0, 2)]
    assert sorted(map(tuple, got)) == want


def test_values_are_not_shuffled_for_joins(spark):
    """Texts may be as many as rows: counting them takes two shuffles, and the third is for the classes."""
    df = spark.range(100).selectExpr("cast(id as string) v", "id % 2 = 0 cls").checkpoint()
    plan = hypothesis.contingency_counts(df, "cls", ["v"], hypothesis.class_totals(df, "cls", ["v"]).checkpoint())._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") <= 3 and "SortMergeJoin" not in plan


def test_more_classes_than_values(spark):
    """Many classes: each its own expected count, none left out."""
    df = spark.range(20_002).selectExpr("cast(id % 10001 as string) cls", "if(id < 10001, 'x', 'y') v")
    r = hypothesis.chi_square(df, "cls", ["v"]).first()
    assert r["dof"] == 10_000 and r["statistic"] == pytest.approx(0, abs=1e-6) and r["p_value"] == pytest.approx(1)
