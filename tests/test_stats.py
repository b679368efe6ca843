"""Quantiles, moments, correlations and p-values against closed forms and NumPy."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablelens.functions import distributions as dist
from tablelens.functions.stats import _exact_by_brackets, _exact_by_percentile, interpolated_quantiles, to_long
from tablelens.operators import explore


def test_fixed_moments(spark):
    df = spark.createDataFrame([(float(v),) for v in (1, 2, 3, 4, 10, 50)], "x double")
    r = explore.describe_numeric(df, ["x"]).first()
    assert r["q1"] == pytest.approx(2.25) and r["median"] == pytest.approx(3.5) and r["q3"] == pytest.approx(8.5)
    assert r["skewness"] == pytest.approx(2.306746, abs=1e-6)
    assert r["kurtosis"] == pytest.approx(5.405650, abs=1e-6)


def test_constant_and_tiny_columns(spark):
    df = spark.createDataFrame([(1.0, 5.0), (1.0, None), (1.0, None)], "c double, one double")
    rows = {r["column_name"]: r for r in explore.describe_numeric(df, ["c", "one"]).collect()}
    assert rows["c"]["skewness"] == 0.0 and rows["c"]["kurtosis"] == 0.0
    assert rows["one"]["n"] == 1 and rows["one"]["std"] is None and rows["one"]["skewness"] == 0.0


def test_nan_is_missing_and_names_with_dots(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (None,), (3.0,)], "`a.b c` double")
    r = explore.describe_numeric(df, ["a.b c"]).first()
    assert r["n"] == 2 and r["median"] == pytest.approx(2.0) and r["max"] == 3.0


@pytest.mark.parametrize("seed", [0, 1, 2])
def test_bracket_path_equals_numpy(spark, seed):
    rng = np.random.default_rng(seed)
    values = np.concatenate([rng.lognormal(size=3000), np.repeat(rng.normal(size=5), 200)])
    groups = rng.integers(0, 3, size=len(values))
    df = spark.createDataFrame([(int(g), float(v)) for g, v in zip(groups, values)], "g int, v double")
    probs = (0.1, 0.25, 0.5, 0.75, 0.99)
    got = {r["g"]: r for r in _exact_by_brackets(df, ["g"], "v", probs, 100, 40, 8).collect()}
    one_pass = {r["g"]: r for r in _exact_by_percentile(df, ["g"], "v", probs).collect()}
    for g in range(3):
        expected = np.quantile(values[groups == g], probs)
        for i, e in enumerate(expected):
            assert got[g][f"q{i}"] == pytest.approx(e, rel=1e-12)
            assert one_pass[g][f"q{i}"] == pytest.approx(e, rel=1e-12)


def test_null_group_key_is_its_own_group(spark):
    df = spark.createDataFrame([(None, 1.0), (None, 3.0), ("a", 10.0)], "g string, v double")
    got = {r["g"]: r["q1"] for r in _exact_by_brackets(df, ["g"], "v", (0.25, 0.5), 100, 1, 4).collect()}
    assert got == {None: 2.0, "a": 10.0}


def test_interpolated_quantiles_long_form(spark):
    df = spark.createDataFrame([(float(i), float(i * i)) for i in range(1, 11)], "a double, b double")
    q = {r["column_name"]: r for r in interpolated_quantiles(to_long(df, ["a", "b"]), ["column_name"]).collect()}
    assert q["a"]["q0"] == pytest.approx(np.quantile(np.arange(1, 11), 0.25))
    assert q["b"]["q2"] == pytest.approx(np.quantile(np.arange(1, 11) ** 2, 0.75))


def test_correlation_of_constant_side_is_null(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 2.0), (3.0, 2.0)], "x double, y double")
    r = explore.correlation_matrix(df, ["x", "y"]).first()
    assert r["n_pairs"] == 3 and r["r"] is None


@pytest.mark.parametrize("t", [0.3, 1.7, 12.0])
def test_t_one_dof(t):
    assert dist.t_two_sided(t, 1) == pytest.approx(1 - 2 * math.atan(abs(t)) / math.pi, rel=1e-10)


@pytest.mark.parametrize("f,d", [(3.3972, 7), (0.5, 30), (10.0, 3)])
def test_f_two_dof(f, d):
    assert dist.f_upper(f, 2, d) == pytest.approx((1 + 2 * f / d) ** (-d / 2), rel=1e-10)


@pytest.mark.parametrize("x", [0.1, 3.84, 20.0])
def test_chi_square_one_and_two_dof(x):
    assert dist.chi2_upper(x, 1) == pytest.approx(math.erfc(math.sqrt(x / 2)), rel=1e-9)
    assert dist.chi2_upper(x, 2) == pytest.approx(math.exp(-x / 2), rel=1e-10)


def test_pvalue_udfs_run_in_spark(spark):
    df = spark.createDataFrame([(1.7, 1.0, 3.0, 2.0, 7.0)], "t double, d double, f double, d1 double, d2 double")
    r = df.select(dist.t_pvalue("t", "d").alias("t"), dist.f_pvalue("f", "d1", "d2").alias("f"),
                  dist.chi2_pvalue("f", "d1").alias("c")).first()
    assert r["t"] == pytest.approx(dist.t_two_sided(1.7, 1.0))
    assert r["c"] == pytest.approx(math.exp(-1.5))


def test_skew_label_edges(spark):
    df = spark.createDataFrame([(1.01,), (0.5,), (0.51,), (-0.51,), (-0.5,)], "s double")
    labels = [r[0] for r in df.select(explore.skew_label(F.col("s"))).collect()]
    assert labels == ["highly right-skewed", "normal", "right-skewed", "left-skewed", "normal"]
