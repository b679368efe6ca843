"""Cleaning steps on small hand-made tables, both sides of every threshold."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from tablelens.operators import audit, cleaning, modeling, pipeline


def test_number_pattern(spark):
    good = ["1", "1e3", "inf", " 2", "-3.5", ".5", "+7.", "Infinity", "1E-2"]
    bad = ["1,000", "1d", "1f", "0x10", "$5", "NaN", "", "abc"]
    df = spark.createDataFrame([(v,) for v in good + bad], "v string")
    got = [r[0] for r in df.select(cleaning.parses_as_number(F.col("v"))).collect()]
    assert got == [True] * len(good) + [False] * len(bad)


def test_eighty_percent_rule_is_strict(spark):
    exactly = [("1",)] * 8 + [("x",)] * 2
    above = [("1",)] * 9 + [("x",)] * 1
    df = spark.createDataFrame([(a[0], b[0]) for a, b in zip(exactly, above)], "edge string, over string")
    rates = {r["column_name"]: r["converted"] for r in cleaning.numeric_parse_rates(df, ["edge", "over"]).collect()}
    assert rates == {"edge": False, "over": True}


def test_dates_pick_best_format_and_reject_impossible(spark):
    values = ["2020-01-31", "2020-02-30", "01/31/2020", "2021-12-01", None, "junk"]
    df = spark.createDataFrame([(v,) for v in values], "hire_date string")
    r = cleaning.date_parse_rates(df, ["hire_date"]).first()
    assert r["best_format"] == "yyyy-MM-dd" and r["n_present"] == 5 and r["n_parsed"] == 2
    out = cleaning.coerce_datetime(df, ["hire_date"], rates=[{"column_name": "hire_date", "best_format": "yyyy-MM-dd",
                                                              "converted": True, "n_present": 5, "n_parsed": 2}]).df
    assert out.collect()[0][0] == datetime.datetime(2020, 1, 31)


def test_mode_tie_takes_smallest(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), (None,)], "k string")
    step = cleaning.impute_mode(df, ["k"])
    assert [r[0] for r in step.df.collect()][-1] == "a"
    assert step.report.first()["cells"] == 1


def test_all_missing_columns(spark):
    df = spark.createDataFrame([(None, None), (None, None)], "n double, t string")
    med = cleaning.impute_median(df, ["n"])
    assert [r[0] for r in med.df.collect()] == [None, None]
    assert med.report.first()["cells"] == 0
    mode = cleaning.impute_mode(df, ["t"])
    assert [r[1] for r in mode.df.collect()] == ["Unknown", "Unknown"]


def test_ten_versus_eleven_distinct_values(spark):
    ten = list(range(10)) + [1000]
    df = spark.createDataFrame([(float(i), float(j)) for i, j in zip(ten[:10] + [9], ten)], "ten double, eleven double")
    fences = cleaning.iqr_fences(df, ["ten", "eleven"])
    assert "ten" not in fences and "eleven" in fences
    capped = cleaning.cap_outliers(df, ["ten", "eleven"], fence_map=fences)
    assert max(r["eleven"] for r in capped.df.collect()) == pytest.approx(fences["eleven"][1])
    assert capped.report.first()["cells"] == 1


def test_value_on_a_fence_is_kept(spark):
    df = spark.createDataFrame([(float(v),) for v in range(12)], "x double")
    lo, hi = cleaning.iqr_fences(df, ["x"])["x"]
    on_fence = spark.createDataFrame([(lo,), (hi,)], "x double")
    assert cleaning.cap_outliers(on_fence, ["x"], fence_map={"x": (lo, hi)}).report.count() == 0


def test_clamp_age_counts_two_fixes(spark):
    df = spark.createDataFrame([(-130,), (-5,), (200,), (30,), (None,)], "age bigint")
    value, fixes = cleaning.clamp_age_column(F.col("age"))
    rows = df.select(value.alias("a"), fixes.alias("f")).collect()
    assert [(r["a"], r["f"]) for r in rows[:4]] == [(120, 2), (5, 1), (120, 1), (30, 0)]


def test_age_rule_is_a_whole_word(spark):
    df = spark.createDataFrame([(-1, 200, -3)], "page_id bigint, reporter_age bigint, item_count bigint")
    found = {r["column_name"]: r["issue"] for r in audit.domain_violations(df).collect()}
    assert found == {"reporter_age": "unrealistic_age_values", "item_count": "negative_values_found"}


def test_clean_chain_order_and_report(spark):
    # Made-up employee rows with a duplicate that only appears after imputation.
    rows = [(1, 30, "x", 10.0), (1, None, "x", 10.0), (2, -40, None, 20.0), (3, 30, "y", float("nan")),
            (4, 35, "y", 12.0)]
    df = spark.createDataFrame(rows, "id bigint, age bigint, team string, income double")
    out = pipeline.clean(df, keep=["id"])
    steps = {(r["step"], r["column_name"], r["method"]): r["cells"] for r in out.report.collect()}
    assert steps[("impute", "age", "median")] == 1
    assert steps[("dedupe", None, "drop_duplicates")] == 1
    assert steps[("fix", "age", "abs")] == 1
    assert out.rows_before == 5 and out.rows_after == 4
    assert out.df.where(F.col("age") < 0).count() == 0


def test_high_cardinality_threshold(spark):
    df = spark.createDataFrame([(f"v{i}", f"w{i % 50}") for i in range(51)], "fifty_one string, fifty string")
    found = [r["column_name"] for r in modeling.high_cardinality_columns(df, ["fifty_one", "fifty"]).collect()]
    assert found == ["fifty_one"]


def test_identical_rows_are_found_by_fingerprint(spark, monkeypatch):
    from collections import Counter

    from tablelens.operators import audit, duplicates
    rows = [(i % 7 if i % 3 else None, (0.0, -0.0, float("nan"), 1.5)[i % 4], [None, "a"][: i % 3], (i % 5, None)) for i in range(400)]
    rows += [(1000 + i, None, None, None) for i in range(50)]
    df = spark.createDataFrame(rows, "a int, b double, c array<string>, _d struct<x int, y string>").repartition(5)
    key = lambda r: str((r[0], None if r[1] is None else abs(r[1]), r[2] and list(r[2]), r[3] and tuple(r[3])))
    want = Counter(map(key, rows))
    certain, _ = duplicates.split_repeated(df)
    assert certain.count() == sum(n == 1 for n in want.values()) and "hashpartitioning" not in certain._jdf.queryExecution().executedPlan().toString().split("BroadcastExchange")[0]
    for most in (duplicates.BROADCAST_PRINTS, 0):
        monkeypatch.setattr(duplicates, "BROADCAST_PRINTS", most)
        got = duplicates.distinct_rows(df)
        assert got.columns == df.columns and Counter(map(key, got.collect())) == Counter(want.keys())
        assert audit.duplicate_rows(df).first()[:2] == (450, 450 - len(want))
    assert audit.duplicate_rows(df.limit(0)).first()[:2] == (0, 0) and duplicates.distinct_rows(df.limit(0)).isEmpty()
