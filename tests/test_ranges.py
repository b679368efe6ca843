"""Positions, running totals and drift over sorted ranges, and a preparation that is loaded again."""

from __future__ import annotations

import datetime
import os
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tablelens.operators.drift import monthly_drift
from tablelens.operators.preparation import Preparation
from tablelens.operators.ranges import number_rows, running_totals, sorted_ranges
from tablelens.plans import incident_training
from tablelens.streaming.jobs import stream_impact_by_site_day


@pytest.fixture()
def many_ranges(spark):
    """Small tables are dealt into as many ranges as large ones."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(name, "false")
    yield
    spark.conf.unset(name)


def test_positions_with_a_frequent_value(spark, many_ranges):
    draw = random.Random(1)
    rows = [(draw.choice([5, 5, 5, draw.randint(0, 99), None]), i % 3) for i in range(4000)]
    df = spark.createDataFrame(rows, "x int, y int").repartition(7)
    got = sorted((r.position, r.x, r.y) for r in number_rows(df, ["x", "y"]).collect())
    order = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    assert got == [(i, *r) for i, r in enumerate(order, 1)]
    sizes = [r["count"] for r in sorted_ranges(df, ["x", "y"]).groupBy("_range").count().collect()]
    assert len(sizes) > 1 and max(sizes) < 0.5 * len(rows)
    assert number_rows(df.limit(0), ["x"]).isEmpty()


def test_running_totals_across_ranges(spark, many_ranges):
    draw = random.Random(2)
    rows = [(draw.choice(["a", "a", "a", "b"]), v, draw.randint(0, 9)) for v in range(3000)]
    got = running_totals(spark.createDataFrame(rows, "key string, v int, n int"), ["key"], "v", ["n"])
    want, total = set(), Counter()
    for key, v, n in rows:
        total[key] += n
        want.add((key, v, total[key]))
    assert got.columns == ["key", "v", "n"] and {tuple(r) for r in got.collect()} == want


def test_drift_is_the_largest_gap(spark, many_ranges):
    draw, rows = random.Random(3), []
    for month, n in ((1, 400), (2, 300), (3, 300), (5, 50), (6, 1)):
        for _ in range(n):
            x = draw.choice([0.0, -0.0, None, float("nan"), draw.gauss(month, 2)])
            rows.append((datetime.datetime(2024, month, draw.randint(1, 28)), x, 7 if month != 2 else None))
    rows.append((None, 1.0, 1))
    values = defaultdict(list)
    for at, x, _ in rows:
        if at and x is not None and x == x:
            values[at.month].append(x)
    share = lambda month, x: sum(v <= x for v in values[month]) / len(values[month])
    want = {m: max(abs(share(m, x) - share(m - 1, x)) for x in values[m] + values[m - 1]) for m in (2, 3, 6) if values[m]}
    got = monthly_drift(spark.createDataFrame(rows, "at timestamp_ntz, x double, same int"), "at", ["x", "same"]).collect()
    assert {r.month.month: round(r.ks, 12) for r in got if r.feature == "x"} == {m: round(k, 12) for m, k in want.items()}
    assert [(r.month.month, r.ks, r.n) for r in got if r.feature == "same"] == [(6, 0.0, 1)]


def test_a_loaded_preparation_treats_new_rows_alike(spark, tables, scratch_dir):
    table = incident_training.prepare_incident_training_table(spark, tables, scratch_dir)
    loaded = Preparation.load(spark, os.path.join(scratch_dir, "preparation"))
    names = loaded.indicator_names()
    assert table.where(F.size("indicators") != len(names)).isEmpty() and len(set(names)) == len(names)
    current = incident_training.latest_versions(
        incident_training.incidents(spark, tables), ["severity", *incident_training.NUMERIC, *incident_training.TEXTS]).where("severity is not null")
    again = incident_training.prepare_incidents(current, loaded)
    assert again.exceptAll(table).isEmpty() and table.exceptAll(again).isEmpty()
    new = current.limit(1).withColumns({"category": F.lit("never seen"), "status": F.lit(None).cast("string"), "repair_cost_text": F.lit(" 12 "),
                                        "reporter_age": F.lit(999), "duration_hours": F.lit(float("nan"))})
    row = incident_training.prepare_incidents(new, loaded).first()
    assert row.repair_cost == 12 and row.reporter_age <= 120 and row.duration_hours == abs(loaded.medians["duration_hours"])
    assert [n for n, x in zip(names, row.indicators) if x] == [f"status_{loaded.modes['status']}"]


def test_nothing_is_left_to_score_after_scoring_everything(spark, tables, scratch_dir):
    left = incident_training.find_unscored_incidents(spark, tables)
    incidents, scores = (spark.read.parquet(os.path.join(tables, f"{x}.parquet")) for x in ("incidents", "scored_rows"))
    now = left.select("model_id", "incident_id", F.col("received_at").alias("scored_at"))
    scores.select(now.columns).unionByName(now).write.parquet(f"{scratch_dir}/scored_rows.parquet")
    incidents.write.parquet(f"{scratch_dir}/incidents.parquet")
    assert not left.isEmpty() and incident_training.find_unscored_incidents(spark, scratch_dir).isEmpty()


def test_streamed_impact_leaves_out_nan(spark, scratch_dir):
    day = datetime.datetime(2024, 5, 1)
    rows = [(1, day, day, "a", float("nan")), (2, day, day, " A", 2.5), (3, day, day, "a", 1.0), (4, day, day, "b", float("nan")), (5, day, day, "b", None)]
    schema = "incident_id long, received_at timestamp_ntz, occurred_at timestamp_ntz, site_code string, Monetary_Impact double"
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch_dir}/incidents.parquet")
    got = stream_impact_by_site_day(spark, scratch_dir, f"{scratch_dir}/job").collect()
    assert sorted((r.site, r.n_incidents, r.total_impact) for r in got) == [("A", 3, 3.5), ("B", 2, None)]
