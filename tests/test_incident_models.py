"""What the severity forest's jobs promise: scores of every incident, a repeatable sample, ranked and summed SHAP values."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from statistics import mean, variance

import pytest

from tablelens.operators import forest
from tablelens.plans import incident_models, incident_quality
from tablelens.plans.incident_profile import NUMERIC, STRING_COLUMNS, incidents


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_every_incident_is_scored(spark, small):
    rows = incident_models.score_new_incidents(spark, small).collect()
    model = incident_models.severity_model(spark, small)
    assert len(rows) == len({r.incident_id for r in rows}) == incidents(spark, small).select("incident_id").distinct().count()
    scored = {r.incident_id: r for r in rows if r.predicted_label is not None}
    classes = model.fitted.classes
    assert all(r.predicted_label in classes and 1 / len(classes) - 1e-9 <= r.probability <= 1 for r in scored.values())
    known = incident_models.predictions(spark, model).collect()  # as predicted when the model was trained
    assert known and all(scored[r.incident_id].predicted_label == classes[int(r.prediction)] for r in known)


def test_no_unused_text_is_carried_along(spark, small, monkeypatch):
    """Scoring reads only texts with indicators; training keeps its incidents by column, where passes skip the long ones."""
    trained, used, find = incident_models.severity_model(spark, small), [], incident_models.current_incidents
    monkeypatch.setattr(incident_models, "current_incidents", lambda *a, **k: used.append(find(*a, **k)) or used[-1])
    incident_models.score_new_incidents(spark, small)
    sources = set(incident_models.source_columns(trained.fitted, incident_models.SEVERITY_NUMERIC))
    assert set(used[0].columns) == sources | {"incident_id", "received_at"} and "description" not in sources
    stored = spark.read.parquet(os.path.join(trained.path, "current"))
    assert stored.count() >= trained.rows.count() and "description" in stored.columns


def test_sampled_rows(spark, small):
    test = incident_models.severity_model(spark, small).test.select("incident_id")
    drawn = incident_models.sample_rows(spark, small)
    assert drawn.distinct().count() == min(500, test.count()) and drawn.exceptAll(test).isEmpty()
    again = incident_models._sample(test.repartition(7)).select("incident_id")
    assert again.exceptAll(drawn).isEmpty() and drawn.exceptAll(again).isEmpty()


def test_shap_ranking_and_bands(spark, small):
    drawn = incident_models.sample_rows(spark, small)
    values = incident_models.explain_severity_model(spark, small).join(drawn, "incident_id").collect()
    sums = defaultdict(list)
    for r in values:
        sums[r.feature].append(abs(r.shap))
    ranked = sorted(((mean(x), name) for name, x in sums.items()), key=lambda x: (-round(x[0], 4), x[1]))[:10]
    got = incident_models.shap_importance(spark, small).orderBy("rank").collect()
    assert {r.method for r in got} == {"shap"} and [r.rank for r in got] == list(range(1, len(ranked) + 1))
    assert [r.mean_abs_shap for r in got] == pytest.approx([x for x, _ in ranked], abs=1.01e-4)
    bands, n = Counter(), drawn.count()
    for r in incident_models.shap_summary(spark, small).collect():
        assert 1 <= r.band <= 10 and r.q10 <= r.q50 <= r.q90
        bands[r.feature] += r.n
    assert set(bands.values()) == {n} and set(bands) == set(sums)


def test_recurring_incidents_differ(spark, data_root):
    tables = os.path.join(data_root, "odd")
    latest = {}
    for r in incidents(spark, tables).collect():
        if r.incident_id not in latest or r.received_at > latest[r.incident_id].received_at:
            latest[r.incident_id] = r
    rows = [r for r in latest.values() if r.is_recurring is not None]
    want = {}
    for name in NUMERIC:
        a, b = ([float(r[name]) for r in rows if r.is_recurring == x and r[name] is not None and r[name] == r[name]] for x in (False, True))
        want[name] = (mean(a) - mean(b)) / (variance(a) / len(a) + variance(b) / len(b)) ** 0.5
    for name in STRING_COLUMNS:
        cells = Counter((r[name], r.is_recurring) for r in rows if r[name] is not None)
        value, group = Counter(), Counter()
        for (v, g), n in cells.items():
            value[v] += n
            group[g] += n
        less = 0.5 if (len(value) - 1) * (len(group) - 1) == 1 else 0
        expected = {(v, g): value[v] * group[g] / group.total() for v in value for g in group}
        want[name] = sum(max(abs(cells[x] - e) - less, 0) ** 2 / e for x, e in expected.items())
    got = {r.feature: r for r in incident_quality.test_recurring_incidents(spark, tables).collect()}
    assert {name: r.statistic for name, r in got.items()} == pytest.approx(want, rel=1e-6, abs=1e-4)
    assert all(r.test == ("t-test" if name in NUMERIC else "chi-square") and r.dof > 0 for name, r in got.items())
