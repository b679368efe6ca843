"""Combined reports agree with the single reports they gather."""

from __future__ import annotations

from tablelens.plans import incident_profile, staff_pipeline


def test_quality_report_gathers_the_audit(spark, tables):
    report = {r["column_name"]: r for r in incident_profile.quality_report(spark, tables).collect()}
    missing = {r["column_name"]: r["n_missing"] for r in incident_profile.missing_values(spark, tables).collect()}
    distinct = {r["column_name"]: r["n_distinct"] for r in incident_profile.cardinality(spark, tables).collect()}
    outliers = {r["column_name"]: r["n_outliers"] for r in incident_profile.iqr_outliers(spark, tables).collect()}
    domain = {r["column_name"]: r["n_values"] for r in incident_profile.domain_violations(spark, tables).collect()}
    leaks = {r["column_name"]: r["leak"] for r in incident_profile.leakage_categorical(spark, tables).collect()}
    assert "incident_id" not in report and "tags" not in report
    for name, r in report.items():
        assert r["n_missing"] == missing.get(name, 0)
        assert r["n_distinct"] == distinct[name]
        assert r["outliers"] == outliers.get(name, 0)
        assert r["violations"] == domain.get(name, 0)
        assert r["leak"] == leaks.get(name, False)


def test_significant_features_brute_force(spark, tables):
    tests = staff_pipeline.test_staff_hypotheses(spark, tables).collect()
    got = {r["test"]: r for r in staff_pipeline.significant_features(spark, tables).collect()}
    for kind in {t["test"] for t in tests}:
        mine = sorted((t["p_value"], t["feature"]) for t in tests if t["test"] == kind and t["significant"])
        assert got[kind]["n_tests"] == sum(1 for t in tests if t["test"] == kind)
        assert got[kind]["n_significant"] == len(mine)
        assert sorted(got[kind]["features"]) == sorted(f for _, f in mine)


def test_smallest_pvalues_brute_force(spark, tables):
    tests = staff_pipeline.test_staff_hypotheses(spark, tables).collect()
    got = staff_pipeline.smallest_pvalues(spark, tables).collect()
    for kind in {t["test"] for t in tests}:
        mine = sorted(((t["p_value"] if t["p_value"] is not None else 2.0, t["feature"]) for t in tests
                       if t["test"] == kind))[:5]
        theirs = sorted((r["rank"], r["feature"]) for r in got if r["test"] == kind)
        assert [f for _, f in theirs] == [f for _, f in mine]
