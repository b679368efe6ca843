"""The full analysis of one requested upload, on small made-up tables."""

from __future__ import annotations

import datetime
import os

import pyarrow as pa
import pyarrow.parquet as pq

from tablelens.plans import analysis
from tablelens.session import job_dir


def _write_tables(folder: str, target: str = "performance_score") -> None:
    # Made-up employee upload with a planted signal: the score follows experience.
    lines = ["age,income,education,experience,department,performance_score,senior"]
    for i in range(120):
        exp = i % 30
        score = "Good" if exp > 15 else ("Average" if exp > 5 else "Poor")
        edu = ["Bachelor", "Master", "PhD", "NA"][i % 4]
        lines.append(f"{22 + exp},{30000 + 1500 * exp + (i % 7) * 100},{edu},{exp}.0,Dept{i % 3},{score},{'yes' if exp > 15 else 'no'}")
    body = ("\n".join(lines) + "\n").encode()
    now = datetime.datetime(2025, 1, 1)
    pq.write_table(pa.table({"upload_id": [1, 2], "file_name": ["staff.csv", "broken.xls"],
                             "uploaded_at": [now, now], "size_bytes": [len(body), 3],
                             "body": [body, b"\x00\x01\x02"]}), os.path.join(folder, "uploads.parquet"))
    pq.write_table(pa.table({"request_id": [10, 10, 11], "submitted_at": [now, now, now], "upload_id": [1, 1, 2],
                             "target_column": [target, target, "x"],
                             "drop_columns": [["department", "unknown"], ["department", "unknown"], None]}),
                   os.path.join(folder, "analysis_requests.parquet"))
    plan_type = pa.struct([("column", pa.string()), ("bins", pa.list_(pa.float64())), ("labels", pa.list_(pa.string()))])
    pq.write_table(pa.table({
        "plan_id": pa.array([100], pa.int64()), "request_id": pa.array([10], pa.int64()),
        "proposed_at": [now], "source": ["suggested"],
        "log_transforms": pa.array([["income"]], pa.list_(pa.string())),
        "polynomial": pa.array([["age"]], pa.list_(pa.string())),
        "interactions": pa.array([[["age", "experience"]]], pa.list_(pa.list_(pa.string()))),
        "binning": pa.array([[{"column": "age", "bins": [0.0, 30.0, 100.0], "labels": ["young", "old"]}]],
                            pa.list_(plan_type))}), os.path.join(folder, "feature_plans.parquet"))


def test_every_stage_runs_and_counts_round_trip(spark, scratch_dir):
    _write_tables(scratch_dir)
    out = {(r["stage"], r["report"]): r for r in analysis.analyze_request(spark, scratch_dir).collect()}
    assert all(r["status"] == "ok" for r in out.values()), [r for r in out.values() if r["status"] != "ok"]
    assert out[("ingest", "raw")]["n_rows"] == 120
    stages = {s for s, _ in out}
    assert {"audit", "clean", "explore", "features", "model", "attribute", "test"} <= stages
    assert out[("features", "features")]["n_rows"] == 4


def _report(spark, folder: str, name: str) -> list:
    return spark.read.json(os.path.join(job_dir(spark, "analyze_dataset", folder), name)).collect()


def test_numeric_target_reports_planted_leak(spark, scratch_dir):
    _write_tables(scratch_dir, "experience")
    out = analysis.analyze_request(spark, scratch_dir).collect()
    assert all(r["status"] == "ok" for r in out), [r for r in out if r["status"] != "ok"]
    leaks = {r["column_name"] for r in _report(spark, scratch_dir, "quality_audit") if r["leak"]}
    assert leaks == {"age", "income"}  # both are made from experience
    assert _report(spark, scratch_dir, "target_correlations")
