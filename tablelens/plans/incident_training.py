"""Tables between the incident feed and its models: rows ready for training, and rows still to be scored."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.operators.preparation import Preparation, finite_number
from tablelens.plans.incident_profile import NUMERIC, TARGET_CLASSES, incidents
from tablelens.session import run_dir
from tablelens.sources.tables import read_table

TEXTS = ["category", "status", "is_recurring", "repair_cost_text"]
ENCODED = ["category", "status"]
_NEVER_NEGATIVE = ["duration_hours", "affected_count", "reporter_age"]
OLDEST = 120


def latest_versions(df: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of each incident's report that arrived last."""
    last = F.max_by(F.struct(*columns), "received_at").alias("last")
    return df.groupBy("incident_id").agg(last).select("incident_id", "last.*")


def prepare_incidents(df: DataFrame, preparation: Preparation) -> DataFrame:
    """Incidents as a fitted preparation makes them; those whose repair cost is no number are left out.

    Works alike on the rows it was fitted to and on new ones.
    """
    clipped = preparation.clip(preparation.fill(df, NUMERIC)).withColumns(
        {"repair_cost": finite_number(F.col("repair_cost_text")), "indicators": preparation.indicators()})
    fixed = clipped.withColumns({n: F.abs(n) for n in _NEVER_NEGATIVE}).withColumn("reporter_age", F.least("reporter_age", F.lit(float(OLDEST))))
    return fixed.where("repair_cost is not null").select("incident_id", TARGET_CLASSES, *NUMERIC, "repair_cost", "is_recurring", "indicators")


def prepare_incident_training_table(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Current incidents with a severity, ready to train on: gaps filled, outliers clipped, categories as indicators.

    The table is written to ``table`` and what was fitted, the indicators' names included, to ``preparation`` in
    ``out_dir``, which is a new folder of the run unless given.  ``Preparation.load`` and ``prepare_incidents`` then treat
    new incidents alike.
    """
    out_dir = out_dir or run_dir(spark, "prepare_incident_training_table", tables_dir)
    current = latest_versions(incidents(spark, tables_dir), [TARGET_CLASSES, *NUMERIC, *TEXTS]).where(F.col(TARGET_CLASSES).isNotNull()).checkpoint()
    preparation = Preparation.fit(current, NUMERIC, TEXTS, ENCODED)
    preparation.save(spark, os.path.join(out_dir, "preparation"))
    table = prepare_incidents(current, preparation)
    table.write.parquet(os.path.join(out_dir, "table"))
    return spark.read.schema(table.schema).parquet(os.path.join(out_dir, "table"))


def _filled(c: str) -> str:
    number = f"CASE WHEN CAST({c} AS VARCHAR) = 'nan' THEN NULL ELSE CAST({c} AS DOUBLE) END"
    return f"coalesce({number}, (SELECT quantile_cont({number}, 0.5) FROM r)) AS {c}"


def _mode(c: str) -> str:
    return f"coalesce({c}, (SELECT {c} FROM r WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1)) AS {c}"


def _clipped(c: str) -> str:
    q = lambda p: f"quantile_cont({c}, {p})"
    low, high = (f"(SELECT CASE WHEN count(DISTINCT {c}) > 10 THEN {q(a)} {sign} 1.5 * ({q(0.75)} - {q(0.25)}) END FROM f)" for a, sign in ((0.25, "-"), (0.75, "+")))
    value = f"least(greatest({c}, coalesce({low}, {c})), coalesce({high}, {c}))"
    value = f"abs({value})" if c in _NEVER_NEGATIVE else value
    return f"least({value}, {OLDEST}) AS {c}" if c == "reporter_age" else f"{value} AS {c}"


PREPARE_INCIDENT_TRAINING_TABLE_SQL = f"""
WITH v AS (SELECT * FROM incidents QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY received_at DESC) = 1),
r AS MATERIALIZED (SELECT * FROM v WHERE severity IS NOT NULL),
f AS MATERIALIZED (SELECT incident_id, severity, {', '.join(map(_filled, NUMERIC))}, {', '.join(map(_mode, TEXTS))} FROM r),
c AS (SELECT list(DISTINCT category ORDER BY category) AS categories, list(DISTINCT status ORDER BY status) AS statuses FROM f)
SELECT incident_id, severity, {', '.join(map(_clipped, NUMERIC))}, CAST(trim(repair_cost_text) AS DOUBLE) AS repair_cost, is_recurring,
       list_concat(list_transform(categories, lambda x: CAST(x = category AS INTEGER)), list_transform(statuses, lambda x: CAST(x = status AS INTEGER)))
       AS indicators
FROM f, c WHERE regexp_full_match(trim(repair_cost_text), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
"""


def find_unscored_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per model, the incidents that are new to it or were revised after its last score.

    An incident carries its last score by each model, so only the models it lacks become rows.  The models' names are
    gathered to build that comparison; there are few of them.
    """
    latest = incidents(spark, tables_dir).groupBy("incident_id").agg(F.max("received_at").alias("received_at"))
    scored = read_table(spark, tables_dir, "scored_rows").select("model_id", "incident_id", "scored_at")
    models = F.array(*[F.lit(r[0]) for r in scored.select("model_id").distinct().orderBy("model_id").collect()]).cast("array<string>")
    last = (scored.groupBy("incident_id", "model_id").agg(F.max("scored_at").alias("at"))
            .groupBy("incident_id").agg(F.map_from_entries(F.collect_list(F.struct("model_id", "at"))).alias("last")))
    done = lambda model: F.coalesce(F.try_element_at("last", model) >= F.col("received_at"), F.lit(False))
    missing = latest.join(last, "incident_id", "left").withColumn("model_id", F.explode(F.filter(models, lambda model: ~done(model))))
    scored_at = F.try_element_at("last", F.col("model_id"))
    return missing.select("model_id", "incident_id", "received_at", scored_at.alias("last_scored_at"),
                          F.when(scored_at.isNull(), "new").otherwise("revised").alias("reason"))


FIND_UNSCORED_INCIDENTS_SQL = """
WITH i AS (SELECT incident_id, max(received_at) AS received_at FROM incidents GROUP BY incident_id),
s AS (SELECT model_id, incident_id, max(scored_at) AS last_scored_at FROM scored_rows GROUP BY ALL),
m AS (SELECT DISTINCT model_id FROM scored_rows)
SELECT m.model_id, i.incident_id, i.received_at, s.last_scored_at, CASE WHEN s.last_scored_at IS NULL THEN 'new' ELSE 'revised' END AS reason
FROM i CROSS JOIN m LEFT JOIN s ON s.model_id = m.model_id AND s.incident_id = i.incident_id
WHERE s.last_scored_at IS NULL OR s.last_scored_at < i.received_at
"""
