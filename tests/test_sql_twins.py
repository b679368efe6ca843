"""Every job that has SQL stating its result is compared with that SQL run by DuckDB.

Runs over the sf0.01 tables and over the small odd copy (nulls, repeated
rows and repeated keys).
"""

from __future__ import annotations

import importlib
import os

import pytest

from oracle import compare

MODULES = ["tablelens.plans.incident_profile", "tablelens.plans.incident_quality", "tablelens.plans.staff_profile",
           "tablelens.plans.staff_features", "tablelens.plans.model_scoring", "tablelens.plans.incident_state",
           "tablelens.plans.incident_series", "tablelens.plans.incident_training",
           "tablelens.streaming.jobs"]


def _twins():
    out = []
    for m in MODULES:
        mod = importlib.import_module(m)
        for attr in dir(mod):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                fn = getattr(mod, attr[:-4].lower(), None)
                if callable(fn):
                    out.append(pytest.param(fn, getattr(mod, attr), id=f"{m.rsplit('.', 1)[1]}.{fn.__name__}"))
    return out


@pytest.mark.parametrize("fn,sql", _twins())
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, fn, sql, folder):
    tables = os.path.join(data_root, folder)
    compare(fn(spark, tables), tables, sql)
