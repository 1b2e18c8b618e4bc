"""Plan checks: jobs stay in the JVM and never build cartesian products."""

from __future__ import annotations

import importlib
import inspect

import pytest

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
             "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")
JOB_MODULES = ["contacts", "orders", "conversations", "staging", "marts", "reports", "ingestion",
               "history", "quality", "audit"]


def jobs():
    out = []
    for mod in JOB_MODULES:
        m = importlib.import_module(f"staylake.plans.{mod}")
        for name, fn in inspect.getmembers(m, inspect.isfunction):
            if not name.startswith("_") and fn.__module__ == m.__name__ and list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]:
                out.append((mod, name))
    return out


@pytest.mark.parametrize("mod,name", jobs())
def test_plan_has_no_python_or_cartesian_operators(spark, sf_tiny, mod, name):
    fn = getattr(importlib.import_module(f"staylake.plans.{mod}"), name)
    df = fn(spark, sf_tiny)
    plan = df._jdf.queryExecution().executedPlan().toString()
    found = [op for op in FORBIDDEN if op in plan]
    assert not found, found
