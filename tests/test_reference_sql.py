"""Each job with reference SQL returns exactly the rows the SQL states."""

from __future__ import annotations

import importlib

import pytest

from staylake.plans.sql import reference_sql
from tests.compare import duckdb_rows, rows_of

JOB_MODULES = ["contacts", "orders", "conversations", "staging", "marts", "reports", "ingestion",
               "history", "quality", "audit"]


def job(name: str):
    for mod in JOB_MODULES:
        m = importlib.import_module(f"staylake.plans.{mod}")
        if hasattr(m, name) and not name.startswith("_"):
            return getattr(m, name)
    raise KeyError(name)


@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_job_matches_reference_sql(spark, sf_small, name):
    expected = duckdb_rows(sf_small, reference_sql()[name])
    got = rows_of(job(name)(spark, sf_small).collect())
    assert len(got) == len(expected)
    mismatched = [(g, e) for g, e in zip(got, expected) if g != e]
    assert not mismatched, mismatched[:3]
