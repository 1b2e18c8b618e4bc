"""Lasting tables: merges, runs that continue from each other, and runs that fail."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime, timezone

import pytest
from staylake.plans import loads
from staylake.sources.tables import read_table

SCHEMA = "uid string, part string, value string, _load_id string"


def replayed(rows: list[dict], keys: tuple[str, ...]) -> tuple[dict, dict]:
    """The table after all loads ran one by one, and the counts by month."""
    table, months = {}, {}
    for load in sorted({r["_load_id"] for r in rows}):
        month = datetime.fromtimestamp(int(load.split(".")[0]), timezone.utc).date().replace(day=1)
        counts = months.setdefault(month, Counter())
        counts["loads"] += 1
        batch = {tuple(r[k] for k in keys): r for r in rows if r["_load_id"] == load}
        for key, row in batch.items():
            old = table.get(key)
            same = old and all(old[c] == row[c] for c in row if c not in ("_load_id", "_loaded_at"))
            counts["inserted" if old is None else "unchanged" if same else "changed"] += 1
            table[key] = row
        counts["table_rows"] = len(table)
    return table, months


def made_up_loads(seed: int, n: int = 120) -> list[tuple]:
    """Rows of a few keys, nulls included, over loads of several months."""
    draw = random.Random(seed)
    return [(draw.choice(["a", "b", "c", None]), draw.choice(["x", None]), draw.choice(["1", "2", None]),
             f"{1_700_000_000 + 900_000 * draw.randrange(12)}.{draw.randrange(3)}00000") for _ in range(n)]


def test_employees_of_earlier_runs_stay(spark, sf_tiny, tmp_path, monkeypatch):
    before = {r.uid for r in loads.biweekly_load(spark, sf_tiny, str(tmp_path)).collect()}
    responses = read_table(spark, sf_tiny, "api_responses").filter("endpoint <> 'employees'")
    monkeypatch.setattr(loads, "read_responses", lambda *_: responses)
    assert {r.uid for r in loads.biweekly_load(spark, sf_tiny, str(tmp_path)).collect()} == before
