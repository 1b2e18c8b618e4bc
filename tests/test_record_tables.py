"""Records as typed tables, and the repair of all leads, against plain Python."""

from __future__ import annotations

import json
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from staylake.operators import record_tables
from staylake.plans import ingestion, loads
from staylake.sources.api import SELECTORS, read_responses
from staylake.sources.tables import read_table


def snake(name: str) -> str:
    return re.sub("([a-z0-9])([A-Z])", r"\1_\2", name).lower()


def records_of(endpoint: str, body: str) -> list:
    path, kind = SELECTORS[endpoint]
    whole = json.loads(body, parse_float=lambda text: ("double", text))
    if kind == "root":
        return [whole]
    if kind == "lead":
        return [whole["lead"] if "lead" in whole else whole]
    for name in path.split("."):
        whole = whole.get(name) if isinstance(whole, dict) else None
    return (whole or []) if kind == "array" else [whole] if whole else []


def take_apart(found, table, row, path, value):
    if isinstance(value, dict):
        for key, inner in value.items():
            take_apart(found, table, row, f"{path}__{snake(key)}" if path else snake(key), inner)
    elif isinstance(value, list):
        child = f"{table}__{path}" if path else table
        for i, inner in enumerate(value):
            take_apart(found, child, (row, path, i), "", inner)
    elif value is not None:
        kind = {bool: "boolean", int: "bigint", tuple: "double", str: "string"}[type(value)]
        found[table, path or "value"].append((row, kind))


def columns_of(responses) -> set[tuple]:
    found = defaultdict(list)
    for r in responses:
        if r.status == 200 and r.body is not None and r.endpoint in SELECTORS:
            for i, record in enumerate(records_of(r.endpoint, r.body)):
                take_apart(found, r.endpoint, (r.response_id, i), "", record)
    out = set()
    for (table, column), values in found.items():
        kinds = {kind for _, kind in values}
        kind = kinds.pop() if len(kinds) == 1 else "double" if kinds == {"bigint", "double"} else "string"
        out.add((table, column, kind, len({row for row, _ in values})))
    return out


def test_landed_record_tables(spark, sf_small, tmp_path):
    got = ingestion.landed_record_tables(spark, sf_small, folder=str(tmp_path)).collect()
    assert {tuple(r) for r in got} == columns_of(read_responses(spark, sf_small).collect())
    leads = spark.read.parquet(f"{tmp_path}/threads__participants")
    parents = spark.read.parquet(f"{tmp_path}/threads")
    assert leads.join(parents, leads["_parent_key"] == parents["_row_key"], "left_anti").count() == 0
    assert dict(spark.read.parquet(f"{tmp_path}/orders").dtypes)["total_amount"] in ("bigint", "double")


def test_odd_shapes(spark):
    """Made-up records: lists in lists, mixed kinds, empty values and a nesting limit."""
    bodies = ['{"leads": [{"uid": 1, "aB": {"C1d": [1, [2, 3], {"x": null}], "e": {}}, "f": []}, {"uid": "x", "aB": true}, 7]}',
              '{"leads": [{"newField": 1.5, "n": 1}, {"newField": 2, "n": 2.0, "AIRBNB": false}]}', "no json", '{"leads": null}']
    responses = spark.createDataFrame([(i, "leads", 200, b) for i, b in enumerate(bodies)], "response_id long, endpoint string, status int, body string")
    got = {tuple(r) for r in record_tables.columns_of(record_tables.values_of(responses)).collect()}
    assert got == columns_of([r for r in responses.collect() if r.body.startswith("{")])
    shallow = record_tables.values_of(responses, {"leads": 1}).filter("column_name = 'a_b__c1d'").collect()
    assert [(r.table_name, json.loads(r.value)) for r in shallow] == [("leads", [1, [2, 3], {"x": None}])]


def outcome_of(lead, details: dict) -> str | None:
    assignee = json.loads(lead.assignee) if lead.assignee else None
    if not isinstance(assignee, dict) or assignee.get("uid") is not None:
        return None
    if lead.uid not in details:
        return "no_detail"
    assignee = details[lead.uid].get("assignee", assignee)
    return "unassigned" if assignee is None else "repaired" if assignee.get("uid") is not None else "still_incomplete"


@pytest.mark.parametrize("text, name", [("leadUid", "lead_uid"), ("AIRBNB", "airbnb"), ("room1Name", "room1_name"), ("aBC", "a_bc")])
def test_column_names(spark, text, name):
    assert spark.range(1).select(record_tables.column_name(F.lit(text))).first()[0] == name
