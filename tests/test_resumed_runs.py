"""Loads and streams that continue from the run before them."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from staylake.functions.times import parse_instant
from staylake.operators.keys import latest_per_key
from staylake.plans import loads, streams
from staylake.sources.tables import read_table
from tests.compare import rows_of


@pytest.fixture()
def folder() -> str:
    return tempfile.mkdtemp(prefix="staylake-resumed-")


def landed_parts(spark, data_dir: str, folder: str, table: str) -> tuple[str, str]:
    """Two landing folders: the earlier half of the loads, and all of them."""
    rows = read_table(spark, data_dir, table)
    loads_ = sorted(r[0] for r in rows.select("_load_id").distinct().collect())
    half = rows.filter(F.col("_load_id") <= loads_[len(loads_) // 2])
    half.write.parquet(f"{folder}/half/{table}.parquet")
    rows.write.parquet(f"{folder}/all/{table}.parquet")
    return f"{folder}/half", f"{folder}/all"


def test_lead_loads_continue(spark, sf_small, folder):
    half, everything = landed_parts(spark, sf_small, folder, "raw_leads")
    loads.resumed_lead_loads(spark, half, f"{folder}/state")
    split = rows_of(loads.resumed_lead_loads(spark, everything, f"{folder}/state").collect())
    again = rows_of(loads.resumed_lead_loads(spark, everything, f"{folder}/state").collect())
    rows = read_table(spark, sf_small, "raw_leads").dropDuplicates(["uid", "_load_id"]).select(
        "uid", "status", "_load_id", parse_instant(F.get_json_object("metadata", "$.updatedUtcDateTime")).alias("at")).collect()
    cursor, table, missed = datetime(2020, 1, 1), {}, {r.uid: 0 for r in rows}
    for load in sorted({r._load_id for r in rows}):
        own = [r for r in rows if r._load_id == load]
        found = [r for r in own if r.at and r.at >= cursor]
        table.update({r.uid: r for r in found})
        for r in own:
            missed[r.uid] += r not in found
        cursor = max([cursor, *(r.at for r in found)])
    got = {r.uid: (r.status, r.merged_load_id, r.missed_loads) for r in loads.resumed_lead_loads(spark, sf_small).collect()}
    assert got == {u: ((table[u].status, table[u]._load_id) if u in table else (None, None)) + (n,) for u, n in missed.items()}
    assert split == again == rows_of(loads.resumed_lead_loads(spark, sf_small).collect())
    kept = spark.read.parquet(f"{folder}/state/leads/run=2").select("lead.*")
    assert kept.columns == read_table(spark, sf_small, "raw_leads").columns


def test_streams_continue(spark, sf_tiny, folder):
    """A second run in the same folder reads only new files and keeps the stored buckets."""
    rows = read_table(spark, sf_tiny, "raw_leads")
    loads_ = sorted(r[0] for r in rows.select("_load_id").distinct().collect())
    middle = loads_[len(loads_) // 2]
    rows.filter(F.col("_load_id") <= middle).write.parquet(f"{folder}/data/raw_leads.parquet")
    streams.stream_lead_upsert(spark, f"{folder}/data", buckets=3, folder=f"{folder}/stream")
    rows.filter(F.col("_load_id") > middle).write.mode("append").parquet(f"{folder}/data/raw_leads.parquet")
    got = streams.stream_lead_upsert(spark, f"{folder}/data", buckets=5, folder=f"{folder}/stream")
    want = latest_per_key(streams.lead_rows(rows), ["uid"], [F.col("_load_id").desc()])
    assert rows_of(got.collect()) == rows_of(want.collect())
    parts = {p for _, names, _ in os.walk(f"{folder}/stream/target/data") for p in names if p.startswith("part=")}
    assert parts <= {"part=0", "part=1", "part=2"}
