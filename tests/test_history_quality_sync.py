"""SCD2 invariants, data-test fault detection and sync-state rules."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from staylake.operators import history, quality
from staylake.operators.quality import Relationship


def test_timestamp_history_ignores_late_rows_and_replays(spark):
    rows = [("a", "NEW", "2024-01-01T00:00:00Z", "100.1"), ("a", "NEW", "2024-01-01T00:00:00Z", "100.1"),
            ("a", "BOOKED", "2024-01-03T00:00:00Z", "200.1"), ("a", "LATE", "2024-01-02T00:00:00Z", "300.1"),
            ("a", "SAME", "2024-01-03T00:00:00Z", "400.1"), ("b", "NEW", "2024-02-01T00:00:00Z", "150.1")]
    df = spark.createDataFrame(rows, "uid string, status string, ts string, _load_id string")
    from staylake.functions.times import parse_instant
    h = history.replay_timestamp_history(df, ["uid"], parse_instant(F.col("ts")))
    got = sorted((r.uid, r.status, r.valid_to is None) for r in h.collect())
    assert got == [("a", "BOOKED", True), ("a", "NEW", False), ("b", "NEW", True)]
    twice = history.replay_timestamp_history(df.unionByName(df), ["uid"], parse_instant(F.col("ts")))
    assert twice.count() == h.count()


def test_check_history_null_safe_changes(spark):
    rows = [("p", "x", None, "100.0"), ("p", "x", None, "200.0"), ("p", "x", 1, "300.0"),
            ("p", "x", None, "400.0"), ("q", "y", 2, "100.0")]
    df = spark.createDataFrame(rows, "uid string, name string, v int, _load_id string")
    h = history.replay_check_history(df, ["uid"], ["name", "v"]).collect()
    p = sorted((r.valid_from, r.valid_to) for r in h if r.uid == "p")
    assert [f.timestamp() for f, _ in p] == [100, 300, 400]
    assert sum(1 for r in h if r.valid_to is None) == 2


def test_apply_snapshot_is_idempotent(spark):
    src = spark.createDataFrame([("c1", "ACTIVE", 1), ("c2", "ACTIVE", 2)], "id string, status string, v int")
    h1 = history.apply_check_snapshot(None, src, ["id"], ["status"], "2026-07-01T00:00:00Z")
    h2 = history.apply_check_snapshot(h1, src, ["id"], ["status"], "2026-07-02T00:00:00Z")
    assert sorted(map(tuple, h1.collect())) == sorted(map(tuple, h2.collect()))
    changed = spark.createDataFrame([("c1", "EXPIRED", 1), ("c2", "ACTIVE", 5)], "id string, status string, v int")
    h3 = history.apply_check_snapshot(h2, changed, ["id"], ["status"], "2026-07-03T00:00:00Z").collect()
    assert len(h3) == 3 and sum(1 for r in h3 if r.valid_to is None) == 2


def test_quality_checks_find_planted_faults(spark):
    parent = spark.createDataFrame([("p1",), ("p2",)], "id string")
    child = spark.createDataFrame([("c1", "p1"), ("c1", "p9"), ("c2", None), (None, "p9")],
                                  "id string, pid string")
    models = {"child": child, "parent": parent}
    rel = Relationship("child.pid -> parent.id", "child", "pid", "parent", "id")
    report = {(r.check_type, r.model, r.column_name): r.failures for r in quality.quality_report(
        models, [("child", "id"), ("parent", "id")], {"child": ["id", "pid"]}, [rel]).collect()}
    assert report == {("unique", "child", "id"): 1, ("unique", "parent", "id"): 0,
                      ("not_null", "child", "id"): 1, ("not_null", "child", "pid"): 1,
                      ("relationships", "child", "pid"): 2}
