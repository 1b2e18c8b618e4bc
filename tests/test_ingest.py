"""Ingestion operators on made-up landed responses."""

from __future__ import annotations

import json
import random

from pyspark.sql import functions as F

from staylake.operators import enrich, ingest

RESP = ("response_id bigint, endpoint string, parent_key string, request_cursor string, status int, "
        "body string, quota_remaining bigint, fetched_at timestamp, _load_id string")


def responses(spark, rows):
    full = [(rid, ep, pk, cur, st, body, None, None, "1.0") for rid, ep, pk, cur, st, body in rows]
    return spark.createDataFrame(full, RESP)


def chain_brute_force(pages):
    """pages: response_id -> (request_cursor, next_cursor, status, records)."""
    by_cursor = {}
    for rid in sorted(pages):
        rc = pages[rid][0]
        if rc is not None:
            by_cursor.setdefault(rc, rid)
    out = {}
    for rid, (rc, _, _, _) in pages.items():
        if rc is not None:
            continue
        n, recs, ok, cur, seen = 0, 0, True, rid, set()
        while cur is not None and cur not in seen:
            seen.add(cur)
            _, nxt, st, r = pages[cur]
            n += 1
            recs += r if st == 200 else 0
            ok = ok and st == 200
            last_next = nxt if st == 200 else None
            cur = by_cursor.get(last_next) if last_next is not None else None
        out[rid] = (n, recs, ok and last_next is None)
    return out


def test_page_chains_match_brute_force(spark):
    rng = random.Random(3)
    rows, pages, rid = [], {}, 100
    for chain in range(12):
        length = rng.randint(1, 40)
        cursor = None
        for i in range(length):
            last = i == length - 1
            nxt = None if last else f"c{chain}-{i}"
            status = 200 if rng.random() > 0.05 else 500
            n = rng.randint(0, 5)
            body = json.dumps({"leads": [{"uid": f"u{rid}-{k}"} for k in range(n)],
                               "_paging": {"_nextCursor": nxt}}) if status == 200 else None
            if last and rng.random() < 0.3:  # the last page of some chains never landed
                break
            rows.append((rid, "leads", None, cursor, status, body))
            pages[rid] = (cursor, nxt, status, n)
            cursor, rid = nxt, rid + 1
    got = {r.first_response_id: (r.pages, r.records, r.complete)
           for r in ingest.page_chains(responses(spark, rows)).collect()}
    assert got == chain_brute_force(pages)


def test_unwrap_pages_selectors(spark):
    rows = [
        (1, "leads", None, None, 200, json.dumps({"leads": [{"uid": "a"}, {"uid": 5}, {}]})),
        (2, "lead_detail", "x", None, 200, json.dumps({"lead": {"uid": "x"}})),
        (3, "lead_detail", "y", None, 200, json.dumps({"uid": "y", "assignee": None})),
        (4, "booking_status", "p", None, 200, json.dumps({"uid": "p", "status": "ACTIVE"})),
        (5, "property_owner", "p", None, 200, json.dumps({"propertyOwner": None})),
        (6, "calendar", "p", None, 200, json.dumps({"calendar": {"entries": [{"date": "2026-07-01"}]}})),
        (7, "leads", None, None, 500, None),
        (8, "reviews_booking", "p", None, 200, json.dumps({"reviewScores": {"uid": "s"}})),
    ]
    got = sorted((r.response_id, r.position, r.record_uid)
                 for r in ingest.unwrap_pages(responses(spark, rows)).collect())
    assert got == [(1, 0, "a"), (1, 1, None), (1, 2, None), (2, 0, "x"), (3, 0, "y"), (4, 0, "p"),
                   (6, 0, None), (8, 0, "s")]


def test_merge_upsert_batch_wins_and_replay_is_idempotent(spark):
    existing = spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], "k string, v int")
    batch = spark.createDataFrame([("b", 20, 1), ("b", 21, 2), ("c", 30, 1), (None, 40, 1)],
                                  "k string, v int, rid int")
    merged = ingest.merge_upsert(existing, batch, ["k"], [F.col("rid").desc()]).drop("rid")
    got = sorted((r.k or "", r.v, r.from_batch) for r in merged.collect())
    assert got == [("", 40, True), ("a", 1, False), ("b", 21, True), ("c", 30, True)]
    again = ingest.merge_upsert(merged.drop("from_batch"), batch, ["k"], [F.col("rid").desc()]).drop("rid")
    assert sorted((r.k or "", r.v) for r in again.collect()) == [(k, v) for k, v, _ in got]


def test_patch_from_detail_key_presence(spark):
    leads = spark.createDataFrame([
        ("a", json.dumps({"uid": None, "type": "EMPLOYEE"})),
        ("b", json.dumps({"type": "EMPLOYEE"})),
        ("c", json.dumps({"uid": None, "type": "EMPLOYEE"})),
        ("d", json.dumps({"uid": "u", "type": "EMPLOYEE"})),
        ("e", None)], "uid string, assignee string")
    rows = [(1, "lead_detail", "a", None, 200, json.dumps({"lead": {"assignee": {"uid": "x", "type": "T"}}})),
            (2, "lead_detail", "b", None, 200, json.dumps({"uid": "b", "assignee": None})),
            (3, "lead_detail", "c", None, 200, json.dumps({"lead": {"uid": "c"}})),
            (4, "lead_detail", "c", None, 404, None)]
    got = {r.uid: (r.assignee_uid, r.assignee_type, r.patched)
           for r in enrich.patch_from_detail(leads, responses(spark, rows)).collect()}
    assert got == {"a": ("x", "T", True), "b": (None, None, True), "c": (None, "EMPLOYEE", False)}
    inc = {r.uid: r.incomplete for r in enrich.detect_incomplete(leads).collect()}
    assert inc == {"a": True, "b": True, "c": True, "d": False, "e": False}


def test_repair_by_rules(spark):
    """Each table is repaired by its own rule: whole fields, explicit nulls included."""
    leads = spark.createDataFrame([("a", '{"uid":null,"type":"EMPLOYEE"}'), ("b", '{"type":"EMPLOYEE"}'), ("c", '{"uid":null}'),
                                   ("d", '{"uid":"u"}'), ("e", None), ("f", "not json")], "uid string, assignee string")
    homes = spark.createDataFrame([("p", '{"name":"x"}'), ("q", '{"code":"k"}')], "uid string, main_contact string")
    rows = [(1, "lead_detail", "a", None, 200, '{"lead":{"assignee":{"uid":"old"}}}'),
            (2, "lead_detail", "a", None, 200, '{"lead":{"assignee":{"uid":"x","more":[1]}}}'),
            (3, "lead_detail", "b", None, 200, '{"uid":"b","assignee":null}'),
            (4, "lead_detail", "c", None, 200, '{"lead":{"uid":"c"}}'), (5, "lead_detail", "d", None, 200, '{"assignee":{"uid":"y"}}'),
            (6, "home_detail", "p", None, 200, '{"home":{"mainContact":{"code":"z"}}}')]
    rules = [*enrich.REPAIR_RULES, enrich.RepairRule("homes", "main_contact", "home_detail", "home", "mainContact", "code")]
    got = enrich.repair_by_rules({"raw_leads": leads, "homes": homes}, responses(spark, rows), rules).collect()
    value = {(r.table, r.field, r.uid): (json.loads(r.value) if r.value else None, r.patched) for r in got}
    assert value == {("raw_leads", "assignee", "a"): ({"uid": "x", "more": [1]}, True), ("raw_leads", "assignee", "b"): (None, True),
                     ("raw_leads", "assignee", "c"): ({"uid": None}, False), ("homes", "main_contact", "p"): ({"code": "z"}, True)}


def test_response_triage_policy(spark):
    rows = [(1, "leads", None, None, 200, "{}"), (2, "lead_detail", None, None, 404, None),
            (3, "orders", None, None, 500, None), (4, "calendar", None, None, None, None),
            (5, "calendar", None, None, 503, None), (6, "reviews_booking", None, None, 400, None),
            (7, "booking_status", None, None, 400, None), (8, "employees", None, None, 429, None),
            (9, "threads", None, None, 500, None), (10, "promo_codes", None, None, 200, "{}")]
    got = {r.response_id: (r.label, r.run, r.run_aborted)
           for r in ingest.response_triage(responses(spark, rows)).collect()}
    assert got[2] == ("empty", "hourly", True) and got[3][0] == "skip"
    assert got[4] == ("skip", "daily", True) and got[5][0] == "abort"
    assert got[6][0] == "empty" and got[7][0] == "empty"
    assert got[8] == ("abort", "biweekly", True) and got[10] == ("ok", "biweekly", True)
    assert got[9] == ("abort", "hourly", True)
