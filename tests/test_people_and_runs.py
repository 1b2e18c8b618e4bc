"""Guests across lead tables, runs over landed responses, and aborts of loads."""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from staylake.operators import components, contacts, guests, history, ingest, quality
from staylake.plans import loads, reports
from staylake.plans import history as history_jobs
from staylake.sources.tables import read_table


@pytest.fixture(scope="module")
def people(spark, sf_small):
    tables = [read_table(spark, sf_small, t) for t in ("raw_leads", "raw_leads_archive")]
    return guests.all_leads(*tables).collect()


def test_people_are_linked_by_email_or_phone(spark, sf_small, people):
    by_contact, group = defaultdict(list), {r.uid: {r.uid} for r in people}
    for r in people:
        for contact in (("email", r.email), ("phone", r.phone)):
            if contact[1]:
                by_contact[contact].append(r.uid)
    for uids in by_contact.values():
        merged = set().union(*(group[u] for u in uids))
        for u in merged:
            group[u] = merged
    got = {r.uid: (r.person_id, r.person_leads) for r in reports.guest_matching(spark, sf_small).collect()}
    assert got == {u: (min(g), len(g)) for u, g in group.items()}


def test_repeat_rate(spark, sf_small, people):
    bookings = defaultdict(list)
    for r in people:
        if r.status == "BOOKED" and (r.email or (r.phone and (r.first or r.last))):
            bookings[(r.email, r.phone, r.first, r.last)].append((r.booked_at is None, r.booked_at or datetime.max, r.uid, r.agency_uid))
    total, repeats = Counter(), Counter()
    for rows in bookings.values():
        missing, first, _, agency = min(rows, key=lambda x: x[:3])
        key = (agency, None if missing else first.date().replace(day=1))
        total[key] += 1
        repeats[key] += len(rows) > 1
    got = {(r.agency_id, r.first_month): (r.guests, r.repeat_guests) for r in reports.guest_repeat_rate(spark, sf_small).collect()}
    assert got == {k: (n, repeats[k]) for k, n in total.items()}


def test_history_run_equals_a_replay_with_one_more_load(spark):
    rows = [("a", "2024-01-02", "1"), ("a", None, "2"), ("a", "2024-01-05", "3"), ("b", None, "1"), ("b", "2024-01-01", "2"), ("c", "2024-02-01", "1")]
    run = [("a", "2024-01-05"), ("b", "2024-01-03"), ("c", None), ("d", None)]
    landed = spark.createDataFrame(rows, "uid string, t string, _load_id string")
    batch = spark.createDataFrame(run, "uid string, t string")
    versions = lambda df: sorted((r.uid, str(r.valid_from), str(r.valid_to)) for r in df.collect())
    replay = lambda df: history.replay_timestamp_history(df, ["uid"], F.to_timestamp("t")).drop("_load_id", "t")
    timed = batch.select("uid", F.to_timestamp("t").alias("at"))
    former = replay(landed).withColumn("at", F.col("valid_from"))
    once = history.apply_timestamp_run(former, timed, ["uid"], "at")
    assert versions(once) == versions(replay(landed.unionByName(batch.withColumn("_load_id", F.lit("9")))))
    assert Counter(r.change for r in once.collect()) == {"kept": 4, "closed": 1, "opened": 2}
    twice = history.apply_timestamp_run(once.drop("change"), timed, ["uid"], "at")
    assert versions(twice) == versions(once) and twice.filter("change <> 'kept'").count() == 0


def test_history_run_keeps_one_open_version(spark, sf_small):
    after = history_jobs.booking_history_run(spark, sf_small)
    assert after.filter("valid_to is null").groupBy("lead_id").count().filter("count > 1").count() == 0
    assert {r.change for r in after.select("change").distinct().collect()} <= {"opened", "closed", "kept"}


def test_biweekly_load(spark, sf_small):
    rows = loads.biweekly_load(spark, sf_small).collect()
    assert len({(r.resource, r.uid) for r in rows}) == len(rows)
    assert {r.resource for r in rows} == {"agency", "employee", "promo_code"}
    failed = read_table(spark, sf_small, "api_responses").filter(
        "endpoint in ('employees', 'promo_codes') and not (status <=> 200)").count()
    assert {r.run_completed for r in rows} == {failed == 0}


def test_a_looping_cursor_counts_each_page_once(spark):
    page = lambda n, following: json.dumps({"leads": [{}] * n, "_paging": {"_nextCursor": following}})
    rows = [(1, "leads", None, 200, page(2, "x")), (2, "leads", "x", 200, page(1, "y")), (3, "leads", "y", 200, page(4, "x")),
            (4, "leads", None, 200, page(3, None)), (5, "leads", None, 200, page(1, "gone")), (6, "leads", None, 500, None)]
    responses = spark.createDataFrame(rows, "response_id long, endpoint string, request_cursor string, status int, body string")
    got = {tuple(r) for r in ingest.page_chains(responses).collect()}
    assert got == {(1, 3, 7, False), (4, 1, 3, True), (5, 1, 1, False), (6, 1, 0, False)}


def test_marks_do_not_depend_on_a_time_zone(spark):
    times = spark.sql("select timestamp'2024-11-03T06:30:00.123456Z' as t")
    mark = ingest.high_water_mark(times, "t")
    assert mark == 1730615400123456 and ingest.since_mark(times, "t", mark).count() == 1
    assert ingest.since_mark(times, "t", mark + 1).count() == 0



def test_phones_without_calling_codes(spark):
    phones = spark.createDataFrame([("+201234567",), (None,)], "phone string")
    codes = spark.createDataFrame([], "country_name string, calling_code string, expected_regex string")
    assert [r.calling_code for r in contacts.phone_country(phones, codes).collect()] == [None, None]


def test_revenue_reports_read_no_messages(spark, sf_tiny):
    for job in (reports.revenue_by_day, reports.recent_bookings):
        assert "raw_messages" not in job(spark, sf_tiny)._jdf.queryExecution().executedPlan().toString()


def test_components_of_a_long_path(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)]
    found = components.connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert {(r.node, r.component) for r in found.collect()} == {(i, 0) for i in range(41)} | {(100, 100), (101, 100)}


def test_model_tests_find_planted_faults(spark):
    """Each kind of test names a fault that is planted in made-up rows."""
    models = {"parent": spark.createDataFrame([("p",), ("p",), (None,), (None,)], "id string"),
              "child": spark.createDataFrame([("p", 1), ("gone", 2), (None, None)], "parent_id string, n int")}
    tests = quality.model_tests(models, {"parent": ["id"], "child": ["parent_id", "n"]}, {"child": ["n"]},
                                {("child", "parent_id"): ("parent", "id")})
    assert {tuple(r) for r in tests.collect()} == {
        ("unique", "parent", "id", 2), ("unique", "child", "parent_id,n", 0), ("not_null", "child", "n", 1),
        ("relationships", "child", "parent_id", 1)}
    with pytest.raises(ValueError, match="parent.id=2.*child"):
        quality.assert_no_failures(tests)
