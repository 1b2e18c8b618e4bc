"""What guests ask about against plain Python, and topics planted in made-up messages."""

from __future__ import annotations

import datetime
import json
import math
import random
import time
from collections import defaultdict

import pytest
import regex

from staylake.functions.times import parse_instant
from staylake.operators import topics
from staylake.plans import reports
from staylake.sources.tables import read_table


def topics_of(messages, home: dict) -> dict:
    """Leads and score by property, month and phrase."""
    writers, users = defaultdict(set), defaultdict(set)
    for lead, month, text in messages:
        if text is None or month is None or lead not in home:
            continue
        place, words = (home[lead], month), regex.findall(r"[\p{L}\p{M}\p{Nd}]+", text.lower())
        writers[place].add(lead)
        for n in (2, 3):
            for i in range(len(words) - n + 1):
                users[" ".join(words[i:i + n]), place].add(lead)
    total, anywhere = sum(map(len, writers.values())), defaultdict(int)
    for (phrase, _), leads in users.items():
        anywhere[phrase] += len(leads)
    out = {}
    for (phrase, place), leads in users.items():
        a, n, used = len(leads), len(writers[place]), anywhere[phrase]
        if a >= 3 and a * total > used * n:
            cells = [(a, n, used), (n - a, n, total - used), (used - a, total - n, used), (total - n - used + a, total - n, total - used)]
            out[*place, phrase] = (a, pytest.approx(2 * sum(o * math.log(o * total / (r * c)) for o, r, c in cells if o), abs=1e-6))
    return out


def test_message_thread_topics(spark, sf_small):
    home = {}
    for name in ("raw_leads_archive", "raw_leads"):
        for r in read_table(spark, sf_small, name).orderBy("_load_id").collect():
            home[r.uid] = r.property_uid
    messages = []
    for name in ("raw_messages", "raw_messages_archive"):
        rows = read_table(spark, sf_small, name).filter("sender_type = 'GUEST'")
        for r in rows.select("lead_uid", parse_instant(rows["created_utc_date_time"]).alias("at"), "content").collect():
            messages.append((r.lead_uid, r.at and r.at.date().replace(day=1), json.loads(r.content).get("text")))
    got = reports.message_thread_topics(spark, sf_small).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == topics_of(messages, home)


def test_planted_topics_come_first(spark):
    """Guests of one house ask for its pool heating; everyone says hello."""
    rows = [(f"{house}{i}", "GUEST", f"2026-03-{i % 27 + 1:02}T10:00:00Z", json.dumps(
        {"text": f"Hello dear host! {'Is the pool heating on?' if house == 'a' and i % 2 else f'About guest{i} and {house}{i}'}"}))
        for house in "abcd" for i in range(20)]
    messages = spark.createDataFrame(rows * 2, "lead_uid string, sender_type string, created_utc_date_time string, content string")
    leads = spark.createDataFrame([(r[0], r[0][0]) for r in rows], "lead_uid string, property_id string")
    found = topics.message_thread_topics(messages, leads).collect()
    first = max(found, key=lambda r: r.score)
    assert first.property_id == "a" and "pool heating" in {r.phrase for r in found if r.score == first.score}
    assert not any(r.phrase == "hello dear" for r in found)


def chatter(spark, lengths: dict):
    """Made-up guest messages of random words, with the property of each lead; lengths by lead."""
    draw = random.Random(5)
    texts = [(lead, " ".join(draw.choices(["pool", "heating", "late", "check", "out", "dog", "key"], k=n))) for lead, n in lengths.items()]
    messages = spark.createDataFrame([(lead, "GUEST", "2026-03-05T10:00:00Z", json.dumps({"text": text})) for lead, text in texts],
                                     "lead_uid string, sender_type string, created_utc_date_time string, content string")
    home = {lead: lead[0] for lead in lengths}
    return messages, spark.createDataFrame(list(home.items()), "lead_uid string, property_id string"), texts, home


def test_time_grows_with_the_length_of_a_message(spark):
    messages, leads, texts, home = chatter(spark, {f"{house}{i}": 30_000 if house == "a" else 5 for house in "ab" for i in range(4)})
    start = time.monotonic()
    got = topics.message_thread_topics(messages, leads).collect()
    assert time.monotonic() - start < 60
    assert {(r.property_id, r.month, r.phrase): (r.leads, r.score) for r in got} == topics_of(
        [(lead, datetime.date(2026, 3, 1), text) for lead, text in texts], home)


def test_places_with_much_text_are_dealt_over_tasks(spark, monkeypatch):
    messages, leads, texts, home = chatter(spark, {f"{house}{i}": 3 + i % 9 for house in "abc" for i in range(30)})
    monkeypatch.setattr(topics, "PORTION", 200)
    monkeypatch.setattr(topics, "BROADCAST_PAIRS", 0)
    got = topics.message_thread_topics(messages.union(messages), leads).collect()
    expected = topics_of([(lead, datetime.date(2026, 3, 1), text) for lead, text in texts], home)
    assert expected and {(r.property_id, r.month, r.phrase): (r.leads, r.score) for r in got} == expected
