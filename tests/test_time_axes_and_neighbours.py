"""Histories on two time axes, nearby rates, booking pace and period summaries against plain Python."""

from __future__ import annotations

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from staylake.functions.times import parse_instant, parse_local_date
from staylake.operators import beliefs, nearby
from staylake.plans import history, marts, reports, staging
from staylake.session import written
from staylake.sources.tables import read_table

ROWS = "key string, value string, valid_from timestamp, known_from timestamp, load string"


def believed(rows, at) -> set[tuple]:
    """The intervals that the rows known at one time say."""
    newest = {}
    for key, value, start, known, load in rows:
        if known <= at:
            newest[key, start] = max(newest.get((key, start), ("", "")), (load, value or ""))
    starts = defaultdict(list)
    for key, start in newest:
        starts[key].append(start)
    return {(k, s, min((x for x in starts[k] if x > s), default=None), v) for (k, s), (_, v) in newest.items()}


def beliefs_of(rows) -> set[tuple]:
    """Each belief with the longest periods in which it is held."""
    out, open_since = set(), {}
    for at in sorted({r[3] for r in rows}):
        now = believed(rows, at)
        for gone in set(open_since) - now:
            out.add((*gone, open_since.pop(gone), at))
        for belief in now:
            open_since.setdefault(belief, at)
    return out | {(*b, since, None) for b, since in open_since.items()}


def as_set(table, key="key", value="value") -> set[tuple]:
    rows = table.collect()
    out = {(r[key], r.valid_from, r.valid_to, r[value] or "", r.known_from, r.known_to) for r in rows}
    assert len(out) == len(rows)
    return out


@pytest.mark.parametrize("late", [0, 3, 60])
def test_beliefs_equal_a_replay_and_can_be_continued(spark, late):
    draw = random.Random(late)
    rows = []
    for i in range(400):
        start = datetime(2025, 1, 1) + timedelta(days=draw.randrange(60))
        known = start + timedelta(days=draw.randint(0, late))
        rows.append((draw.choice("abcdefgh"), draw.choice(["NEW", "BOOKED", None]), start, known, f"{known:%m%d}.{i:04}"))
    want = beliefs_of(rows)
    table = spark.createDataFrame(rows, ROWS)
    assert as_set(beliefs.beliefs(table, "key", "value")) == want

    held = beliefs.beliefs(table.filter("known_from < '2025-01-25'"), "key", "value")
    for start, end in (("2025-01-25", "2025-02-15"), ("2025-02-15", "2026-01-01")):
        arrived = table.filter(f"known_from >= '{start}' and known_from < '{end}'")
        changes = beliefs.belief_changes(held, arrived, "key", "value")
        held = held.join(changes, ["key", "valid_from", "known_from"], "left_anti").select(changes.columns).unionByName(changes)
        held = written(held)
    assert as_set(held) == want


def test_bookings_as_known(spark, sf_small):
    got = as_set(history.bookings_as_known(spark, sf_small), "lead_id", "status")
    now = {(r.lead_id, r.updated_at) for r in history.snapshot_bookings(spark, sf_small).filter("valid_to is null and updated_at is not null").collect()}
    last = {(key, start) for key, start, end, _, _, known_to in got if end is None and known_to is None}
    assert last == now


def km(one, two) -> float:
    (a, b), (c, d) = (map(math.radians, p) for p in (one, two))
    h = math.sin((a - c) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin((b - d) / 2) ** 2
    return 2 * 6371.0088 * math.asin(min(1, math.sqrt(h)))


def test_neighbours_across_the_meridian_at_poles_and_in_crowds(spark):
    draw = random.Random(5)
    places = [(draw.uniform(-90, 90), draw.uniform(-180, 180)) for _ in range(150)]
    places += [(draw.uniform(-18, -17), draw.choice([-1, 1]) * draw.uniform(179.5, 180)) for _ in range(60)]
    places += [(draw.choice([-1, 1]) * draw.uniform(89, 90), draw.uniform(-180, 180)) for _ in range(40)]
    places += [(48.2 + draw.uniform(0, 0.01), 16.3 + draw.uniform(0, 0.01)) for _ in range(80)] + [(30.0, 31.0)] * 60 + [(90.0, 0.0), (-90.0, 180.0)]
    rows = [(f"{i:04}", draw.choice(["EUR", "EUR", "USD"]), draw.choice([1, 1, 2, 3, 9]), float(draw.randrange(50, 900)), *p) for i, p in enumerate(places)]
    rows.append(("alone", "XAF", 2, 10.0, 0.0, 0.0))
    got = defaultdict(list)
    for r in nearby.nearest_comparable(spark.createDataFrame(rows, "property_id string, currency string, bedrooms long, rate double, lat double, lon double")).collect():
        got[r.property_id].append((r.km, r.rate))
    for own in rows:
        near = sorted((round(km(own[4:], o[4:]), 6), o[0], o[3]) for o in rows if o[0] != own[0] and o[1] == own[1] and abs(o[2] - own[2]) <= 1)[:10]
        found = sorted(got[own[0]])
        assert [d for d, _, _ in near] == pytest.approx([d for d, _ in found], abs=1e-5)
        assert sum(r for *_, r in near) == pytest.approx(sum(r for _, r in found))
    assert "alone" not in {k for k, v in got.items() if v}


def test_booking_pace(spark, sf_small):
    states = defaultdict(dict)
    for live, name in enumerate(("raw_leads_archive", "raw_leads")):
        rows = read_table(spark, sf_small, name).select(
            "uid", parse_instant(F.get_json_object("metadata", "$.updatedUtcDateTime")).alias("at"), "_load_id", "agency_uid", "status",
            parse_local_date(F.col("check_in_local_date_time")).alias("arrival"), parse_local_date(F.col("check_out_local_date_time")).alias("departure"))
        for r in rows.filter("at is not null").collect():
            new = (r._load_id, live, r.agency_uid, r.status, r.arrival, r.departure)
            if new[:2] > states[r.uid].get(r.at, ("", -1))[:2]:
                states[r.uid][r.at] = new
    nights = Counter()
    for versions in states.values():
        times = sorted(versions)
        months = {d.replace(day=1) for v in versions.values() if v[4] and v[5]
                  for d in (v[4] + timedelta(i) for i in range((v[5] - v[4]).days))}
        for month in months:
            for before in (0, 30, 60, 90, 180):
                at = datetime(month.year, month.month, 1) - timedelta(before)
                known = bisect_right(times, at)
                if at > datetime(2026, 7, 1) or not known:
                    continue
                _, _, agency, status, arrival, departure = versions[times[known - 1]]
                if status == "BOOKED" and arrival and departure:
                    nights[agency, month, before] += sum(
                        (arrival + timedelta(i)).replace(day=1) == month for i in range((departure - arrival).days))
    want = {(*k, n, nights.get((k[0], k[1].replace(year=k[1].year - 1), k[2]), 0)) for k, n in nights.items() if n}
    assert {tuple(r) for r in reports.booking_pace(spark, sf_small).collect()} == want


def test_guests_by_period(spark, sf_small, tmp_path):
    currency = {r.order_id: r.currency for r in staging.stg_orders(spark, sf_small).collect()}
    booked = [(r.booked_at.date(), currency.get(r.order_id), r.guest_id, r.average_daily_rate) for r in marts.fct_bookings(spark, sf_small).filter(
        "lead_status = 'BOOKED' and booked_at is not null").collect()]
    want = defaultdict(lambda: (set(), []))
    ends = [date(y, m, 1) - timedelta(1) for y in range(2015, 2027) for m in range(1, 13) if (y, m) <= (2026, 7)]
    for day, money, guest, rate in booked:
        for end in ends:
            for days in (30, 90, 365):
                if 0 <= (end - day).days < days:
                    guests, rates = want[money, end, days]
                    guests |= {guest} - {None}
                    rates += [] if rate is None else [float(rate)]
    folder = str(tmp_path / "summaries")
    once = {tuple(r) for r in reports.guests_by_period(spark, sf_small, folder=folder).collect()}
    assert {r[:3] for r in once} == set(want)
    for money, end, days, guests, median in once:
        exact, rates = want[money, end, days]
        assert abs(guests - len(exact)) <= max(1, 0.03 * len(exact))
        assert (median is None) == (not rates)
        if rates:
            rates.sort()
            middle, off = len(rates) / 2, max(1, 0.01 * len(rates))
            assert bisect_left(rates, median) - off <= middle <= bisect_right(rates, median) + off
    # Going on without new days, and with some days summarised anew, changes nothing.
    assert {tuple(r)[:4] for r in reports.guests_by_period(spark, sf_small, folder=folder).collect()} == {r[:4] for r in once}
    assert {tuple(r)[:4] for r in reports.guests_by_period(spark, sf_small, folder=folder, since="2025-06-15").collect()} == {r[:4] for r in once}
