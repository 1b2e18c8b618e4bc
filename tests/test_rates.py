"""Rates at booking and unsellable nights against plain Python."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from staylake.operators import as_of, rates
from staylake.plans import history, marts, reports, staging

CALENDAR = ("property_id string, date date, is_unavailable boolean, can_check_in boolean, can_check_out boolean, "
            "min_stay long, max_stay long, price decimal(24,9)")


def gaps_of(rows) -> set[tuple]:
    """Gaps of a calendar, trying every stay."""
    days = {(r.property_id, r.date): r for r in rows if r.date}
    out, one = set(), timedelta(days=1)
    for (prop, first), row in days.items():
        before = days.get((prop, first - one))
        if row.is_unavailable is not False or not before or before.is_unavailable is not True:
            continue
        end = first
        while (prop, end) in days and days[prop, end].is_unavailable is False:
            end += one
        if (prop, end) not in days or days[prop, end].is_unavailable is not True:
            continue
        n = (end - first).days
        gap = [days[prop, first + i * one] for i in range(n + 1)]
        sold = set()
        for i in range(n):
            for j in range(i + 1, n + 1):
                low, high = gap[i].min_stay or 1, n if gap[i].max_stay is None else gap[i].max_stay
                if gap[i].can_check_in is not False and gap[j].can_check_out is not False and low <= j - i <= high:
                    sold |= set(range(i, j))
        lost = [gap[i] for i in range(n) if i not in sold]
        out.add((prop, first, n, len(lost), sum((g.price or Decimal(0) for g in lost), Decimal(0))))
    return out


def test_unsellable_nights_of_made_up_calendars(spark):
    draw = random.Random(6)
    rows = []
    for prop in range(60):
        for day in range(70):
            if draw.random() > 0.02:
                rows.append((str(prop), date(2026, 1, 20) + timedelta(days=day), draw.choice([True, False, False, False, None][:5 if prop % 2 else 4]),
                             draw.choice([True, True, False, None]), draw.choice([True, True, False, None]),
                             draw.choice([None, 0, 1, 2, 3, 5]), draw.choice([None, None, 1, 3, 30]), draw.choice([None, Decimal(draw.randrange(90))])))
    table = spark.createDataFrame([*rows, ("x", None, True, None, None, None, None, None)], CALENDAR)
    want = gaps_of(table.collect())
    assert len(want) > 100
    assert {tuple(r) for r in rates.unsellable_nights(table).collect()} == want


def test_unsellable_nights(spark, sf_small):
    assert {tuple(r) for r in reports.unsellable_nights(spark, sf_small).collect()} == gaps_of(staging.stg_calendar(spark, sf_small).collect())


def test_as_of_join_carries_versions_over_months(spark):
    draw = random.Random(7)

    def moment():
        return datetime(2025, 1, 1) + timedelta(hours=draw.randrange(9000))

    versions = [(draw.choice("abc"), moment(), str(i), i) for i in range(25)] + [("a", None, "99", 99), (None, moment(), "98", 98)]
    versions += [(versions[0][0], versions[0][1], "990", 990)]
    rows = [(i, draw.choice(["a", "b", "c", "d", None]), draw.choice([moment(), versions[i % 25][1], None])) for i in range(300)]
    got = as_of.as_of_join(spark.createDataFrame(rows, "id int, key string, at timestamp"),
                           spark.createDataFrame(versions, "key string, since timestamp, load string, value int"), "key", "at", "since", "load", ["value"])
    want = {}
    for i, key, at in rows:
        known = [(v[1], v[2], v[3]) for v in versions if key and at and v[0] == key and v[1] and v[1] <= at]
        want[i] = max(known)[2] if known else None
    assert {r.id: r.value for r in got.collect()} == want


def test_rate_at_booking(spark, sf_small):
    """The history of listings decides, and later versions don't count."""
    props = {}
    for r in rates.listed_rates(reports.RentalModel(spark, sf_small).raw("raw_properties")).collect():
        props.setdefault(r.property_id, []).append(r)
    periods = {(r.property_id, r.valid_from): r.valid_to for r in history.snapshot_properties(spark, sf_small).collect()}
    currency = {r.order_id: r.currency for r in staging.stg_orders(spark, sf_small).collect()}
    want = {}
    for b in marts.fct_bookings(spark, sf_small).filter("lead_status = 'BOOKED'").collect():
        valid = [v for v in props.get(b.property_id, []) if b.booked_at and v.valid_from <= b.booked_at
                 and (periods[v.property_id, v.valid_from] is None or periods[v.property_id, v.valid_from] > b.booked_at)]
        rate, unit = (valid[0].listed_rate, valid[0].listed_currency) if valid else (None, None)
        off = None
        if rate and b.average_daily_rate is not None and unit and currency.get(b.order_id) == unit:
            off = pytest.approx(1 - float(b.average_daily_rate) / float(rate))
        want[b.lead_id, b.order_id] = (b.booked_at, rate, unit, b.average_daily_rate, off)
    got = reports.rate_at_booking(spark, sf_small).collect()
    assert {(r.lead_id, r.order_id): tuple(r)[2:] for r in got} == want and len(got) == len(want)
