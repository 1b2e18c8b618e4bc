"""Guests are found despite typing errors, and people with common names stay apart.

Names, emails and phones are made up for the tests, and mistyped on purpose.
"""

from __future__ import annotations

import random

import pytest

from staylake.operators import guests, linkage
from staylake.plans import reports
from staylake.sources.tables import read_table

SCHEMA = "uid string, first string, last string, email string, phone string"


def mistyped(draw: random.Random, text: str) -> str:
    """One character dropped, doubled, replaced or swapped with the next."""
    while True:
        i, other = draw.randrange(len(text) - 1), draw.choice("0123456789" if text[1:].isdigit() else "abcdefghijklmnopqrstuvwxyz")
        edited = draw.choice([text[:i] + text[i + 1:], text[:i + 1] + text[i:], text[:i] + other + text[i + 1:],
                              text[:i] + text[i + 1] + text[i] + text[i + 2:]])
        if edited != text:
            return edited


def with_copies(rows: list[tuple], seed: int) -> list[tuple]:
    """A copy of each whole contact, with errors in two of last name, email and phone."""
    draw, copies = random.Random(seed), []
    for uid, first, *rest in rows:
        if first and all(rest):
            for i in draw.sample(range(3), 2):
                rest[i] = mistyped(draw, rest[i])
            copies.append((f"copy of {uid}", first, *rest))
    return copies


def found(copies: list[tuple], pairs: set[tuple]) -> float:
    return sum(tuple(sorted([c[0], c[0].removeprefix("copy of ")])) in pairs for c in copies) / len(copies)


def test_copies_with_errors_are_found(spark, sf_small):
    leads = guests.all_leads(*[read_table(spark, sf_small, t) for t in ("raw_leads", "raw_leads_archive")])
    rows = [tuple(r) for r in leads.select("uid", "first", "last", "email", "phone").collect()]
    copies = with_copies(rows, 1)
    pairs = {(r.lead_a, r.lead_b) for r in linkage.link_guests(spark.createDataFrame(rows + copies, SCHEMA))[0].collect()}
    assert found(copies, pairs) >= 0.95
    assert all(a < b for a, b in pairs)


def test_common_names_alone_link_no_one(spark):
    draw = random.Random(2)
    letters = "abcdefghijklmnopqrstuvwxyz"
    rows = [(f"{i:03}", "Omar" if i < 100 else f"N{i}", "Said" if i < 100 else f"L{i}",
             None if i % 7 == 3 else "".join(draw.choices(letters, k=12)) + "@mail.example",
             None if i % 5 == 3 else "+" + "".join(draw.choices("0123456789", k=12))) for i in range(300)]
    rows += [("x1", "Omar", "Said", None, None), ("x2", "Omar", "Said", None, None), ("x3", None, None, None, None)]
    # one desk books for everyone: its email says nothing about who a guest is
    rows += [(f"desk {i:03}", f"D{i}", f"E{i}", "desk@agency.example", None) for i in range(linkage.SHARED + 30)]
    same = [("y1", "Eva", "Lind", "eva.lind@mail.example", None), ("y2", "Eva", "Lind", "eva.lind@mail.example", "+4512345678")]
    pairs, weights = linkage.link_guests(spark.createDataFrame(rows + same, SCHEMA))
    assert {(r.lead_a, r.lead_b) for r in pairs.collect()} == {("y1", "y2")}
    assert {(f, lev) for f, lev, *_ in weights} == {(f, lev) for f in linkage.FIELDS for lev in linkage.LEVELS}


@pytest.mark.parametrize("rows", [[], [("a", "A", "B", None, None)], [("a", "Al", "Bo", "a@b.example", None)] * 2])
def test_hardly_any_leads(spark, rows):
    assert linkage.link_guests(spark.createDataFrame(rows, SCHEMA))[0].count() == 0


def test_linkage_jobs(spark, sf_tiny):
    assert reports.guest_linkage(spark, sf_tiny).columns == ["lead_a", "lead_b", "probability"]
    assert reports.guest_linkage_weights(spark, sf_tiny).count() == 12
