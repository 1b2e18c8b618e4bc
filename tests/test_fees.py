"""Fee de-duplication, classification and reconciliation on made-up orders."""

from __future__ import annotations

import json
from decimal import Decimal

from staylake.operators import fees


def orders(spark, fee_docs):
    return spark.createDataFrame([(f"o{i}", json.dumps(d) if d is not None else None)
                                  for i, d in enumerate(fee_docs)], "uid string, fees string")


def test_dedupe_priority_and_ties(spark):
    doc = {"cleaningFee": {"grossAmount": 50}, "otherFees": [
        {"name": "Service fee", "grossAmount": 10, "isEditable": True},
        {"name": "Service fee", "grossAmount": 12, "isEditable": False},
        {"name": "Service fee", "grossAmount": 0, "isEditable": False},
        {"name": "Pet fee", "grossAmount": None, "isEditable": None},
        {"name": "Pet fee", "grossAmount": -1, "isEditable": False},
        {"name": None, "grossAmount": 3, "isEditable": True},
        {"name": None, "grossAmount": 4, "isEditable": True},
        {"name": "service fee", "grossAmount": 1, "isEditable": True}]}
    got = sorted((r.position, r.name, r.amount) for r in fees.dedupe_fees(orders(spark, [doc])).collect())
    assert got == [(1, "Service fee", Decimal("12.000000000")), (4, "Pet fee", Decimal("-1.000000000")),
                   (5, None, Decimal("3.000000000")), (7, "service fee", Decimal("1.000000000"))]


def test_classification_rules(spark):
    names = ["Cleaning", "Airbnb host service fee", "Reservation", "Carpet care", "Management",
             "Housekeeping fee", "رسوم الخدمة", "Tourism tax", None]
    doc = {"otherFees": [{"name": n, "grossAmount": 1, "isEditable": False} for n in names]}
    got = [r.category for r in fees.classify_fees(orders(spark, [doc])).orderBy("position").collect()]
    assert got == ["CLEANING", "AIRBNB_SERVICE", "SERVICE", "PET", "MANAGEMENT", "CLEANING", "SERVICE",
                   "OTHER", "OTHER"]


def test_totals_add_up_and_default_to_zero(spark):
    docs = [{"cleaningFee": {"grossAmount": 40}, "otherFees": [
                {"name": "Cleaning fee", "grossAmount": 40, "isEditable": False},
                {"name": "Pet fee", "grossAmount": 25, "isEditable": True},
                {"name": "Other", "grossAmount": None, "isEditable": True}]},
            None, {"cleaningFee": None, "otherFees": []}]
    rows = {r.order_uid: r for r in fees.fee_totals(orders(spark, docs)).collect()}
    first = rows["o0"]
    assert first.cleaning == Decimal("80") and first.pet == Decimal("25") and first.total_fees == Decimal("105")
    for r in rows.values():
        parts = r.cleaning + r.airbnb_service + r.service + r.pet + r.management + r.other
        assert parts == r.total_fees
    assert rows["o1"].total_fees == 0 and rows["o2"].total_fees == 0
