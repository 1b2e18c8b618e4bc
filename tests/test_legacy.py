"""Legacy listing models: staging rules, history and the registered job."""

from __future__ import annotations

import json
import os

import pytest

from staylake.operators import legacy
from staylake.plans.history import legacy_property_models


def session():
    from staylake.session import build_session
    return build_session("local[2]", shuffle_partitions=2)


def test_rooms_and_multipliers_staging():
    spark = session()
    rooms = spark.createDataFrame(
        [("r1", "p", "BEDROOM", 1, True, json.dumps({"kingBed": 1}), "2024-01-01T00:00:00Z", "1.0"),
         ("r1", "p", "BEDROOM", 1, True, json.dumps({"kingBed": 2}), "2024-02-01T00:00:00Z", "2.0"),
         ("r1", "p", "BEDROOM", 1, True, None, "2024-01-15T00:00:00Z", "3.0")],
        "uid string, propertyUid string, roomType string, roomNumber int, hasPrivateBathroom boolean, "
        "bedCounts string, updatedUtcDateTime string, _load_id string")
    staged = legacy.stg_property_rooms(rooms, ("_load_id",))
    assert [r.count_king_bed for r in staged.orderBy("_load_id").collect()] == [1, 2, 0]
    h = legacy.timestamp_history(staged, "room_id").collect()
    assert len(h) == 2 and sum(1 for r in h if r.valid_to is None) == 1
    mult = spark.createDataFrame([(json.dumps({"value": 1.1}), json.dumps({"value": 1.0}), None)],
                                 "AIRBNB string, GOOGLE string, BOOKING_COM string")
    m = legacy.stg_rate_multipliers(mult)
    h1 = legacy.multiplier_history(None, m, "2026-07-01T00:00:00Z")
    h2 = legacy.multiplier_history(h1, m, "2026-07-02T00:00:00Z")
    assert h2.count() == 1 and h2.first().multiplier_id == "global_rates"


def test_legacy_job_on_tables():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    spark = session()
    out = legacy_property_models(spark, os.path.join(root, "sf0.01"))
    open_versions = out.filter("valid_to IS NULL").groupBy("model", "record_id").count()
    assert open_versions.filter("count != 1").count() == 0
    assert {r.model for r in out.select("model").distinct().collect()} == {
        "property_photos", "property_rooms", "property_fees", "rate_multipliers"}


def test_legacy_marts_order_rows():
    spark = session()
    rooms = spark.createDataFrame(
        [("r2", "p2", "BEDROOM", 1, None, None, None), ("r1", "p1", "BEDROOM", 2, None, None, None),
         ("r0", "p1", "BEDROOM", 1, None, None, None)],
        "uid string, propertyUid string, roomType string, roomNumber int, hasPrivateBathroom boolean, "
        "bedCounts string, updatedUtcDateTime string")
    got = [(r.property_id, r.room_number) for r in legacy.dim_property_rooms(legacy.stg_property_rooms(rooms)).collect()]
    assert got == [("p1", 1), ("p1", 2), ("p2", 1)]
    photos = spark.createDataFrame(
        [("a", "p1", None, None, "", 2, "u", "u", "u", "u", "u", None),
         ("b", "p1", None, None, "front", 1, "u", "u", "u", "u", "u", None)],
        "uid string, propertyUid string, roomUid string, airbnbRoomId string, description string, "
        "displayOrder int, originalImageUrl string, largeScaleImageUrl string, mediumScaleImageUrl string, "
        "largeThumbnailScaleImageUrl string, mediumThumbnailScaleImageUrl string, updatedUtcDateTime string")
    got = [(r.property_photo_id, r.description) for r in
           legacy.dim_property_photos(legacy.stg_property_photos(photos)).collect()]
    assert got == [("b", "front"), ("a", None)]
