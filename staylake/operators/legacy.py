"""Legacy listing models: property fees, photos, rooms and channel rate multipliers.

Their resources are no longer fetched, but the landed records and their
history are kept. Inputs are raw rows with the API's camelCase fields, as
:func:`resource_rows` gives them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake import schemas
from staylake.functions.text import nullif_empty
from staylake.functions.times import parse_instant
from staylake.operators import history

BED_COUNTS = "struct<singleBed:bigint,doubleBed:bigint,queenBed:bigint,kingBed:bigint,sofaBed:bigint>"
MULTIPLIER = f"struct<value:{schemas.MONEY}>"


# Fields of each resource's record; nested values stay JSON text.
RECORDS = {
    "property_fees": f"name string, type string, scope string, amount {schemas.MONEY}, amountType string, "
                     f"taxationRate {schemas.MONEY}, optional boolean, attestation boolean, "
                     "longTermStayExemption bigint, pmsType string, airbnbType string, bookingDotComType string",
    "property_photos": "roomUid string, airbnbRoomId string, description string, displayOrder bigint, "
                       "originalImageUrl string, largeScaleImageUrl string, mediumScaleImageUrl string, "
                       "largeThumbnailScaleImageUrl string, mediumThumbnailScaleImageUrl string",
    "property_rooms": "roomType string, roomNumber bigint, hasPrivateBathroom boolean, bedCounts string",
    "rate_multipliers": "AIRBNB string, GOOGLE string, BOOKING_COM string",
}


def resource_rows(landed: DataFrame, resource: str) -> DataFrame:
    """Every landed record of one resource with its fields as columns."""
    return landed.filter(F.col("resource") == resource).select(
        "uid", F.col("property_uid").alias("propertyUid"), F.col("updated_utc_date_time").alias("updatedUtcDateTime"),
        "_load_id", F.from_json("record", RECORDS[resource]).alias("rec")).select(
        "uid", "propertyUid", "updatedUtcDateTime", "_load_id", "rec.*")


def stg_property_fees(raw_fees: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Fee definitions per property: scope, amount, tax rate and per-channel fee types.

    ``keep`` names raw columns passed through unchanged (e.g. ``_load_id``).
    """
    return raw_fees.select(*keep,
        F.col("uid").alias("property_fee_id"), F.col("propertyUid").alias("property_id"),
        F.col("name").alias("fee_name"), F.col("type").alias("fee_type"), F.col("scope").alias("fee_scope"),
        F.col("amount").cast(schemas.MONEY).alias("amount"), F.col("amountType").alias("amount_type"),
        F.col("taxationRate").cast(schemas.MONEY).alias("taxation_rate"),
        F.col("optional").alias("is_optional"), F.col("attestation").alias("has_attestation"),
        F.col("longTermStayExemption").alias("long_term_stay_exemption_days"),
        F.col("pmsType").alias("pms_fee_type"), F.col("airbnbType").alias("airbnb_fee_type"),
        F.col("bookingDotComType").alias("booking_dot_com_fee_type"),
        parse_instant(F.col("updatedUtcDateTime")).alias("updated_at_utc"))


def stg_property_photos(raw_photos: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Photos with five image sizes; an empty description becomes null."""
    return raw_photos.select(*keep,
        F.col("uid").alias("property_photo_id"), F.col("propertyUid").alias("property_id"),
        F.col("roomUid").alias("room_id"), F.col("airbnbRoomId").alias("airbnb_room_id"),
        nullif_empty(F.col("description")).alias("description"),
        F.col("displayOrder").cast("bigint").alias("display_order"),
        F.col("originalImageUrl").alias("original_image_url"),
        F.col("largeScaleImageUrl").alias("large_image_url"),
        F.col("mediumScaleImageUrl").alias("medium_image_url"),
        F.col("largeThumbnailScaleImageUrl").alias("large_thumbnail_url"),
        F.col("mediumThumbnailScaleImageUrl").alias("medium_thumbnail_url"),
        parse_instant(F.col("updatedUtcDateTime")).alias("updated_at_utc"))


def dim_property_photos(photos: DataFrame) -> DataFrame:
    """The staged photos in property and display order."""
    return photos.orderBy("property_id", "display_order")


def stg_property_rooms(raw_rooms: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rooms with five bed counts (0 when absent)."""
    beds = F.from_json("bedCounts", BED_COUNTS)
    r = raw_rooms.withColumn("_beds", beds)
    counts = {f"count_{snake}": F.coalesce(F.col(f"_beds.{camel}"), F.lit(0)).alias(f"count_{snake}")
              for camel, snake in (("singleBed", "single_bed"), ("doubleBed", "double_bed"),
                                   ("queenBed", "queen_bed"), ("kingBed", "king_bed"), ("sofaBed", "sofa_bed"))}
    return r.select(
        *keep, F.col("uid").alias("room_id"), F.col("propertyUid").alias("property_id"),
        F.col("roomType").alias("room_type"), F.col("roomNumber").cast("bigint").alias("room_number"),
        F.col("hasPrivateBathroom").alias("has_private_bathroom"), *counts.values(),
        parse_instant(F.col("updatedUtcDateTime")).alias("updated_at_utc"))


def dim_property_rooms(rooms: DataFrame) -> DataFrame:
    """The staged rooms in property and room-number order."""
    return rooms.orderBy("property_id", "room_number")


def stg_rate_multipliers(raw_multipliers: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Channel rate multipliers under the constant key ``global_rates``."""
    return raw_multipliers.select(
        *keep,
        F.lit("global_rates").alias("multiplier_id"),
        F.from_json("AIRBNB", MULTIPLIER).getField("value").alias("airbnb_rate_multiplier"),
        F.from_json("GOOGLE", MULTIPLIER).getField("value").alias("google_rate_multiplier"),
        F.from_json("BOOKING_COM", MULTIPLIER).getField("value").alias("booking_dot_com_rate_multiplier"))


MULTIPLIER_COLUMNS = ["airbnb_rate_multiplier", "google_rate_multiplier", "booking_dot_com_rate_multiplier"]


def timestamp_history(staged_versions: DataFrame, key: str) -> DataFrame:
    """History of a staged legacy model by its update time, replayed in load order.

    ``staged_versions`` holds every landed version with its ``_load_id``.
    """
    return history.replay_timestamp_history(staged_versions, [key], F.col("updated_at_utc"))


def multiplier_history(existing: DataFrame | None, staged: DataFrame, as_of: str) -> DataFrame:
    """History of the rate multipliers, versioned only on the three multipliers."""
    return history.apply_check_snapshot(existing, staged, ["multiplier_id"], MULTIPLIER_COLUMNS, as_of)
