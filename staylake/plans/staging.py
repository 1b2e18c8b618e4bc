"""Staging model jobs: one typed, cleansed model per raw source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylake.plans.model import RentalModel


def stg_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """De-duplicated, typed messages."""
    return RentalModel(spark, data_dir).stg_messages


def stg_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Threads per (thread, lead) with span, distinct messages and email."""
    return RentalModel(spark, data_dir).stg_threads


def stg_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current orders with nights, rent amounts and reconciled fees."""
    return RentalModel(spark, data_dir).stg_orders


def stg_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current transactions with decimal amounts and UTC times."""
    return RentalModel(spark, data_dir).stg_transactions


def stg_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current leads with cleansed contact, guest id and stay dates."""
    return RentalModel(spark, data_dir).stg_leads


def stg_agencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agencies with renamed contact and address fields."""
    return RentalModel(spark, data_dir).stg_agencies


def stg_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agency employees from the landed employee lists."""
    return RentalModel(spark, data_dir).stg_employees


def stg_promo_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promo codes from the landed lists."""
    return RentalModel(spark, data_dir).stg_promo_codes


def stg_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current listings with nested objects flattened."""
    return RentalModel(spark, data_dir).stg_properties


def stg_airbnb_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airbnb-listed properties with review rating and count."""
    return RentalModel(spark, data_dir).stg_airbnb_data


def stg_booking_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Booking.com channel status per property."""
    return RentalModel(spark, data_dir).stg_booking_status


def stg_booking_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Booking.com channel settings per property."""
    return RentalModel(spark, data_dir).stg_booking_settings


def stg_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Property owners with cleansed names and phones."""
    return RentalModel(spark, data_dir).stg_owners


def stg_amenities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amenity rows per property."""
    return RentalModel(spark, data_dir).stg_amenities


def stg_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current calendar day per property and date."""
    return RentalModel(spark, data_dir).stg_calendar


def stg_channel_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel links per property and channel."""
    return RentalModel(spark, data_dir).stg_channel_links


def stg_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing descriptions per property and locale."""
    return RentalModel(spark, data_dir).stg_descriptions


def stg_property_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Owner bridge per property."""
    return RentalModel(spark, data_dir).stg_property_owners


def stg_airbnb_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current guest reviews with category ratings pivoted."""
    return RentalModel(spark, data_dir).stg_airbnb_reviews


def stg_booking_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Booking.com review scores per property."""
    return RentalModel(spark, data_dir).stg_booking_reviews


def stg_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """House rules per property and rule."""
    return RentalModel(spark, data_dir).stg_rules
