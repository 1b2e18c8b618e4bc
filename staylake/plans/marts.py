"""Fact and dimension jobs of the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylake.plans.model import RentalModel


def fct_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Booking fact: every lead with its orders, property, agency and thread."""
    return RentalModel(spark, data_dir).fct_bookings


def fct_order_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment fact per order."""
    return RentalModel(spark, data_dir).fct_order_transactions


def fct_pricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily pricing fact per property and date."""
    return RentalModel(spark, data_dir).fct_pricing


def dim_guests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Guest dimension over booked leads."""
    return RentalModel(spark, data_dir).dim_guests


def dim_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thread dimension with response statistics."""
    return RentalModel(spark, data_dir).dim_threads


def dim_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide property dimension."""
    return RentalModel(spark, data_dir).dim_properties


def dim_property_amenities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight amenity flags per property."""
    return RentalModel(spark, data_dir).dim_property_amenities


def dim_property_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """House policy flags per property."""
    return RentalModel(spark, data_dir).dim_property_policies


def dim_agencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agencies with their active property count."""
    return RentalModel(spark, data_dir).dim_agencies


def dim_airbnb_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review dimension with date parts and flags."""
    return RentalModel(spark, data_dir).dim_airbnb_reviews


def dim_booking_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review-score dimension as percentages."""
    return RentalModel(spark, data_dir).dim_booking_reviews


def dim_promo_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promo codes ordered by status."""
    return RentalModel(spark, data_dir).dim_promo_codes


def dim_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employee dimension (the staged employees)."""
    return RentalModel(spark, data_dir).dim_employees


def dim_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message dimension (the staged messages)."""
    return RentalModel(spark, data_dir).dim_messages
