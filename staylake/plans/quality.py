"""Data-test jobs over the staging models and marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylake.operators import quality
from staylake.operators.quality import Relationship
from staylake.plans.model import RentalModel
from staylake.session import run_folder

UNIQUE_CHECKS = [("fct_bookings", "lead_id"), ("stg_messages", "message_id"),
                 ("stg_threads", "thread_id"), ("stg_orders", "order_id")]
NOT_NULL_CHECKS = {
    "stg_leads": ["lead_id", "property_id", "agency_id", "guest_id", "check_in_date"],
    "stg_orders": ["order_id", "lead_id", "currency", "total_nights"],
    "stg_transactions": ["transaction_id", "order_id", "amount", "created_at"],
}
RELATIONSHIPS = [
    Relationship("stg_orders.lead_id -> stg_leads.lead_id", "stg_orders", "lead_id", "stg_leads", "lead_id"),
    Relationship("stg_transactions.order_id -> stg_orders.order_id", "stg_transactions", "order_id",
                 "stg_orders", "order_id"),
    Relationship("stg_leads.property_id -> stg_properties.property_id", "stg_leads", "property_id",
                 "stg_properties", "property_id"),
    Relationship("stg_leads.agency_id -> stg_agencies.agency_id", "stg_leads", "agency_id",
                 "stg_agencies", "agency_id"),
    Relationship("stg_properties.agency_id -> stg_agencies.agency_id", "stg_properties", "agency_id",
                 "stg_agencies", "agency_id"),
]

# The columns that identify a row of each model.
MODEL_KEYS = {
    "stg_agencies": ["agency_id"], "stg_airbnb_data": ["property_id"], "stg_airbnb_reviews": ["review_id"],
    "stg_amenities": ["amenity_id", "property_id"], "stg_booking_reviews": ["property_id"],
    "stg_booking_settings": ["property_id"], "stg_booking_status": ["property_id"],
    "stg_calendar": ["property_id", "date"], "stg_channel_links": ["property_id", "channel"],
    "stg_descriptions": ["property_id", "locale"], "stg_employees": ["employee_id"], "stg_leads": ["lead_id"],
    "stg_messages": ["message_id", "thread_id", "lead_id", "created_at"], "stg_orders": ["order_id"],
    "stg_owners": ["owner_id"], "stg_promo_codes": ["promo_code_id"], "stg_properties": ["property_id"],
    "stg_property_owners": ["property_id"], "stg_rules": ["property_id", "rule"],
    "stg_threads": ["thread_id", "lead_id"], "stg_transactions": ["transaction_id"],
    "dim_agencies": ["agency_id"], "dim_airbnb_reviews": ["review_id"], "dim_booking_reviews": ["property_id"],
    "dim_guests": ["guest_id"], "dim_promo_codes": ["promo_code_id"], "dim_properties": ["property_id"],
    "dim_property_amenities": ["property_id"], "dim_property_policies": ["property_id"],
    "dim_threads": ["thread_id", "lead_id"], "fct_bookings": ["lead_id", "order_id"],
    "fct_order_transactions": ["order_id"], "fct_pricing": ["property_id", "date"],
}
# Key columns that may be null, and further columns that may not.
NULLABLE_KEYS = {("stg_descriptions", "locale"), ("fct_bookings", "order_id")}
REQUIRED = {
    "stg_agencies": ["agency_name", "base_currency"], "dim_agencies": ["agency_name", "base_currency"],
    "stg_properties": ["property_name", "property_type", "agency_id"], "dim_properties": ["property_name"],
    "stg_employees": ["agency_id"], "stg_leads": ["agency_id", "property_id"],
    "fct_bookings": ["agency_id", "property_id"], "stg_airbnb_reviews": ["property_id"],
    "stg_orders": ["lead_id"], "stg_transactions": ["order_id"], "stg_promo_codes": ["code"],
    "dim_promo_codes": ["code"], "stg_threads": ["created_at", "last_updated_at"],
    "fct_order_transactions": ["total_paid", "net_paid", "transaction_count"],
}
PARENTS = {
    **{(m, "property_id"): ("stg_properties", "property_id") for m in (
        "stg_airbnb_data", "stg_airbnb_reviews", "stg_amenities", "stg_booking_reviews", "stg_booking_settings",
        "stg_booking_status", "stg_calendar", "stg_channel_links", "stg_descriptions", "stg_property_owners",
        "stg_rules")},
    **{(m, "property_id"): ("dim_properties", "property_id") for m in (
        "dim_airbnb_reviews", "dim_booking_reviews", "dim_property_amenities", "dim_property_policies",
        "fct_pricing")},
    ("stg_properties", "agency_id"): ("stg_agencies", "agency_id"),
    ("stg_employees", "agency_id"): ("stg_agencies", "agency_id"),
    ("stg_property_owners", "owner_id"): ("stg_owners", "owner_id"),
}


def _models(m: RentalModel) -> dict[str, DataFrame]:
    names = {n for n, _ in UNIQUE_CHECKS} | set(NOT_NULL_CHECKS)
    names |= {r.child_model for r in RELATIONSHIPS} | {r.parent_model for r in RELATIONSHIPS}
    return {n: getattr(m, n) for n in names}


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicated key values of the unique checks."""
    m = RentalModel(spark, data_dir)
    parts = [quality.check_unique(getattr(m, model), model, col) for model, col in UNIQUE_CHECKS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null counts of required columns, one pass per model."""
    m = RentalModel(spark, data_dir)
    parts = [quality.check_not_null(getattr(m, model), model, cols) for model, cols in NOT_NULL_CHECKS.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Foreign keys with no parent row."""
    m = RentalModel(spark, data_dir)
    parts = [quality.check_relationship(getattr(m, r.child_model), getattr(m, r.parent_model), r)
             for r in RELATIONSHIPS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every data test with its failure count and pass flag."""
    m = RentalModel(spark, data_dir)
    return quality.quality_report(_models(m), UNIQUE_CHECKS, NOT_NULL_CHECKS, RELATIONSHIPS)


def model_test_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every unique, not-null and relationship test of all staging models and marts.

    The tested columns of each model are written once and tested from there,
    so no model is computed anew for each of its tests. Pass the result to
    :func:`staylake.operators.quality.assert_no_failures` to stop publishing.
    """
    m = RentalModel(spark, data_dir)
    folder = run_folder(spark, "model_tests")
    required = {model: [c for c in key if (model, c) not in NULLABLE_KEYS] + REQUIRED.get(model, [])
                for model, key in MODEL_KEYS.items()}
    tested = {}
    for model, key in MODEL_KEYS.items():
        columns = {*key, *required[model], *(c for child, c in PARENTS if child == model)}
        getattr(m, model).select(*sorted(columns)).write.parquet(f"{folder}/{model}")
        tested[model] = spark.read.parquet(f"{folder}/{model}")
    return quality.model_tests(tested, MODEL_KEYS, required, PARENTS)
