"""The rental data model assembled from a folder of landed tables."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.functions.contacts import DEFAULT_BLOCKED_EMAIL_TEXT
from staylake.operators import contacts, conversations, marts, staging
from staylake.session import ensure_utc
from staylake.sources import api, seeds
from staylake.sources.tables import current_rows, read_table


class RentalModel:
    """Lazily built staging models and marts over one data folder.

    Every attribute is a lazy DataFrame; building one runs nothing. Shared
    inputs are defined once so Catalyst sees one plan per consumer.
    """

    def __init__(self, spark: SparkSession, data_dir: str, *, as_of: str = staging.DEFAULT_AS_OF,
                 blocked_email_text: str = DEFAULT_BLOCKED_EMAIL_TEXT, loads_before: str | None = None):
        """``loads_before`` leaves out what was landed in that load or later."""
        ensure_utc(spark)
        self.spark = spark
        self.data_dir = data_dir
        self.as_of = as_of
        self.blocked = blocked_email_text
        self.loads_before = loads_before
        self._raw: dict[str, DataFrame] = {}

    def raw(self, name: str) -> DataFrame:
        """A landed table, read once per model (the footer read is not free)."""
        if name not in self._raw:
            rows = read_table(self.spark, self.data_dir, name)
            if self.loads_before is not None and name.startswith("raw_"):
                rows = rows.filter(F.col("_load_id") < self.loads_before)
            self._raw[name] = rows
        return self._raw[name]

    @cached_property
    def responses(self) -> DataFrame:
        return api.read_responses(self.spark, self.data_dir)

    @cached_property
    def current_leads(self) -> DataFrame:
        return current_rows(self.raw("raw_leads"))

    @cached_property
    def calling_codes(self) -> DataFrame:
        return seeds.load_calling_codes(self.raw("calling_codes"))

    # messages
    @cached_property
    def deduped_messages(self) -> DataFrame:
        return conversations.dedupe_messages(self.raw("raw_messages"))

    @cached_property
    def thread_summary(self) -> DataFrame:
        return contacts.thread_lead_summary(self.raw("raw_messages"))

    @cached_property
    def thread_emails(self) -> DataFrame:
        return contacts.thread_emails(self.thread_summary)

    @cached_property
    def stg_messages(self) -> DataFrame:
        return staging.stg_messages(self.raw("raw_messages"))

    @cached_property
    def stg_threads(self) -> DataFrame:
        return staging.stg_threads(self.raw("raw_messages"), self.thread_summary)

    @cached_property
    def thread_spans(self) -> DataFrame:
        return staging.thread_spans(self.thread_summary)

    @cached_property
    def thread_activity(self) -> DataFrame:
        return conversations.thread_activity(self.deduped_messages)

    @cached_property
    def response_times(self) -> DataFrame:
        return conversations.response_times(self.deduped_messages)

    # leads, orders, payments
    @cached_property
    def stg_leads_internal(self) -> DataFrame:
        return staging.stg_leads(self.raw("raw_leads"), self.stg_threads, self.blocked)

    @cached_property
    def stg_leads(self) -> DataFrame:
        return self.stg_leads_internal.drop("_thread_id", "_thread_email")

    @cached_property
    def stg_orders(self) -> DataFrame:
        return staging.stg_orders(self.raw("raw_orders"))

    @cached_property
    def stg_transactions(self) -> DataFrame:
        return staging.stg_transactions(self.raw("raw_transactions"))

    @cached_property
    def stg_agencies(self) -> DataFrame:
        return staging.stg_agencies(self.raw("raw_agency"))

    # properties
    @cached_property
    def stg_properties_with_state(self) -> DataFrame:
        return staging.stg_properties(self.raw("raw_properties"), self.as_of, with_state=True)

    @cached_property
    def stg_properties(self) -> DataFrame:
        return self.stg_properties_with_state.drop("state")

    @cached_property
    def stg_airbnb_data(self) -> DataFrame:
        return staging.stg_airbnb_data(self.raw("raw_properties"), self.raw("raw_property_reviews_airbnb"))

    @cached_property
    def stg_calendar(self) -> DataFrame:
        return staging.stg_calendar(self.raw("raw_property_calendar"))

    @cached_property
    def stg_airbnb_reviews(self) -> DataFrame:
        return staging.stg_airbnb_reviews(self.raw("raw_property_reviews_airbnb"))

    # API-fed models
    @cached_property
    def stg_employees(self) -> DataFrame:
        return staging.stg_employees(self.responses)

    @cached_property
    def stg_promo_codes(self) -> DataFrame:
        return staging.stg_promo_codes(self.responses)

    @cached_property
    def stg_booking_status(self) -> DataFrame:
        return staging.stg_booking_status(self.responses, self.as_of)

    @cached_property
    def stg_booking_settings(self) -> DataFrame:
        return staging.stg_booking_settings(self.responses)

    @cached_property
    def stg_owners(self) -> DataFrame:
        return staging.stg_owners(self.responses)

    @cached_property
    def stg_amenities(self) -> DataFrame:
        return staging.stg_amenities(self.responses, self.as_of)

    @cached_property
    def stg_channel_links(self) -> DataFrame:
        return staging.stg_channel_links(self.responses, self.as_of)

    @cached_property
    def stg_descriptions(self) -> DataFrame:
        return staging.stg_descriptions(self.responses)

    @cached_property
    def stg_property_owners(self) -> DataFrame:
        return staging.stg_property_owners(self.responses)

    @cached_property
    def stg_booking_reviews(self) -> DataFrame:
        return staging.stg_booking_reviews(self.responses)

    @cached_property
    def stg_rules(self) -> DataFrame:
        return staging.stg_rules(self.responses)

    # marts
    @cached_property
    def fct_bookings_internal(self) -> DataFrame:
        return marts.fct_bookings(self.stg_leads_internal, self.stg_orders, self.stg_properties,
                                  self.stg_agencies, keep_internal=True)

    @cached_property
    def fct_bookings(self) -> DataFrame:
        return self.fct_bookings_internal.select(*marts.FCT_BOOKINGS_COLUMNS)

    @cached_property
    def order_revenue(self) -> DataFrame:
        leads = self.current_leads.select(F.col("uid").alias("lead_id"), F.col("status").alias("lead_status"))
        return marts.order_revenue(leads, self.stg_orders)

    @cached_property
    def fct_order_transactions(self) -> DataFrame:
        return marts.fct_order_transactions(self.stg_transactions)

    @cached_property
    def fct_pricing(self) -> DataFrame:
        return marts.fct_pricing(self.stg_calendar)

    @cached_property
    def dim_guests(self) -> DataFrame:
        return marts.dim_guests(self.fct_bookings_internal, self.fct_order_transactions, self.calling_codes)

    @cached_property
    def dim_threads(self) -> DataFrame:
        return marts.dim_threads(self.thread_spans, self.thread_activity, self.response_times)

    @cached_property
    def dim_properties(self) -> DataFrame:
        return marts.dim_properties(self.stg_properties_with_state, self.stg_descriptions,
                                    self.stg_property_owners, self.stg_owners, self.stg_airbnb_data,
                                    self.stg_booking_status, self.stg_booking_settings)

    @cached_property
    def dim_property_amenities(self) -> DataFrame:
        return marts.dim_property_amenities(self.stg_properties, self.stg_amenities)

    @cached_property
    def dim_property_policies(self) -> DataFrame:
        return marts.dim_property_policies(self.stg_rules)

    @cached_property
    def dim_agencies(self) -> DataFrame:
        return marts.dim_agencies(self.stg_agencies, self.stg_properties)

    @cached_property
    def dim_airbnb_reviews(self) -> DataFrame:
        return marts.dim_airbnb_reviews(self.stg_airbnb_reviews)

    @cached_property
    def dim_booking_reviews(self) -> DataFrame:
        return marts.dim_booking_reviews(self.stg_booking_reviews)

    @cached_property
    def dim_promo_codes(self) -> DataFrame:
        return marts.dim_promo_codes(self.stg_promo_codes)

    @cached_property
    def dim_employees(self) -> DataFrame:
        return self.stg_employees

    @cached_property
    def dim_messages(self) -> DataFrame:
        return self.stg_messages
