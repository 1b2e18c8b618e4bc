"""Staging models: typed, renamed, cleansed projections of the raw tables.

Each ``stg_*`` takes raw DataFrames (and for API-fed models the landed
responses) and returns one row per the model's grain. Functions that
stamp a run time take it as ``as_of`` instead of reading the clock.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylake import schemas
from staylake.functions.contacts import (DEFAULT_BLOCKED_EMAIL_TEXT, clean_email,
                                         clean_name, clean_phone, guest_key)
from staylake.functions.text import capitalize, nullif_empty, strip_ws
from staylake.functions.times import parse_date, parse_instant, parse_local_date, utc_literal
from staylake.operators.contacts import thread_lead_summary
from staylake.operators.conversations import dedupe_messages
from staylake.operators.fees import fee_total_columns
from staylake.operators.keys import latest_per_key, round_ratio
from staylake.sources.api import latest_record, records
from staylake.sources.tables import current_rows

DEFAULT_AS_OF = "2026-07-01T00:00:00Z"
MONEY = schemas.MONEY

# Owner phone area code -> country; anything else is Unknown.
AREA_CODE_COUNTRIES = {
    "1": "USA", "44": "United Kingdom", "33": "France", "49": "Germany", "34": "Spain",
    "39": "Italy", "20": "Egypt", "971": "UAE", "61": "Australia",
}


def _as_of(as_of: str) -> Column:
    return utc_literal(as_of).alias("updated_at_utc")


# ---------------------------------------------------------------- messages

def stg_messages(raw_messages: DataFrame) -> DataFrame:
    d = dedupe_messages(raw_messages)
    att = F.from_json("attachments", schemas.ATTACHMENTS)
    return d.select(
        F.col("uid").alias("message_id"), F.col("thread_uid").alias("thread_id"),
        F.col("lead_uid").alias("lead_id"), F.col("type").alias("channel"), "status",
        "sender_type", "subject", F.col("text").alias("body"),
        parse_instant(F.col("created_utc_date_time")).alias("created_at"),
        F.get(att, 0).getField("uri").alias("first_attachment_uri"))


def thread_spans(summary: DataFrame, *more: str) -> DataFrame:
    """Per (thread, lead) with a lead: first and last time and distinct messages.

    ``summary`` is :func:`thread_lead_summary` of the landed messages; ``more``
    names further columns of it to keep.
    """
    return summary.filter(F.col("lead_uid").isNotNull()).select(
        F.col("thread_uid").alias("thread_id"), F.col("lead_uid").alias("lead_id"),
        *more, "created_at", "last_updated_at", "message_count")


def stg_threads(raw_messages: DataFrame, summary: DataFrame | None = None) -> DataFrame:
    """Per (thread, lead): first and last time, distinct messages, thread email.

    ``summary`` is :func:`thread_lead_summary` of the same messages; the
    thread email also sees messages that have no lead.
    """
    if summary is None:
        summary = thread_lead_summary(raw_messages)
    # The summary has a row for each lead of a thread, which are few.
    thread = Window.partitionBy("thread_uid")
    return thread_spans(summary.withColumn("email", F.max_by("email", "email_order").over(thread)), "email")


def lead_threads(threads: DataFrame) -> DataFrame:
    """One thread per lead: with an email first, then newest, then lowest id."""
    order = [F.col("email").isNull().asc(), F.col("last_updated_at").desc_nulls_last(),
             F.col("thread_id").asc()]
    return latest_per_key(threads, ["lead_id"], order).select(
        "lead_id", "thread_id", F.col("email").alias("thread_email"))


# ---------------------------------------------------------------- leads

def stg_leads(raw_leads: DataFrame, threads: DataFrame,
              blocked: str = DEFAULT_BLOCKED_EMAIL_TEXT) -> DataFrame:
    """One cleansed row per current lead, with a thread-email fallback."""
    leads = current_rows(raw_leads).select(
        "uid", "property_uid", "agency_uid", "type", "source", "status",
        "check_in_local_date_time", "check_out_local_date_time", "booked_utc_date_time",
        F.from_json("assignee", schemas.ASSIGNEE).alias("asg"),
        F.from_json("metadata", schemas.LEAD_METADATA).alias("meta"),
        F.from_json("guest_information", schemas.GUEST_INFORMATION).alias("gi"))
    chosen = lead_threads(threads)
    j = leads.join(chosen, leads["uid"] == chosen["lead_id"], "left")
    raw_email = F.coalesce(F.col("gi.email"), F.col("thread_email"))
    email = clean_email(raw_email, blocked)
    phone = clean_phone(F.col("gi.phoneNumber"))
    first = clean_name(F.col("gi.firstName"))
    last = clean_name(F.col("gi.lastName"))
    return j.select(
        F.col("uid").alias("lead_id"), F.col("property_uid").alias("property_id"),
        F.col("agency_uid").alias("agency_id"),
        guest_key(email, phone, first, last).alias("guest_id"),
        F.col("type").alias("lead_type"),
        F.when(F.col("source") == "PMS_API", "DIRECT_WEBSITE").otherwise(F.col("source"))
        .alias("lead_source"),
        F.col("status").alias("lead_status"),
        first.alias("guest_first_name"), last.alias("guest_last_name"),
        email.alias("guest_email"), phone.alias("guest_phone"),
        F.col("gi.adultCount").alias("adult_count"), F.col("gi.childrenCount").alias("children_count"),
        F.col("gi.infantCount").alias("infant_count"), F.col("gi.petCount").alias("pet_count"),
        F.col("asg.uid").alias("assignee_id"),
        parse_local_date(F.col("check_in_local_date_time")).alias("check_in_date"),
        parse_local_date(F.col("check_out_local_date_time")).alias("check_out_date"),
        parse_instant(F.col("booked_utc_date_time")).alias("booked_at"),
        parse_instant(F.col("meta.createdUtcDateTime")).alias("created_at"),
        parse_instant(F.col("meta.updatedUtcDateTime")).alias("updated_at"),
        F.col("thread_id").alias("_thread_id"), F.col("thread_email").alias("_thread_email"))


# ---------------------------------------------------------------- orders & payments

def stg_orders(raw_orders: DataFrame) -> DataFrame:
    o = fee_total_columns(current_rows(raw_orders))
    rent = F.from_json("rent", schemas.ORDER_RENT)
    o = o.withColumn("_rent", rent)
    nights = F.when(F.col("_rent.rentBreakdowns").isNotNull(), F.size("_rent.rentBreakdowns"))
    return o.select(
        F.col("uid").alias("order_id"), F.col("lead_uid").alias("lead_id"), "currency",
        nights.cast("int").alias("total_nights"),
        F.col("_rent.grossPrice").alias("rent_gross_amount"),
        F.col("_rent.netPrice").alias("rent_net_amount"),
        F.col("total_fees").cast(MONEY).alias("total_fees"),
        F.col("cleaning").cast(MONEY).alias("total_cleaning_fee"),
        "total_amount", "total_taxes_amount",
        parse_instant(F.col("updated_utc_date_time")).alias("updated_at"))


def stg_transactions(raw_transactions: DataFrame) -> DataFrame:
    t = current_rows(raw_transactions)
    return t.select(
        F.col("uid").alias("transaction_id"), F.col("order_uid").alias("order_id"), "type", "status",
        F.col("amount").cast(MONEY).alias("amount"), F.col("manual").alias("is_manual"),
        parse_instant(F.col("created_zoned_date_time")).alias("created_at"))


# ---------------------------------------------------------------- agency, staff, promos

def stg_agencies(raw_agency: DataFrame) -> DataFrame:
    return raw_agency.select(
        F.col("uid").alias("agency_id"), F.col("name").alias("agency_name"),
        F.col("agency_email_address").alias("agency_email"), F.col("phone_number").alias("phone"),
        "website", F.col("currency").alias("base_currency"), "address1", "city", "state",
        "zip_code", "country_code")


def stg_employees(responses: DataFrame) -> DataFrame:
    r = latest_record(records(responses, "employees", schemas.EMPLOYEE_RECORD)
                      .withColumn("uid", F.col("rec.uid")), ["uid"])
    return r.select(
        F.col("uid").alias("employee_id"), F.col("rec.agencyUid").alias("agency_id"),
        F.concat(F.coalesce(F.col("rec.firstName"), F.lit("")), F.lit(" "),
                 F.coalesce(F.col("rec.lastName"), F.lit(""))).alias("full_name"),
        F.col("rec.email").alias("email"), F.col("rec.role").alias("role"),
        F.col("rec.phoneNumber").alias("phone"))


def stg_promo_codes(responses: DataFrame) -> DataFrame:
    r = latest_record(records(responses, "promo_codes", schemas.PROMO_CODE_RECORD)
                      .withColumn("uid", F.col("rec.uid")), ["uid"])
    return r.select(
        F.col("uid").alias("promo_code_id"),
        F.coalesce(F.col("rec.propertyUid"), F.lit("All")).alias("property_id"),
        F.col("rec.agencyUid").alias("agency_id"), F.col("rec.code").alias("code"),
        F.col("rec.type").alias("type"), F.col("rec.value").alias("value"),
        F.col("rec.status").alias("status"), F.col("rec.singleUsage").alias("is_single_use"),
        parse_instant(F.col("rec.validFromUtcDateTime")).alias("valid_from"),
        parse_instant(F.col("rec.validToUtcDateTime")).alias("valid_to"),
        parse_instant(F.col("rec.expirationUtcDateTime")).alias("expires_at"))


# ---------------------------------------------------------------- properties

def parsed_properties(raw_properties: DataFrame) -> DataFrame:
    """Current properties with their JSON columns parsed."""
    p = current_rows(raw_properties)
    return p.select(
        "*", F.from_json("area", schemas.AREA).alias("_area"),
        F.from_json("address", schemas.ADDRESS).alias("_addr"),
        F.from_json("availability", schemas.AVAILABILITY).alias("_avail"),
        F.from_json("pricing", schemas.PRICING).alias("_price"),
        F.from_json("booking_dot_com_data", schemas.BOOKING_DOT_COM_DATA).alias("_bdc"),
        F.from_json("airbnb_data", schemas.AIRBNB_DATA).alias("_abnb"))


def stg_properties(raw_properties: DataFrame, as_of: str = DEFAULT_AS_OF,
                   with_state: bool = False) -> DataFrame:
    p = parsed_properties(raw_properties)
    extra = [F.col("_addr.state").alias("state")] if with_state else []
    return p.select(
        F.col("uid").alias("property_id"), F.col("agency_uid").alias("agency_id"),
        F.col("name").alias("property_name"), "property_type", "is_active", "bedrooms",
        F.col("bathrooms").cast(MONEY).alias("bathrooms"),
        F.col("_addr.city").alias("city"), F.col("_addr.countryCode").alias("country_code"),
        F.col("_addr.latitude").alias("latitude"),
        F.col("_avail.baseGuests").alias("base_guests"),
        F.col("_price.currency").alias("currency"), F.col("_price.dailyRate").alias("daily_rate"),
        F.col("_price.cleaningFee").alias("cleaning_fee"),
        F.col("_bdc.active").alias("booking_active"), F.col("_abnb.airbnbId").alias("airbnb_id"),
        _as_of(as_of), *extra)


def current_reviews(raw_reviews: DataFrame) -> DataFrame:
    return current_rows(raw_reviews)


def stg_airbnb_data(raw_properties: DataFrame, raw_reviews: DataFrame) -> DataFrame:
    p = parsed_properties(raw_properties)
    p = p.filter(F.col("_abnb.airbnbId").isNotNull() & (strip_ws(F.col("_abnb.airbnbId")) != ""))
    reviews = current_reviews(raw_reviews).groupBy(F.col("property_uid").alias("property_id")).agg(
        F.sum("rating").alias("_sum"), F.count("rating").alias("_rated"),
        F.count(F.lit(1)).alias("total_reviews"))
    j = p.select(F.col("uid").alias("property_id"), F.col("_abnb.airbnbId").alias("airbnb_id"),
                 F.col("_abnb.active").alias("is_active_for_airbnb")).join(reviews, "property_id", "left")
    return j.select("property_id", "airbnb_id", "is_active_for_airbnb",
                    round_ratio(F.col("_sum"), F.col("_rated"), 2).alias("average_review_score"),
                    F.coalesce(F.col("total_reviews"), F.lit(0)).cast("bigint").alias("total_reviews"))


def stg_booking_status(responses: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    r = latest_record(records(responses, "booking_status", schemas.BOOKING_STATUS_RECORD), ["parent_key"])
    return r.select(F.col("parent_key").alias("property_id"), F.col("rec.status").alias("channel_status"),
                    F.col("_load_id").alias("load_id"), _as_of(as_of))


def stg_booking_settings(responses: DataFrame) -> DataFrame:
    r = records(responses, "booking_settings", schemas.BOOKING_SETTINGS_RECORD)
    r = latest_record(r.filter(F.col("rec.hotelId").isNotNull()), ["parent_key"])
    return r.select(
        F.col("parent_key").alias("property_id"), F.col("rec.hotelId").alias("hotel_id"),
        F.col("rec.roomId").alias("room_id"), F.col("rec.roomType").alias("room_type"),
        F.col("rec.roomName").alias("room_name"), F.col("rec.bookingType").alias("booking_type"),
        F.col("rec.cancellationPolicyCode").alias("cancellation_policy_code"),
        F.col("rec.primaryContactUid").alias("primary_contact_id"),
        F.col("rec.primaryCheckInMethod.type").alias("primary_check_in_type"),
        F.col("rec.primaryCheckInMethod.brandName").alias("primary_check_in_brand"),
        F.col("rec.alternativeCheckInMethod.type").alias("alternative_check_in_type"),
        F.col("rec.alternativeCheckInMethod.when").alias("alternative_check_in_when"),
        F.col("rec.alternativeCheckInMethod.how").alias("alternative_check_in_how"))


def area_code_country(code: Column) -> Column:
    lookup = F.create_map(*[F.lit(x) for kv in AREA_CODE_COUNTRIES.items() for x in kv])
    return F.coalesce(F.try_element_at(lookup, code), F.lit("Unknown"))


def stg_owners(responses: DataFrame) -> DataFrame:
    r = latest_record(records(responses, "owners", schemas.OWNER_RECORD)
                      .withColumn("uid", F.col("rec.uid")), ["uid"])
    perms = F.col("rec.permissionTypes")
    return r.select(
        F.col("uid").alias("owner_id"), capitalize(F.col("rec.firstName")).alias("first_name"),
        capitalize(F.col("rec.lastName")).alias("last_name"), F.col("rec.email").alias("email"),
        F.regexp_replace(F.col("rec.phoneNumber"), "[^0-9]", "").alias("phone"),
        area_code_country(F.col("rec.phoneNumberAreaCode")).alias("country"),
        F.col("rec.isActive").alias("is_active"),
        F.when(F.size(perms) > 0, F.array_join(perms, ", ")).alias("permissions"),
        F.col("rec.agencyCommissionRate").alias("commission_rate"))


def stg_amenities(responses: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    r = records(responses, "property_amenities", schemas.AMENITY_RECORD).withColumn("uid", F.col("rec.uid"))
    r = latest_record(r, ["uid", "parent_key"])
    return r.select(F.col("uid").alias("amenity_id"), F.col("parent_key").alias("property_id"),
                    F.col("rec.amenity").alias("amenity"), F.col("rec.category").alias("category"),
                    F.col("rec.description").alias("description"), _as_of(as_of))


def stg_calendar(raw_calendar: DataFrame) -> DataFrame:
    c = current_rows(raw_calendar, ("property_uid", "date"))
    return c.select(
        F.col("property_uid").alias("property_id"), parse_date(F.col("date")).alias("date"),
        F.col("pricing__value").cast(MONEY).alias("price"), F.col("pricing__currency").alias("currency"),
        F.col("availability__unavailable").alias("is_unavailable"),
        F.col("availability__unavailability_reason").alias("unavailability_reason"),
        F.col("availability__minimum_stay_length").alias("min_stay"),
        F.col("availability__maximum_stay_length").alias("max_stay"),
        F.col("availability__available_for_check_in").alias("can_check_in"),
        F.col("availability__available_for_check_out").alias("can_check_out"),
        F.col("adjusted_by_custom_pricing_period").alias("custom_pricing"))


def stg_channel_links(responses: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    r = records(responses, "property_channel_links", schemas.CHANNEL_LINK_RECORD) \
        .withColumn("channel", F.col("rec.channel"))
    r = latest_record(r, ["parent_key", "channel"])
    return r.select(F.col("parent_key").alias("property_id"), "channel",
                    nullif_empty(F.col("rec.url")).alias("url"), _as_of(as_of))


def description_records(responses: DataFrame, dropped_locale: str = "en-US") -> DataFrame:
    """Description records after the ingest filter (null locales stay)."""
    r = records(responses, "property_descriptions", schemas.DESCRIPTION_RECORD)
    return r.filter(~F.col("rec.locale").eqNullSafe(F.lit(dropped_locale)))


def stg_descriptions(responses: DataFrame, dropped_locale: str = "en-US") -> DataFrame:
    r = description_records(responses, dropped_locale).withColumn("locale", F.col("rec.locale"))
    r = latest_record(r, ["parent_key", "locale"])
    return r.select(
        F.col("parent_key").alias("property_id"), "locale", F.col("rec.name").alias("public_name"),
        F.col("rec.summary").alias("summary"),
        nullif_empty(F.col("rec.shortSummary")).alias("short_summary"),
        F.col("rec.neighbourhood").alias("neighbourhood"), F.col("rec.access").alias("access"),
        F.col("rec.space").alias("space"), F.col("rec.notes").alias("notes"))


def stg_property_owners(responses: DataFrame) -> DataFrame:
    r = latest_record(records(responses, "property_owner", schemas.PROPERTY_OWNER_RECORD), ["parent_key"])
    return r.select(
        F.col("parent_key").alias("property_id"), F.col("rec.owner.uid").alias("owner_id"),
        F.col("rec.copyOwnerWhenBookingConfirmed").alias("copy_owner_when_booking_confirmed"),
        F.col("rec.collectAndRemitTaxes").alias("collect_and_remit_taxes"),
        F.col("rec.ownerNotes").alias("owner_notes"))


# Category spellings that fill the six rating columns; a null category
# counts as Communication, while COMMUNICATION is ignored.
REVIEW_CATEGORIES = {
    "rating_accuracy": "ACCURACY", "rating_cleanliness": "CLEANLINESS",
    "rating_checkin": "CHECKIN", "rating_value": "VALUE", "rating_location": "LOCATION",
    "rating_communication": "Communication",
}


def stg_airbnb_reviews(raw_reviews: DataFrame) -> DataFrame:
    """Reviews with category ratings pivoted in-row (no explode, no shuffle)."""
    r = current_reviews(raw_reviews).withColumn(
        "_cats", F.coalesce(F.from_json("rating_categories", schemas.RATING_CATEGORIES), F.array()))

    def cat(c: Column) -> Column:
        return F.coalesce(c.getField("category"), F.lit("Communication"))

    def rated_as(value: str):
        return lambda c: (cat(c) == value) & c.getField("rate").isNotNull()

    ratings = [
        F.array_max(F.transform(F.filter("_cats", rated_as(value)),
                                lambda c: c.getField("rate"))).alias(name)
        for name, value in REVIEW_CATEGORIES.items()]
    comments = F.filter(F.transform("_cats", lambda c: c.getField("comment")), lambda x: x.isNotNull())
    return r.select(
        F.col("uid").alias("review_id"), F.col("property_uid").alias("property_id"),
        F.col("lead_uid").alias("lead_id"),
        F.to_date(parse_instant(F.col("creation_date"))).alias("review_date"),
        F.col("guest_name").alias("author_name"), F.col("rating").alias("overall_rating"),
        F.col("public_review").alias("content"),
        F.when(F.size(comments) > 0, F.array_join(comments, "\n")).alias("comments"), *ratings)


SCORE_FIELDS = {
    "reply_score": "replyScore", "content_score": "contentScore", "review_score": "reviewScore",
    "quality_rating_score": "qualityRatingScore", "work_friendly_score": "workFriendlyScore",
}


def review_score_columns(rec: Column) -> list[Column]:
    return [rec.getField(field).getField("score").alias(name) for name, field in SCORE_FIELDS.items()]


def stg_booking_reviews(responses: DataFrame) -> DataFrame:
    r = latest_record(records(responses, "reviews_booking", schemas.REVIEW_SCORES_RECORD), ["parent_key"])
    return r.select(F.col("parent_key").alias("property_id"), *review_score_columns(F.col("rec")),
                    F.col("rec.contentScore.maxScore").alias("max_score"))


def stg_rules(responses: DataFrame) -> DataFrame:
    r = records(responses, "property_rules", schemas.RULE_RECORD).withColumn("rule", F.col("rec.rule"))
    r = latest_record(r, ["parent_key", "rule"])
    return r.select(F.col("parent_key").alias("property_id"), "rule",
                    F.col("rec.channels.AIRBNB").alias("airbnb"),
                    F.col("rec.channels.BOOKINGDOTCOM").alias("booking_com"),
                    F.col("rec.channels.GOOGLE").alias("google"))
