"""Facts and dimensions of the star schema, built from staging models.

Joins are plain equi-joins left to Catalyst and AQE: small dimension
sides are broadcast at run time when their measured size allows it, and
skewed keys (leads concentrate on a few properties) are split by AQE's
skew-join handling. Aggregations run before joins wherever possible.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylake import schemas
from staylake.operators.contacts import phone_country, validity

MONEY = schemas.MONEY

AMENITY_FLAGS = {
    "has_wifi": ("HAS_INTERNET_WIFI", "HAS_PAID_WIFI"),
    "has_pool": ("HAS_POOL", "HAS_HEATED_POOL", "HAS_INDOOR_POOL", "HAS_COMMUNAL_POOL"),
    "has_kitchen": ("HAS_KITCHEN",),
    "has_air_conditioning": ("HAS_AIR_CONDITIONING",),
    "has_free_parking": ("HAS_FREE_PARKING", "HAS_FREE_STREET_PARKING"),
    "has_hot_tub": ("HAS_JACUZZI", "HAS_HOT_TUB"),
    "has_washer": ("HAS_WASHER",),
    "has_safety": ("HAS_SMOKE_DETECTOR", "HAS_FIRE_EXTINGUISHER"),
}

# Rules whose presence makes a policy flag true, and rules whose presence
# makes it false.
PRESENT_MEANS_TRUE = {
    "is_smoking_allowed": "ALLOWS_SMOKING", "is_pet_friendly": "ALLOWS_PETS",
    "is_event_friendly": "IS_EVENT_FRIENDLY", "is_family_friendly": "IS_FAMILY_FRIENDLY",
}
PRESENT_MEANS_FALSE = {
    "is_children_friendly": "CHILDREN_NOT_ALLOWED", "is_infant_friendly": "INFANT_NOT_ALLOWED",
}

FCT_BOOKINGS_COLUMNS = [
    "lead_id", "order_id", "property_id", "agency_id", "thread_id", "property_name",
    "property_city", "agency_name", "base_currency", "lead_status", "guest_id", "guest_email",
    "total_guests", "check_in_date", "total_nights", "lead_time_days", "rent_gross", "rent_net",
    "total_fees", "gross_revenue", "average_daily_rate", "channel_commission", "booked_at",
    "lead_updated_at", "order_updated_at"]


def daily_rate() -> Column:
    """The rent of a staged order per night."""
    nights = F.col("total_nights")
    return F.when((nights != 0) & F.col("rent_gross_amount").isNotNull(),
                  F.round(F.col("rent_gross_amount") / nights, 2)).cast(MONEY)


def fct_bookings(leads: DataFrame, orders: DataFrame, properties: DataFrame,
                 agencies: DataFrame, keep_internal: bool = False) -> DataFrame:
    """Every lead with each of its orders and its property, agency and thread.

    ``leads`` is :func:`staylake.operators.staging.stg_leads` output (it
    carries the chosen thread per lead).
    """
    o = orders.select("order_id", F.col("lead_id").alias("_o_lead"), "total_nights",
                      "rent_gross_amount", "rent_net_amount", F.col("total_fees").alias("_fees"),
                      F.col("updated_at").alias("order_updated_at"))
    p = properties.select(F.col("property_id").alias("_p_id"), "property_name",
                          F.col("city").alias("property_city"))
    a = agencies.select(F.col("agency_id").alias("_a_id"), "agency_name", "base_currency")
    j = (leads.join(o, leads["lead_id"] == o["_o_lead"], "left")
         .join(p, leads["property_id"] == p["_p_id"], "left")
         .join(a, leads["agency_id"] == a["_a_id"], "left"))
    zero = F.lit(0).cast(MONEY)
    gross = F.coalesce(F.col("rent_gross_amount"), zero)
    net = F.coalesce(F.col("rent_net_amount"), zero)
    fees = F.coalesce(F.col("_fees"), zero)
    nights = F.col("total_nights")
    guests = (F.coalesce(F.col("adult_count"), F.lit(0)) + F.coalesce(F.col("children_count"), F.lit(0))
              + F.coalesce(F.col("infant_count"), F.lit(0)))
    out = j.select(
        "lead_id", "order_id", "property_id", "agency_id", F.col("_thread_id").alias("thread_id"),
        "property_name", "property_city", "agency_name", "base_currency", "lead_status", "guest_id",
        F.coalesce(F.col("guest_email"), F.col("_thread_email")).alias("guest_email"),
        guests.cast("bigint").alias("total_guests"), "check_in_date",
        F.coalesce(nights, F.lit(0)).cast("int").alias("total_nights"),
        F.datediff("check_in_date", F.to_date("booked_at")).cast("int").alias("lead_time_days"),
        gross.cast(MONEY).alias("rent_gross"), net.cast(MONEY).alias("rent_net"),
        fees.cast(MONEY).alias("total_fees"), (gross + fees).cast(MONEY).alias("gross_revenue"),
        daily_rate().alias("average_daily_rate"),
        (gross - net).cast(MONEY).alias("channel_commission"),
        "booked_at", F.col("updated_at").alias("lead_updated_at"), "order_updated_at",
        *([F.col("created_at").alias("_lead_created_at"),
           F.col("guest_first_name").alias("_first_name"),
           F.col("guest_last_name").alias("_last_name"),
           F.col("guest_phone").alias("_phone")] if keep_internal else []))
    return out


def order_revenue(leads: DataFrame, orders: DataFrame) -> DataFrame:
    """What the booking fact says on revenue, for leads with an order.

    ``leads`` has ``lead_id`` and ``lead_status``. Threads, listings and
    agencies add nothing to these columns, so they aren't read.
    """
    zero = F.lit(0).cast(MONEY)
    gross = F.coalesce("rent_gross_amount", zero) + F.coalesce("total_fees", zero)
    return orders.join(leads, "lead_id").select(
        "lead_id", "order_id", "lead_status", gross.cast(MONEY).alias("gross_revenue"),
        F.col("updated_at").alias("order_updated_at"))


def fct_order_transactions(transactions: DataFrame) -> DataFrame:
    t = transactions.filter(F.col("status") == "SUCCESS")
    zero = F.lit(0).cast(MONEY)
    paid = F.coalesce(F.sum(F.when(F.col("type") == "SALE", F.col("amount"))), zero)
    refunded = F.coalesce(F.sum(F.when(F.col("type") == "REFUND", F.col("amount"))), zero)
    agg = t.groupBy("order_id").agg(
        paid.cast(MONEY).alias("total_paid"), refunded.cast(MONEY).alias("total_refunded"),
        F.min("created_at").alias("first_payment_at"), F.max("created_at").alias("last_payment_at"),
        F.count(F.lit(1)).alias("transaction_count"),
        F.coalesce(F.bool_or(F.col("is_manual") == F.lit(True)), F.lit(False)).alias("has_manual"))
    return agg.select("order_id", "total_paid", "total_refunded",
                      (F.col("total_paid") - F.col("total_refunded")).cast(MONEY).alias("net_paid"),
                      "first_payment_at", "last_payment_at", "transaction_count", "has_manual")


def fct_pricing(calendar: DataFrame) -> DataFrame:
    dow = F.dayofweek("date")
    reason = F.col("unavailability_reason")
    return calendar.select(
        "property_id", "date", "price", F.year("date").alias("year"), F.month("date").alias("month"),
        F.date_format("date", "MMMM").alias("month_name"), dow.alias("day_of_week"),
        dow.isin(1, 7).alias("is_weekend"), (~F.col("is_unavailable")).alias("is_available"),
        reason.eqNullSafe(F.lit("BOOKING")).alias("is_booked"),
        reason.eqNullSafe(F.lit("BLOCK")).alias("is_blocked"),
        reason.eqNullSafe(F.lit("INQUIRY")).alias("is_inquiry"))


def dim_guests(bookings_internal: DataFrame, order_payments: DataFrame, codes: DataFrame) -> DataFrame:
    """One row per guest over booked leads.

    ``bookings_internal`` is ``fct_bookings(..., keep_internal=True)``.
    Payments are reduced to one row per order before the join, and guests
    are reduced with partial aggregation, so a guest with many bookings
    never gathers into one task before the final merge.
    """
    b = bookings_internal.filter((F.col("lead_status") == "BOOKED") & F.col("guest_id").isNotNull())
    pay = order_payments.select(F.col("order_id").alias("_pay_order"), "net_paid")
    b = b.join(pay, b["order_id"] == pay["_pay_order"], "left")
    latest = F.struct(F.col("booked_at").isNotNull(), F.col("booked_at"), F.col("lead_id"),
                      F.coalesce(F.col("order_id"), F.lit("")))
    contact = F.struct(F.col("_first_name").alias("first_name"), F.col("_last_name").alias("last_name"),
                       F.col("guest_email").alias("email"), F.col("_phone").alias("phone"))
    g = b.groupBy("guest_id").agg(
        F.max_by(contact, latest).alias("c"),
        F.min("booked_at").alias("first_booked_at"), F.max("booked_at").alias("last_booked_at"),
        F.count(F.lit(1)).alias("total_bookings"),
        F.coalesce(F.sum("net_paid"), F.lit(0)).cast(MONEY).alias("total_paid"),
        F.min("_lead_created_at").alias("profile_created_at"))
    g = g.select("guest_id", "c.*", "first_booked_at", "last_booked_at", "total_bookings",
                 "total_paid", "profile_created_at")
    pc = phone_country(g, codes, "phone")
    return pc.select(
        "guest_id", "first_name", "last_name", "email", "phone", "calling_code", "local_number",
        F.col("country_name").alias("country"),
        validity(F.col("phone"), F.col("calling_code"), F.col("expected_regex"),
                 F.col("local_number")).alias("is_valid"),
        "first_booked_at", "last_booked_at", "total_bookings", "total_paid", "profile_created_at")


def dim_threads(threads: DataFrame, activity: DataFrame, responses: DataFrame) -> DataFrame:
    act = activity.select(F.col("thread_uid").alias("thread_id"),
                          F.col("message_count").alias("total_message_count"),
                          "last_message_at", "last_sender")
    rt = responses.select(F.col("thread_uid").alias("thread_id"),
                          F.col("avg_minutes").alias("avg_response_minutes"),
                          F.col("responses").alias("_responses"))
    j = threads.drop("email").join(act, "thread_id", "left").join(rt, "thread_id", "left")
    return j.select("thread_id", "lead_id", "created_at", "last_updated_at", "message_count",
                    "total_message_count", "last_message_at", "last_sender", "avg_response_minutes",
                    F.coalesce(F.col("_responses"), F.lit(0)).cast("bigint").alias("total_responses"))


def commission_text(rate):
    """A decimal rate as plain text without trailing zeros or dot, then ``%``."""
    s = F.regexp_replace(rate.cast("string"), r"(\.\d*?)0+$", "$1")
    s = F.regexp_replace(s, r"\.$", "")
    return F.when(rate.isNotNull(), F.concat(s, F.lit("%")))


def dim_properties(properties: DataFrame, descriptions: DataFrame, property_owners: DataFrame,
                   owners: DataFrame, airbnb: DataFrame, booking_status: DataFrame,
                   booking_settings: DataFrame, public_locale: str = "en_US") -> DataFrame:
    """Wide listing dimension; ``properties`` must carry ``state``."""
    d = descriptions.filter(F.col("locale") == public_locale).select("property_id", "public_name")
    po = property_owners.select("property_id", "owner_id")
    ow = owners.select(F.col("owner_id").alias("_owner"), F.col("first_name").alias("_of"),
                       F.col("last_name").alias("_ol"), "commission_rate")
    ab = airbnb.select("property_id", F.col("is_active_for_airbnb").alias("_ab_active"),
                       "average_review_score")
    bs = booking_status.select("property_id", "channel_status")
    st = booking_settings.select("property_id", "hotel_id")
    j = (properties.join(d, "property_id", "left").join(po, "property_id", "left")
         .join(ow, F.col("owner_id") == F.col("_owner"), "left")
         .join(bs, "property_id", "left").join(ab, "property_id", "left")
         .join(st, "property_id", "left"))
    return j.select(
        "property_id", "property_name", "public_name", "is_active", "city",
        F.col("state").alias("governerate"), "owner_id",
        F.concat(F.coalesce(F.col("_of"), F.lit("")), F.lit(" "),
                 F.coalesce(F.col("_ol"), F.lit(""))).alias("owner_name"),
        "channel_status", F.coalesce(F.col("_ab_active"), F.lit(False)).alias("is_active_on_airbnb"),
        "average_review_score", commission_text(F.col("commission_rate")).alias("commission"),
        "hotel_id", "daily_rate")


def dim_property_amenities(properties: DataFrame, amenities: DataFrame) -> DataFrame:
    flags = amenities.groupBy("property_id").agg(
        *[F.bool_or(F.col("amenity").isin(*codes)).alias(name) for name, codes in AMENITY_FLAGS.items()])
    j = properties.select("property_id").join(flags, "property_id", "left")
    return j.select("property_id", *[F.coalesce(F.col(n), F.lit(False)).alias(n) for n in AMENITY_FLAGS])


def dim_property_policies(rules: DataFrame) -> DataFrame:
    r = rules.filter(F.col("airbnb").isNotNull() | F.col("booking_com").isNotNull()
                     | F.col("google").isNotNull())
    present = {n: F.bool_or(F.col("rule") == v).alias(n) for n, v in PRESENT_MEANS_TRUE.items()}
    absent = {n: (~F.bool_or(F.col("rule") == v)).alias(n) for n, v in PRESENT_MEANS_FALSE.items()}
    same = F.coalesce(F.col("airbnb"), F.lit(False)) == F.coalesce(F.col("booking_com"), F.lit(False))
    return r.groupBy("property_id").agg(
        *present.values(), *absent.values(),
        F.count_if(F.col("airbnb") == F.lit(True)).alias("airbnb_rules"),
        F.count_if(F.col("booking_com") == F.lit(True)).alias("booking_com_rules"),
        F.count_if(F.col("google") == F.lit(True)).alias("google_rules"),
        F.bool_and(same).alias("is_channel_consistent"))


def dim_agencies(agencies: DataFrame, properties: DataFrame) -> DataFrame:
    counts = properties.filter(F.col("is_active") == F.lit(True)).groupBy("agency_id").agg(
        F.count(F.lit(1)).alias("active_properties"))
    return agencies.join(counts, "agency_id", "inner").select(
        "agency_id", "agency_name", "base_currency", "active_properties")


def dim_airbnb_reviews(reviews: DataFrame) -> DataFrame:
    rating = F.col("overall_rating")
    return reviews.select(
        "review_id", "property_id", "overall_rating", F.year("review_date").alias("review_year"),
        F.month("review_date").alias("review_month"),
        F.date_format("review_date", "MMMM yyyy").alias("review_month_year"),
        F.length("content").alias("content_length"),
        F.coalesce(rating >= 5, F.lit(False)).alias("is_perfect"),
        F.coalesce(rating <= 3, F.lit(False)).alias("is_negative"))


def _pct(score, max_score):
    ok = score.isNotNull() & max_score.isNotNull() & (max_score != 0)
    return F.when(ok, F.round(F.try_divide(score * 100, max_score), 1)).cast(MONEY)


def dim_booking_reviews(scores: DataFrame) -> DataFrame:
    mx = F.col("max_score")
    ratio = F.when(mx != 0, F.try_divide(F.col("review_score"), mx))
    return scores.select(
        "property_id", _pct(F.col("review_score"), mx).alias("overall_pct"),
        _pct(F.col("content_score"), mx).alias("content_pct"),
        _pct(F.col("quality_rating_score"), mx).alias("quality_pct"),
        F.coalesce(ratio >= 0.9, F.lit(False)).alias("is_excellent"),
        F.coalesce(ratio <= 0.5, F.lit(False)).alias("is_poor"))


def dim_promo_codes(promo_codes: DataFrame) -> DataFrame:
    return promo_codes.select("promo_code_id", "property_id", "code", "value", "status", "valid_to") \
        .orderBy(F.col("status").asc_nulls_first())
