"""Analytical reports over the marts.

Top-k reports use ``orderBy().limit()``, which Spark plans as a
per-partition top-k followed by a final merge (``TakeOrderedAndProject``),
never a full sort of the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake import schemas
from staylake.functions.times import parse_date


def recent_bookings(bookings: DataFrame, n: int = 20) -> DataFrame:
    b = bookings.filter(F.col("order_updated_at").isNotNull())
    return b.orderBy(F.col("order_updated_at").desc(), "lead_id", "order_id").limit(n).select(
        "lead_id", "order_id", "lead_status", "gross_revenue", "order_updated_at")


def revenue_by_day(bookings: DataFrame, days: int = 30) -> DataFrame:
    b = bookings.filter(F.col("order_updated_at").isNotNull())
    per_day = b.groupBy(F.to_date("order_updated_at").alias("day")).agg(
        F.count(F.lit(1)).alias("bookings"),
        F.sum("gross_revenue").cast(schemas.MONEY).alias("revenue"))
    return per_day.orderBy(F.col("day").desc()).limit(days)


def payments_by_currency(order_payments: DataFrame, orders: DataFrame) -> DataFrame:
    o = orders.select("order_id", "currency")
    j = order_payments.join(o, "order_id", "inner")
    return j.groupBy("currency").agg(F.sum("total_paid").cast(schemas.MONEY).alias("total_paid"),
                                     F.count(F.lit(1)).alias("orders"))


def top_rates(pricing: DataFrame, n: int = 10) -> DataFrame:
    agg = pricing.filter(F.col("price").isNotNull()).groupBy("property_id").agg(
        F.avg("price").cast("double").alias("avg_price"))
    return agg.orderBy(F.col("avg_price").desc(), "property_id").limit(n)


def channel_listings(properties: DataFrame, n: int = 50) -> DataFrame:
    return properties.filter(F.col("channel_status").isNotNull()).orderBy("property_id").limit(n) \
        .select("property_id", "property_name", "channel_status")


def top_rated(reviews: DataFrame, n: int = 20) -> DataFrame:
    agg = reviews.filter(F.col("overall_rating").isNotNull()).groupBy("property_id").agg(
        F.avg("overall_rating").cast("double").alias("avg_rating"), F.count(F.lit(1)).alias("reviews"))
    return agg.orderBy(F.col("avg_rating").desc(), F.col("reviews").desc(), "property_id").limit(n)


def promo_usage(promo_codes: DataFrame, redemptions: DataFrame, n: int = 20) -> DataFrame:
    """Codes used by the most orders; ``redemptions`` holds (order_id, promo_code_id)."""
    used = redemptions.groupBy("promo_code_id").agg(F.count_distinct("order_id").alias("orders"))
    j = used.join(promo_codes.select("promo_code_id", "code", "status"), "promo_code_id", "inner")
    return j.orderBy(F.col("orders").desc(), "promo_code_id").limit(n).select(
        "promo_code_id", "code", "status", "orders")


def messages_per_lead(messages: DataFrame) -> DataFrame:
    return messages.filter(F.col("lead_id").isNotNull()).groupBy("lead_id").agg(
        F.count(F.lit(1)).alias("messages")).orderBy(F.col("messages").desc(), "lead_id")


def recent_messages(messages: DataFrame, n: int = 100) -> DataFrame:
    m = messages.filter(F.col("created_at").isNotNull())
    return m.orderBy(F.col("created_at").desc(), F.col("message_id").asc_nulls_first(),
                     F.col("thread_id").asc_nulls_first(), F.col("lead_id").asc_nulls_first()) \
        .limit(n).select("message_id", "thread_id", "lead_id", "sender_type", "created_at")


def unread_threads(messages: DataFrame, unread: DataFrame) -> DataFrame:
    """Message counts per (thread, lead) for threads flagged unread.

    ``unread`` holds one row per thread id; the messages are aggregated
    before the join so the join sees one row per (thread, lead).
    """
    counts = messages.groupBy("thread_id", "lead_id").agg(F.count(F.lit(1)).alias("messages"))
    return counts.join(unread.select("thread_id"), "thread_id", "left_semi") \
        .select("thread_id", "lead_id", "messages")


def occupancy_by_month(pricing: DataFrame) -> DataFrame:
    """Calendar occupancy per property and month from the daily pricing fact.

    occupancy = booked days / (days - blocked days), 4 places, null when
    every day is blocked; avg_open_price is the mean price of available days.
    """
    agg = pricing.groupBy("property_id", "year", "month").agg(
        F.count(F.lit(1)).alias("days"), F.count_if(F.col("is_booked")).alias("booked_days"),
        F.count_if(F.col("is_blocked")).alias("blocked_days"),
        F.count_if(F.col("is_available") == F.lit(True)).alias("available_days"),
        F.avg(F.when(F.col("is_available") == F.lit(True), F.col("price"))).cast("double").alias("avg_open_price"))
    open_days = F.col("days") - F.col("blocked_days")
    return agg.withColumn("occupancy", F.when(open_days > 0, F.round(
        F.col("booked_days").cast("decimal(20,0)") / open_days, 4).cast("double")))


def lead_conversion_by_source(bookings: DataFrame) -> DataFrame:
    """Leads, booked leads, conversion rate and gross revenue per lead source.

    Computed per lead first (a lead with two orders counts once; its revenue
    is the sum over its orders), then per source; null sources form a group.
    """
    per_lead = bookings.groupBy("lead_id").agg(
        F.first("lead_source", ignorenulls=False).alias("lead_source"),
        F.max(F.col("lead_status") == "BOOKED").alias("booked"),
        F.sum("gross_revenue").alias("revenue"))
    agg = per_lead.groupBy("lead_source").agg(
        F.count(F.lit(1)).alias("leads"), F.count_if(F.col("booked")).alias("booked_leads"),
        F.sum(F.when(F.col("booked"), F.col("revenue"))).cast(schemas.MONEY).alias("booked_revenue"))
    return agg.withColumn("conversion_rate", F.round(
        F.col("booked_leads").cast("decimal(20,0)") / F.col("leads"), 4).cast("double"))


def outstanding_balances(orders: DataFrame, booked: DataFrame, paid: DataFrame) -> DataFrame:
    """Orders of booked leads whose total differs from what was paid on them.

    A positive balance is still owed, a negative one was charged too much.
    """
    net = F.coalesce("net_paid", F.lit(0)).cast(schemas.MONEY)
    return orders.join(booked, "lead_id").join(paid, "order_id", "left").select(
        "order_id", "lead_id", "currency", "check_in_date", F.col("total_amount").cast(schemas.MONEY).alias("total_amount"),
        net.alias("net_paid"), (F.col("total_amount") - net).cast(schemas.MONEY).alias("balance")).filter("balance <> 0")


def calendar_conflicts(stays: DataFrame, calendar: DataFrame) -> DataFrame:
    """Nights that are booked twice, booked but for sale, or blocked for no booking.

    A stay covers the nights from check-in up to the day before check-out.
    """
    nights = stays.filter("check_out_date > check_in_date").select("property_id", F.explode(
        F.sequence("check_in_date", F.date_sub("check_out_date", 1))).alias("date"))
    booked = nights.groupBy("property_id", "date").agg(F.count("*").alias("booked_leads"))
    days = calendar.select("property_id", "date", "is_unavailable", "unavailability_reason")
    leads = F.coalesce("booked_leads", F.lit(0)).cast("bigint")
    return booked.join(days, ["property_id", "date"], "full").select(
        "property_id", "date", leads.alias("booked_leads"), (leads > 1).alias("double_booked"),
        ((leads > 0) & F.coalesce(~F.col("is_unavailable"), F.lit(False))).alias("open_for_sale"),
        ((leads == 0) & F.coalesce(F.col("unavailability_reason") == "BOOKING", F.lit(False))).alias("booking_missing")).filter(
        "double_booked or open_for_sale or booking_missing")


def owner_statements(orders: DataFrame, property_owners: DataFrame, owners: DataFrame) -> DataFrame:
    """Nights, rent, commission and payout by owner, property, month and currency.

    ``orders`` has ``property_id, currency`` and the ``nights`` sold (date and
    amount each), so a stay over a month's end counts in both months. Without
    an owner's commission rate the commission and the payout are unknown.
    """
    nights = orders.select("property_id", "currency", F.explode("nights").alias("night")).select(
        "property_id", "currency", parse_date(F.col("night.date")).alias("date"),
        F.coalesce("night.amount", F.lit(0)).alias("amount")).filter("date is not null")
    sold = nights.groupBy("property_id", F.trunc("date", "month").alias("month"), "currency").agg(
        F.count("*").alias("nights"), F.sum("amount").cast(schemas.MONEY).alias("gross_rent"))
    owned = sold.join(property_owners.filter("owner_id is not null").select("property_id", "owner_id"), "property_id").join(
        owners.select("owner_id", "commission_rate"), "owner_id", "left")
    commission = F.round(F.col("gross_rent") * F.col("commission_rate") / 100, 2).cast(schemas.MONEY)
    return owned.select("owner_id", "property_id", "month", "currency", "nights", "gross_rent", commission.alias("commission"),
                        (F.col("gross_rent") - commission).cast(schemas.MONEY).alias("payout"))
