"""Analytical report jobs over the marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylake import schemas
from staylake.functions.times import parse_instant, parse_local_date
from staylake.operators import guests, linkage, nearby, pace, rates, reports, staging, topics
from staylake.operators.keys import latest_per_key
from staylake.plans.model import RentalModel
from staylake.session import ensure_utc, run_folder
from staylake.sources.api import records
from staylake.sources.tables import current_rows, read_if_present, read_table


def recent_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most recently updated bookings."""
    return reports.recent_bookings(RentalModel(spark, data_dir).order_revenue)


def revenue_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings and gross revenue for the 30 latest order-update days."""
    return reports.revenue_by_day(RentalModel(spark, data_dir).order_revenue)


def payments_by_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful payments per order currency."""
    m = RentalModel(spark, data_dir)
    return reports.payments_by_currency(m.fct_order_transactions, m.stg_orders)


def top_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 properties with the highest mean nightly price."""
    return reports.top_rates(RentalModel(spark, data_dir).fct_pricing)


def channel_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to 50 properties with a Booking.com status."""
    return reports.channel_listings(RentalModel(spark, data_dir).dim_properties)


def top_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 properties with the highest mean review rating."""
    return reports.top_rated(RentalModel(spark, data_dir).dim_airbnb_reviews)


def messages_per_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message count per lead, largest first."""
    return reports.messages_per_lead(RentalModel(spark, data_dir).stg_messages)


def recent_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 latest messages."""
    return reports.recent_messages(RentalModel(spark, data_dir).stg_messages)


def unread_thread_ids(responses: DataFrame) -> DataFrame:
    """Threads whose latest landed record has a participant with status UNREAD."""
    t = records(responses, "threads", schemas.THREAD_RECORD).withColumn("thread_id", F.col("rec.uid"))
    t = t.withColumn("_ts", parse_instant(F.col("rec.lastUpdateDate")))
    latest = latest_per_key(t, ["thread_id"], [F.col("_ts").desc_nulls_last(),
                                               F.col("response_id").desc(), F.col("position").desc()])
    flagged = latest.filter(F.exists("rec.participantsReadStatuses",
                                     lambda s: s.getField("status") == "UNREAD"))
    return flagged.select("thread_id")


def unread_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message counts per thread and lead for threads with unread participants."""
    m = RentalModel(spark, data_dir)
    return reports.unread_threads(m.stg_messages, unread_thread_ids(m.responses))


def occupancy_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Booked, blocked and available days and occupancy per property and month."""
    return reports.occupancy_by_month(RentalModel(spark, data_dir).fct_pricing)


def lead_conversion_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leads, booked leads, conversion and booked revenue per lead source."""
    m = RentalModel(spark, data_dir)
    bookings = m.fct_bookings.join(m.stg_leads.select("lead_id", "lead_source"), "lead_id", "left")
    return reports.lead_conversion_by_source(bookings)


def promo_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 promo codes redeemed on the most orders."""
    redeemed = read_table(spark, data_dir, "raw_promo_redemptions").select(
        F.col("order_uid").alias("order_id"), F.col("promo_code_uid").alias("promo_code_id"))
    return reports.promo_usage(RentalModel(spark, data_dir).stg_promo_codes, redeemed)


def _all_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return guests.all_leads(*[read_table(spark, data_dir, t) for t in ("raw_leads", "raw_leads_archive")])


def guest_repeat_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of guests who booked again, by agency and month of their first booking."""
    return guests.guest_repeat_rate(_all_leads(spark, data_dir))


def guest_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leads of one person, found through shared emails and phones."""
    return guests.guest_matching(_all_leads(spark, data_dir))


def guest_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of leads that belong to one guest although names, email or phone were mistyped."""
    return linkage.link_guests(_all_leads(spark, data_dir))[0]


def guest_linkage_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """What :func:`guest_linkage` learnt: how often values agree for one guest, and how often by chance."""
    weights = linkage.link_guests(_all_leads(spark, data_dir))[1]
    return spark.createDataFrame(weights, "field string, level string, one_guest double, by_chance double").withColumn(
        "weight", F.log2(F.col("one_guest") / F.col("by_chance")))


def outstanding_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders of booked leads that are not paid exactly, with the arrival date."""
    m = RentalModel(spark, data_dir)
    booked = m.current_leads.filter("status = 'BOOKED'").select(
        F.col("uid").alias("lead_id"), parse_local_date(F.col("check_in_local_date_time")).alias("check_in_date"))
    paid = m.fct_order_transactions.select("order_id", "net_paid")
    return reports.outstanding_balances(m.stg_orders, booked, paid)


def calendar_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nights on which bookings and calendar disagree."""
    m = RentalModel(spark, data_dir)
    stays = m.current_leads.filter("status = 'BOOKED'").select(
        F.col("property_uid").alias("property_id"),
        parse_local_date(F.col("check_in_local_date_time")).alias("check_in_date"),
        parse_local_date(F.col("check_out_local_date_time")).alias("check_out_date"))
    return reports.calendar_conflicts(stays, m.stg_calendar)


def owner_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly statement of each owner for the nights sold in their properties."""
    m = RentalModel(spark, data_dir)
    booked = m.current_leads.filter("status = 'BOOKED'").select(F.col("uid").alias("lead_uid"), F.col("property_uid").alias("property_id"))
    orders = current_rows(m.raw("raw_orders")).join(booked, "lead_uid").select(
        "property_id", "currency", F.from_json("rent", schemas.ORDER_RENT).getField("rentBreakdowns").alias("nights"))
    return reports.owner_statements(orders, m.stg_property_owners, m.stg_owners)


def rate_at_booking(spark: SparkSession, data_dir: str) -> DataFrame:
    """The listed rate when each guest booked, and how far the paid rate lies below it."""
    m = RentalModel(spark, data_dir)
    return rates.rate_at_booking(rates.booked_rates(m.current_leads, m.stg_orders), rates.listed_rates(m.raw("raw_properties")))


def unsellable_nights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps between unavailable nights, with the nights that the stay limits keep from being sold."""
    return rates.unsellable_nights(RentalModel(spark, data_dir).stg_calendar)


def message_thread_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """What guests ask about per property and month, over the live and the archived messages."""
    ensure_utc(spark)
    columns = ["lead_uid", "sender_type", "created_utc_date_time", "content"]
    live, archived = (read_table(spark, data_dir, t).select(*columns) for t in ("raw_messages", "raw_messages_archive"))
    leads = topics.lead_properties(*[read_table(spark, data_dir, t) for t in ("raw_leads", "raw_leads_archive")])
    return topics.message_thread_topics(live.unionByName(archived), leads)


def nearby_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each property's daily rate against its ten nearest comparable ones."""
    ensure_utc(spark)
    return nearby.nearby_rates(nearby.located_properties(staging.parsed_properties(read_table(spark, data_dir, "raw_properties"))))


def booking_pace(spark: SparkSession, data_dir: str, as_of: str = staging.DEFAULT_AS_OF) -> DataFrame:
    """Nights on the books 0 to 180 days before each stay month, beside the year before."""
    ensure_utc(spark)
    return pace.booking_pace(pace.lead_states(*[read_table(spark, data_dir, t) for t in ("raw_leads", "raw_leads_archive")]), as_of)


def guests_by_period(spark: SparkSession, data_dir: str, until: str = "2026-06-30", folder: str | None = None,
                     since: str | None = None) -> DataFrame:
    """Distinct guests and the median nightly rate over 30, 90 and 365 days up to each month's end.

    ``folder`` keeps one summary per day and currency. A later call adds the
    days after the last stored one, and answers all periods from the summaries.
    Stored days aren't read again, so bookings of theirs that land or change
    later need ``since``: days from that date on are then summarised anew.
    """
    folder = (folder or run_folder(spark, "guests_by_period")).rstrip("/")
    m = RentalModel(spark, data_dir)
    runs = read_if_present(spark, f"{folder}/runs")
    last = None if runs is None else runs.agg(F.max("run").alias("run"), F.date_add(F.max("last_day"), 1).alias("next")).first()
    run, start = (0, "0001-01-01") if last is None else (last["run"] + 1, since or str(last["next"]))
    booked = m.fct_bookings.filter("lead_status = 'BOOKED' and booked_at is not null").select(
        F.to_date("booked_at").alias("day"), "order_id", "guest_id", F.col("average_daily_rate").cast("double").alias("rate"))
    new = booked.filter(F.col("day") >= F.lit(start).cast("date")).join(m.stg_orders.select("order_id", "currency"), "order_id", "left")
    pace.daily_summaries(new).write.mode("overwrite").parquet(f"{folder}/days/run={run}")
    # The log is written last: a run counts once it is there.
    days = spark.read.parquet(f"{folder}/days/run={run}")
    days.agg(F.coalesce(F.max("day"), F.date_sub(F.lit(start).cast("date"), 1)).alias("last_day")).select(
        F.lit(run).alias("run"), F.lit(start).cast("date").alias("first_day"), "last_day").write.mode("append").parquet(f"{folder}/runs")
    # A run's days count up to the first day that a later run summarised.
    later = Window.orderBy(F.col("run").desc()).rowsBetween(Window.unboundedPreceding, -1)
    valid = spark.read.parquet(f"{folder}/runs").select("run", F.min("first_day").over(later).alias("replaced_from"))
    return pace.guests_by_period(spark.read.parquet(f"{folder}/days").join(valid, "run").filter(
        "replaced_from is null or day < replaced_from"), until)
