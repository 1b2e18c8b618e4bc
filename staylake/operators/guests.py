"""People behind leads, across the live and the archived lead tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.functions.contacts import clean_email, clean_name, clean_phone, guest_key
from staylake.functions.times import parse_instant
from staylake.operators.components import connected_components
from staylake.operators.contacts import with_guest_information
from staylake.operators.keys import latest_per_key


def all_leads(live: DataFrame, archived: DataFrame) -> DataFrame:
    """The current version of every lead, with its cleaned contact."""
    columns = ["uid", "agency_uid", "status", "booked_utc_date_time", "guest_information", "_load_id"]
    both = live.select(*columns, F.lit(0).alias("archived")).unionByName(
        archived.select(*columns, F.lit(1).alias("archived")))
    current = with_guest_information(latest_per_key(both, ["uid"], [F.col("_load_id").desc(), F.col("archived")]))
    return current.select(
        "uid", "agency_uid", "status", parse_instant(F.col("booked_utc_date_time")).alias("booked_at"),
        clean_email(F.col("gi.email")).alias("email"), clean_phone(F.col("gi.phoneNumber")).alias("phone"),
        clean_name(F.col("gi.firstName")).alias("first"), clean_name(F.col("gi.lastName")).alias("last"))


def guest_repeat_rate(leads: DataFrame) -> DataFrame:
    """Guests, and those who booked again, by agency and month of the first booking."""
    booked = leads.filter("status = 'BOOKED'").withColumn(
        "guest_id", guest_key(F.col("email"), F.col("phone"), F.col("first"), F.col("last"))).filter("guest_id is not null")
    # A missing time sorts behind all others, through the flag before it.
    first = F.min(F.struct(F.col("booked_at").isNull(), "booked_at", "uid", "agency_uid")).alias("first")
    guests = booked.groupBy("guest_id").agg(first, F.count("*").alias("bookings"))
    repeats = F.count(F.when(F.col("bookings") > 1, 1))
    return guests.groupBy(F.col("first.agency_uid").alias("agency_id"), F.to_date(F.date_trunc(
        "month", "first.booked_at")).alias("first_month")).agg(
        F.count("*").alias("guests"), repeats.alias("repeat_guests"), (repeats / F.count("*")).alias("repeat_rate"))


def guest_matching(leads: DataFrame) -> DataFrame:
    """``uid, person_id, person_leads``: leads linked by a shared email or phone.

    Each contact links its leads to the least of them, so a contact with very
    many leads gives as many links as leads.
    """
    contacts = leads.select("uid", F.explode(F.array(
        F.concat(F.lit("email "), "email"), F.concat(F.lit("phone "), "phone"))).alias("contact")).filter("contact is not null")
    hubs = contacts.groupBy("contact").agg(F.min("uid").alias("hub"))
    people = connected_components(contacts.join(hubs, "contact").select(F.col("uid").alias("a"), F.col("hub").alias("b")))
    matched = leads.select("uid").join(people, F.col("uid") == F.col("node"), "left").select(
        "uid", F.coalesce("component", "uid").alias("person_id"))
    return matched.join(matched.groupBy("person_id").agg(F.count("*").alias("person_leads")), "person_id").select(
        "uid", "person_id", "person_leads")
