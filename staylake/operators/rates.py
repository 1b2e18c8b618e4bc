"""What a night costs, and what could not be sold."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylake import schemas
from staylake.functions.times import parse_instant
from staylake.operators.as_of import as_of_join
from staylake.operators.history import replay_check_history
from staylake.operators.marts import daily_rate

MONEY = schemas.MONEY


def booked_rates(leads: DataFrame, orders: DataFrame) -> DataFrame:
    """Every booked lead with each of its orders and the rate paid per night."""
    booked = leads.filter("status = 'BOOKED'").select(
        F.col("uid").alias("lead_id"), F.col("property_uid").alias("property_id"), parse_instant(F.col("booked_utc_date_time")).alias("booked_at"))
    paid = orders.select(F.col("lead_id").alias("_lead"), "order_id", "currency", daily_rate().alias("average_daily_rate"))
    return booked.join(paid, F.col("lead_id") == F.col("_lead"), "left").drop("_lead")


def listed_rates(raw_properties: DataFrame) -> DataFrame:
    """The listed rate of every version of a property, valid from its load on."""
    compare = [c for c in raw_properties.columns if c not in ("uid", "_load_id")]
    price = F.from_json("pricing", schemas.PRICING)
    return replay_check_history(raw_properties, ["uid"], compare).select(
        F.col("uid").alias("property_id"), "valid_from", F.col("_load_id").alias("load_id"),
        price.getField("dailyRate").alias("listed_rate"), price.getField("currency").alias("listed_currency"))


def rate_at_booking(bookings: DataFrame, rates: DataFrame) -> DataFrame:
    """The listed rate that was valid when the guest booked, and the discount on it."""
    found = as_of_join(bookings, rates, "property_id", "booked_at", "valid_from", "load_id", ["listed_rate", "listed_currency"])
    comparable = (F.col("listed_rate") != 0) & (F.col("currency") == F.col("listed_currency"))
    paid, listed = (F.col(c).cast("double") for c in ("average_daily_rate", "listed_rate"))
    return found.select("lead_id", "order_id", "booked_at", "listed_rate", "listed_currency", "average_daily_rate",
                        F.when(comparable, 1 - paid / listed).alias("discount"))


def unsellable_nights(calendar: DataFrame) -> DataFrame:
    """Free nights between two unavailable ones, and how many of them no stay can take.

    A run of free nights and the night that ends it form a segment. From each
    night, the longest stay that the limits allow takes all nights that shorter
    ones take, so a night is sellable if one of the longest stays reaches it.
    """
    days = calendar.filter("date is not null").withColumn("day", F.unix_date("date"))
    by_day = Window.partitionBy("property_id").orderBy("day")
    follows = F.coalesce(F.col("day") == F.lag("day").over(by_day) + 1, F.lit(False))
    before = F.lag("is_unavailable").over(by_day)
    starts = ~(follows & F.coalesce(~before, F.lit(False)))
    days = days.withColumns({
        "starts": starts, "after_unavailable": follows & F.coalesce(before, F.lit(False)),
        # the latest day up to this one on which a guest can leave
        "leave": F.max(F.when(F.coalesce("can_check_out", F.lit(True)), F.col("day"))).over(by_day)})
    segments = days.withColumn("segment", F.sum(F.col("starts").cast("int")).over(by_day)).groupBy("property_id", "segment").agg(
        F.bool_or(F.col("starts") & F.col("after_unavailable")).alias("opened"),
        F.array_sort(F.collect_list(F.struct("day", "is_unavailable", "leave", "can_check_in", "min_stay", "max_stay", "price"))).alias("days"))
    end = F.element_at("days", -1)
    gaps = segments.filter(F.col("opened") & (F.size("days") > 1) & F.coalesce(end["is_unavailable"], F.lit(False))).select(
        "property_id", "days", F.col("days")[0]["day"].alias("first"), end["day"].alias("end"))

    def reach(night):
        """The day on which the longest stay from this night ends, if any is allowed."""
        longest = F.least(F.col("end").cast("long"), night["day"] + F.coalesce(night["max_stay"], F.lit(2**31)))
        leave = F.get(F.col("days"), (longest - F.col("first")).cast("int"))["leave"]
        shortest = F.greatest(F.coalesce(night["min_stay"], F.lit(1)), F.lit(1))
        return F.when(F.coalesce(night["can_check_in"], F.lit(True)) & (leave >= night["day"] + shortest), leave)

    def step(sofar, night):
        far = F.greatest(sofar["reach"], reach(night))
        lost = far <= night["day"]
        return F.struct(far.alias("reach"), (sofar["nights"] + lost.cast("long")).alias("nights"), (
            sofar["revenue"] + F.when(lost, F.coalesce(night["price"], F.lit(0))).otherwise(F.lit(0))).cast(MONEY).alias("revenue"))

    nights = F.slice("days", 1, F.size("days") - 1)
    start = F.struct(F.lit(-2**31).cast("int").alias("reach"), F.lit(0).cast("long").alias("nights"), F.lit(0).cast(MONEY).alias("revenue"))
    return gaps.withColumn("lost", F.aggregate(nights, start, step)).select(
        "property_id", F.date_from_unix_date("first").alias("first_night"), (F.col("end") - F.col("first")).cast("long").alias("nights"),
        F.col("lost.nights").alias("unsellable_nights"), F.col("lost.revenue").alias("lost_revenue"))
