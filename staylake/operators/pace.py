"""How early nights are booked, and how many guests a period had."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylake.functions.times import parse_instant, parse_local_date, utc_literal

#: How many days before a month its bookings are counted.
DAYS_BEFORE = (0, 30, 60, 90, 180)

#: Lengths of the periods that end with a month, in days.
PERIODS = (30, 90, 365)


def lead_states(live: DataFrame, archived: DataFrame) -> DataFrame:
    """Every state of every lead, from its update time until the next."""
    columns = ["uid", "agency_uid", "status", "check_in_local_date_time", "check_out_local_date_time", "_load_id"]
    updated = parse_instant(F.get_json_object("metadata", "$.updatedUtcDateTime")).alias("since")
    rows = live.select(*columns, updated, F.lit(1).alias("live")).unionByName(archived.select(*columns, updated, F.lit(0).alias("live")))
    states = rows.filter("since is not null").groupBy("uid", "since").agg(F.max_by(F.struct(*columns[1:5]), F.struct("_load_id", "live")).alias("state"))
    return states.select("uid", "since", F.lead("since").over(Window.partitionBy("uid").orderBy("since")).alias("until"), "state.*")


def booking_pace(states: DataFrame, as_of: str) -> DataFrame:
    """Nights of each stay month on the books some days before it, beside the same month a year earlier.

    Each state is counted at the times that it covers; no lead is looked up
    for every time.
    """
    month = F.col("stay_month")
    stays = states.filter("status = 'BOOKED'").select(
        F.col("agency_uid").alias("agency_id"), "since", "until", parse_local_date(F.col("check_in_local_date_time")).alias("arrival"),
        parse_local_date(F.col("check_out_local_date_time")).alias("departure")).filter("arrival < departure")
    nights = stays.withColumn("stay_month", F.explode(F.sequence(
        F.trunc("arrival", "month"), F.trunc(F.date_sub("departure", 1), "month"), F.expr("interval 1 month")))).withColumn(
        "nights", F.date_diff(F.least("departure", F.add_months(month, 1)), F.greatest("arrival", month)).cast("long"))
    seen = nights.withColumn("days_before", F.explode(F.array(*[F.lit(d) for d in DAYS_BEFORE]))).withColumn(
        "at", F.date_sub(month, F.col("days_before")).cast("timestamp"))
    pace = seen.filter((F.col("at") <= utc_literal(as_of)) & (F.col("since") <= F.col("at")) & (
        F.col("until").isNull() | (F.col("at") < F.col("until")))).groupBy("agency_id", "stay_month", "days_before").agg(F.sum("nights").alias("nights"))
    # Each count also stands for "last year" twelve months on; both meet in one aggregation.
    both = pace.withColumn("last", F.lit(0).cast("long")).unionByName(pace.select(
        "agency_id", F.add_months("stay_month", 12).alias("stay_month"), "days_before", F.lit(0).cast("long").alias("nights"), F.col("nights").alias("last")))
    return both.groupBy("agency_id", "stay_month", "days_before").agg(
        F.sum("nights").alias("nights"), F.sum("last").alias("nights_last_year")).filter("nights > 0")


def daily_summaries(bookings: DataFrame) -> DataFrame:
    """One small summary for each day and currency of ``day, currency, guest_id, rate``.

    Sketches stand for the distinct guests (standard error 0.4 percent) and
    for the distribution of rates (ranks off by less than 0.5 percent).
    """
    return bookings.groupBy("day", "currency").agg(F.hll_sketch_agg("guest_id", 16).alias("guests"), F.count("rate").alias("rates"),
                                                   F.kll_sketch_agg_double("rate", 1000).alias("rate_ranks"))


def guests_by_period(summaries: DataFrame, until: str) -> DataFrame:
    """Distinct guests and the median rate of the periods that end with a month, from daily summaries."""
    ends = F.transform(F.sequence(F.lit(0), F.lit(max(PERIODS) // 28)), lambda i: F.last_day(F.add_months(F.trunc("day", "month"), i)))
    periods = summaries.select("*", F.explode(ends).alias("period_end")).select(
        "*", F.explode(F.array(*[F.lit(d) for d in PERIODS])).alias("days")).filter(
        (F.date_diff("period_end", "day") < F.col("days")) & (F.col("period_end") <= F.lit(until).cast("date")))
    merged = periods.groupBy("currency", "period_end", "days").agg(
        F.hll_sketch_estimate(F.hll_union_agg("guests")).alias("guests"), F.sum("rates").alias("rates"), F.kll_merge_agg_double("rate_ranks").alias("ranks"))
    return merged.select("currency", "period_end", "days", "guests", F.when(
        F.col("rates") > 0, F.kll_sketch_get_quantile_double("ranks", F.lit(0.5))).alias("median_rate"))
