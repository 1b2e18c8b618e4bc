"""Load audit counters: table sizes, merge outcomes, repair coverage, API
usage and source freshness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.functions.times import load_instant, utc_literal
from staylake.operators.ingest import load_run
from staylake.sources.tables import try_read_table

# Freshness limits in hours (warn, error) per raw table and cadence.
HOURLY_LIMITS = (2.0, 4.0)
DAILY_LIMITS = (26.0, 50.0)
BIWEEKLY_LIMITS = (15 * 24.0, 20 * 24.0)
FRESHNESS_LIMITS = {
    "raw_leads": HOURLY_LIMITS, "raw_orders": HOURLY_LIMITS, "raw_transactions": HOURLY_LIMITS,
    "raw_messages": HOURLY_LIMITS, "raw_properties": DAILY_LIMITS,
    "raw_property_calendar": DAILY_LIMITS, "raw_property_reviews_airbnb": DAILY_LIMITS,
    "raw_agency": BIWEEKLY_LIMITS,
}


def table_counts(spark: SparkSession, data_dir: str, tables: list[str]) -> DataFrame:
    """Rows per landed table; a table that was never landed counts 0."""
    parts = []
    for name in tables:
        df = try_read_table(spark, data_dir, name)
        if df is None:
            parts.append(spark.range(1).select(F.lit(name).alias("table_name"), F.lit(0).cast("bigint").alias("rows")))
        else:
            parts.append(df.agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("table_name"), "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_audit(name: str, before: DataFrame, processed: DataFrame, after: DataFrame) -> DataFrame:
    """Inserted = max(0, after - before); updated = max(0, processed - inserted).

    Each input is a one-row frame with a single count column; the three
    are tagged, unioned and folded by one aggregate (no join).
    """
    parts = [df.select(F.lit(tag).alias("m"), F.col(df.columns[0]).cast("bigint").alias("v"))
             for tag, df in (("before", before), ("processed", processed), ("after", after))]
    both = parts[0].unionByName(parts[1]).unionByName(parts[2])
    row = both.agg(*[F.max(F.when(F.col("m") == tag, F.col("v"))).alias(f"{tag}_rows" if tag != "processed" else tag)
                     for tag in ("before", "processed", "after")])
    inserted = F.greatest(F.lit(0), F.col("after_rows") - F.col("before_rows"))
    return row.select(F.lit(name).alias("table_name"), "before_rows", "processed", "after_rows",
                      inserted.cast("bigint").alias("inserted"),
                      F.greatest(F.lit(0), F.col("processed") - inserted).cast("bigint").alias("updated"))


def enrichment_coverage(leads: DataFrame, ledger: DataFrame, endpoint: str = "lead_detail") -> DataFrame:
    """Ledger size and how many leads it does not cover, from one aggregate."""
    both = leads.select(F.lit("lead").alias("src"), "uid").unionByName(
        ledger.filter(F.col("endpoint") == endpoint).select(F.lit("ledger").alias("src"), "uid"))
    counts = both.agg(F.count_distinct(F.when(F.col("src") == "lead", F.col("uid"))).alias("lead_count"),
                      F.count_distinct(F.when(F.col("src") == "ledger", F.col("uid"))).alias("ledger_size"))
    return counts.select("lead_count", "ledger_size",
                         (F.col("lead_count") - F.col("ledger_size")).alias("not_enriched"))


def api_usage(responses: DataFrame) -> DataFrame:
    """Calls per endpoint and in total (endpoint ALL), and quota used."""
    order = F.struct("fetched_at", "response_id")
    aggs = [F.count(F.lit(1)).alias("calls"),
            F.min_by("quota_remaining", order).alias("_first"),
            F.max_by("quota_remaining", order).alias("_last")]
    per = responses.groupBy("endpoint").agg(*aggs)
    total = responses.agg(*aggs).select(F.lit("ALL").alias("endpoint"), "*")
    both = per.unionByName(total)
    used = F.when(F.col("_first").isNull() | F.col("_last").isNull(), F.lit(-1)) \
        .otherwise(F.col("_first") - F.col("_last"))
    return both.select("endpoint", "calls", used.cast("bigint").alias("quota_used"))


def source_freshness(spark: SparkSession, data_dir: str, as_of: str,
                     limits: dict[str, tuple[float, float]] = FRESHNESS_LIMITS) -> DataFrame:
    """Age in hours of each table's latest load against its warn and error limits."""
    parts = []
    for name, (warn, error) in limits.items():
        df = try_read_table(spark, data_dir, name)
        if df is None:
            continue
        last = df.agg(F.max(load_instant(F.col("_load_id"))).alias("last_loaded_at"))
        age = (F.unix_micros(utc_literal(as_of)) - F.unix_micros(F.col("last_loaded_at"))) / F.lit(3.6e9)
        parts.append(last.select(
            F.lit(name).alias("table_name"), "last_loaded_at", age.alias("age_hours"),
            F.when(age > error, "error").when(age > warn, "warn").otherwise("pass").alias("status")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# The same limits for the endpoints of each run.
RUN_LIMITS = {"hourly": HOURLY_LIMITS, "daily": DAILY_LIMITS, "biweekly": BIWEEKLY_LIMITS}


def source_freshness_by_endpoint(responses: DataFrame, as_of: str) -> DataFrame:
    """Age in hours of each endpoint's latest response against the limits of its run."""
    last = responses.groupBy("endpoint").agg(F.max("fetched_at").alias("last_response_at"))
    age = (F.unix_micros(utc_literal(as_of)) - F.unix_micros("last_response_at")) / F.lit(3.6e9)
    run = load_run(F.col("endpoint"))
    above = [F.coalesce(*[F.when(run == name, F.col("age_hours") > limits[i]) for name, limits in RUN_LIMITS.items()])
             for i in (0, 1)]
    return last.withColumn("age_hours", age).withColumn(
        "status", F.when(above[1], "error").when(above[0], "warn").otherwise("pass"))
