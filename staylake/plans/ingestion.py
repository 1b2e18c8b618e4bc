"""Jobs over landed API responses: unwrapping, chains, selection, repair, state."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.functions.times import parse_instant
from staylake.operators import enrich, ingest, record_tables, sync
from staylake.session import run_folder, written
from staylake.sources.api import read_responses
from staylake.sources.tables import current_rows, read_table

CHANGED_SINCE = "2026-06-30T18:00:00Z"
TODAY = "2026-07-01"
BACKFILL_START = "2026-04-01"
BACKFILL_END = "2026-09-27"
REVIEW_FEEDS = ["reviews_airbnb", "reviews_booking"]


def unwrap_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per record of every landed status-200 response."""
    return ingest.unwrap_pages(read_responses(spark, data_dir))


def page_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages, records and completeness of each lead-list request chain."""
    return ingest.page_chains(read_responses(spark, data_dir))


NORMALIZED_LEAD_COLUMNS = [
    "uid", "property_uid", "status", "assignee__uid", "metadata__updated_utc_date_time",
    "guest_information__first_name", "guest_information__email", "guest_information__adult_count"]


def normalize_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed lead records flattened one level to snake_case text columns."""
    recs = ingest.record_variants(read_responses(spark, data_dir), "leads")
    flat = ingest.normalize_records(recs)
    cols = [F.col(c) if c in flat.columns else F.lit(None).cast("string").alias(c)
            for c in NORMALIZED_LEAD_COLUMNS]
    return flat.select("response_id", "position", *cols, "_load_id")


def _property_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.distinct_keys(read_table(spark, data_dir, "raw_properties"), "uid", "property_uid")


def attach_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed calendar entries of known properties with the parent key stamped."""
    return ingest.calendar_children(read_responses(spark, data_dir), _property_keys(spark, data_dir))


def ingest_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Descriptions and channel settings kept by the ingest filters."""
    return ingest.ingest_filters(read_responses(spark, data_dir))


def _lead_cursor(spark: SparkSession, data_dir: str):
    """The lead high-water mark over every landed lead row."""
    leads = read_table(spark, data_dir, "raw_leads")
    times = leads.select(parse_instant(F.get_json_object("metadata", "$.updatedUtcDateTime")).alias("t"))
    return ingest.high_water_mark(times, "t")


def incremental_since(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed lead records at or after the stored mark, and the new mark."""
    recs = ingest.lead_records(read_responses(spark, data_dir)).select(
        "response_id", "position", F.col("rec.uid").alias("uid"), "updated_at")
    return ingest.incremental_since(recs, "updated_at", _lead_cursor(spark, data_dir))


def changed_threads(spark: SparkSession, data_dir: str, since: str = CHANGED_SINCE) -> DataFrame:
    """Threads updated strictly after ``since`` with a lead participant."""
    return ingest.changed_threads(ingest.thread_records(read_responses(spark, data_dir)), since)


def thread_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed messages stamped with their thread's first lead participant."""
    r = read_responses(spark, data_dir)
    leads = ingest.thread_leads(ingest.thread_records(r))
    return ingest.thread_messages(ingest.message_records(r), leads).select(
        "uid", "thread_uid", "lead_uid", "created_at", "sender_type")


def order_merge_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order table after merging every landed order load by uid."""
    merged = ingest.replay_loads(read_table(spark, data_dir, "raw_orders"), ["uid"])
    return merged.select("uid", "lead_uid", "total_amount",
                         parse_instant(F.col("updated_utc_date_time")).alias("updated_at"), "_load_id")


def response_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """ok, empty, skip or abort per landed response, and whether its run stops."""
    return ingest.response_triage(read_responses(spark, data_dir))


def detect_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current leads whose assignee object lacks its id."""
    return enrich.detect_incomplete(current_rows(read_table(spark, data_dir, "raw_leads")))


def patch_from_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incomplete lead assignees repaired from landed detail responses."""
    leads = current_rows(read_table(spark, data_dir, "raw_leads"))
    return enrich.patch_from_detail(leads, read_responses(spark, data_dir))


def repair_by_rules(spark: SparkSession, data_dir: str,
                    rules: Sequence[enrich.RepairRule] = enrich.REPAIR_RULES) -> DataFrame:
    """Incomplete nested fields of all tables that have repair rules, repaired from landed detail responses."""
    tables = {r.table: current_rows(read_table(spark, data_dir, r.table)) for r in rules}
    return enrich.repair_by_rules(tables, read_responses(spark, data_dir), rules)


def enriched_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The repaired-id ledger with this load's non-empty detail responses added."""
    return enrich.enriched_ledger(read_table(spark, data_dir, "enrichment_ledger"),
                                  read_responses(spark, data_dir))


def calendar_windows(spark: SparkSession, data_dir: str, today: str = TODAY,
                     backfill_start: str = BACKFILL_START, backfill_end: str = BACKFILL_END) -> DataFrame:
    """skip, incremental or backfill calendar window per property."""
    return sync.calendar_windows(_property_keys(spark, data_dir), read_table(spark, data_dir, "sync_state"),
                                 today, backfill_start, backfill_end)


def validate_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity and direction of every calendar window that is not skipped."""
    w = calendar_windows(spark, data_dir).filter(F.col("action") != "skip")
    return sync.validate_windows(w)


def daily_refresh_gate(spark: SparkSession, data_dir: str, today: str = TODAY) -> DataFrame:
    """Properties whose reviews were not synced today, per review feed."""
    return sync.daily_refresh_gate(_property_keys(spark, data_dir), read_table(spark, data_dir, "sync_state"),
                                   REVIEW_FEEDS, today)


def fetch_successes(responses: DataFrame) -> DataFrame:
    """(feed, property) pairs whose fetch succeeded in this load.

    Calendar: a status-200 response. Booking.com review scores: status 200
    or 400 (no scores is still an answer).
    """
    cal = responses.filter((F.col("endpoint") == "calendar") & (F.col("status") == 200)).select(
        F.lit("calendar").alias("feed"), F.col("parent_key").alias("property_uid"))
    rev = responses.filter((F.col("endpoint") == "reviews_booking") & F.col("status").isin(200, 400)).select(
        F.lit("reviews_booking").alias("feed"), F.col("parent_key").alias("property_uid"))
    return cal.unionByName(rev).filter(F.col("property_uid").isNotNull())


def advance_sync_state(spark: SparkSession, data_dir: str, today: str = TODAY) -> DataFrame:
    """Sync state with successful fetches moved to ``today``."""
    return sync.advance_sync_state(read_table(spark, data_dir, "sync_state"),
                                   fetch_successes(read_responses(spark, data_dir)), today)


def landed_record_tables(spark: SparkSession, data_dir: str, limits: Mapping[str, int] | None = None, folder: str | None = None) -> DataFrame:
    """Write the records of all landed responses as typed tables and return the tables' columns.

    Each table is a Parquet folder below ``folder``, named like the table; see
    :func:`staylake.operators.record_tables.values_of` for ``limits``. Column
    names reach the driver, so limit endpoints whose objects are keyed by ids.
    """
    folder = folder or run_folder(spark, "landed_record_tables")
    values = record_tables.values_of(read_responses(spark, data_dir), limits)
    columns = written(record_tables.columns_of(values))
    record_tables.rows_of_tables(values).write.partitionBy("table_name").parquet(f"{folder}/_rows")
    rows, tables = spark.read.parquet(f"{folder}/_rows"), {}
    for column in columns.orderBy("column_name").collect():
        tables.setdefault(column["table_name"], []).append(column)
    for name, found in tables.items():
        record_tables.typed_table(rows.filter(F.col("table_name") == name), found).write.parquet(f"{folder}/{name}")
    return columns
