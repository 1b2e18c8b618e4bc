"""Load audit jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.operators import audit, ingest
from staylake.plans import loads
from staylake.sources.api import read_responses
from staylake.sources.tables import RAW_TABLES, read_table

AS_OF = "2026-07-01T00:00:00Z"


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per raw table; tables never landed (owners here) count 0."""
    return audit.table_counts(spark, data_dir, [*RAW_TABLES, "raw_owners"])


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows before and after the lead and message merges, inserted and updated."""
    responses = read_responses(spark, data_dir)
    leads_raw = read_table(spark, data_dir, "raw_leads")
    lead_out = loads.hourly_lead_load(spark, data_dir)
    aborted = lead_out.filter("from_batch").limit(1).count() == 0 and responses.filter(
        (F.col("endpoint") == "leads") & (F.col("status") == 429)).limit(1).count() > 0
    if aborted:
        processed = spark.range(1).select(F.lit(0).cast("bigint").alias("n"))
    else:
        processed = loads.kept_lead_records(spark, data_dir, responses).agg(F.count(F.lit(1)).alias("n"))
    leads = audit.load_audit("leads", leads_raw.agg(F.count_distinct("uid")), processed,
                             lead_out.agg(F.count(F.lit(1))))
    msgs_raw = read_table(spark, data_dir, "raw_messages")
    msg_out = loads.message_history_load(spark, data_dir)
    threads = ingest.thread_records(responses)
    changed = ingest.changed_threads(threads, loads.CHANGED_SINCE).select("thread_uid", "lead_uid")
    batch = ingest.message_records(responses)
    batch = batch.join(changed, batch["parent_key"] == changed["thread_uid"], "left_semi")
    before = msgs_raw.select("uid", "thread_uid", "lead_uid").distinct().agg(F.count(F.lit(1)))
    messages = audit.load_audit("messages", before, batch.agg(F.count(F.lit(1))),
                                msg_out.agg(F.count(F.lit(1))))
    return leads.unionByName(messages)


def enrichment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger size and leads not covered by it."""
    return audit.enrichment_coverage(read_table(spark, data_dir, "raw_leads"),
                                     read_table(spark, data_dir, "enrichment_ledger"))


def api_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls and quota used per endpoint and in total."""
    return audit.api_usage(read_responses(spark, data_dir))


def source_freshness(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Age of each raw table's latest load against its cadence limits."""
    return audit.source_freshness(spark, data_dir, as_of)


def source_freshness_by_endpoint(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Age of the latest landed response of each API endpoint against its cadence limits."""
    return audit.source_freshness_by_endpoint(read_responses(spark, data_dir), as_of)
