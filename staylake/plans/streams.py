"""Continuous upsert jobs over landed raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.functions.times import parse_date, parse_instant
from staylake.session import ensure_utc, run_folder
from staylake.sources.tables import read_if_present, read_table, table_path
from staylake.streaming.upsert import hash_part, read_current, stream_upsert

# Default hash buckets of the lead and message targets. A micro-batch
# rewrites only the buckets its keys fall in, so the share of the table
# rewritten per batch is at most (batch keys) / buckets: raise it with the
# table (thousands on a large cluster); each bucket is one folder per batch.
KEY_BUCKETS = 16


def _run(spark: SparkSession, data_dir: str, table: str, project, keys, job: str,
         buckets: int | None, folder: str | None) -> DataFrame:
    """Stream a landed table into its target and return the target.

    ``folder`` keeps target and checkpoint between runs: a later run reads
    only what was landed since. The number of buckets is stored with the
    target and can't change later. Without a folder the run starts anew.
    """
    ensure_utc(spark)
    folder = folder or run_folder(spark, job)
    target, checkpoint, settings = f"{folder}/target", f"{folder}/checkpoint", f"{folder}/settings"
    if buckets is not None:
        stored = read_if_present(spark, settings)
        if stored is None:
            spark.createDataFrame([(buckets,)], "buckets int").write.parquet(settings)
        else:
            buckets = stored.first()["buckets"]
    part = (lambda: hash_part(keys, buckets)) if buckets is not None else (
        lambda: F.coalesce(F.date_format("date", "yyyy-MM"), F.lit("none")))
    schema = read_table(spark, data_dir, table).schema
    q = stream_upsert(spark, table_path(data_dir, table), schema, project, keys, part, target, checkpoint)
    q.awaitTermination()
    out_schema = project(spark.createDataFrame([], schema)).schema
    return read_current(spark, target, out_schema)


def lead_rows(df: DataFrame) -> DataFrame:
    return df.select("uid", "property_uid", "status",
                     parse_instant(F.get_json_object("metadata", "$.updatedUtcDateTime")).alias("updated_at"),
                     "_load_id")


def message_rows(df: DataFrame) -> DataFrame:
    return df.select("uid", "thread_uid", "lead_uid", "sender_type",
                     parse_instant(F.col("created_utc_date_time")).alias("created_at"), "_load_id")


def calendar_rows(df: DataFrame) -> DataFrame:
    return df.select("property_uid", parse_date(F.col("date")).alias("date"),
                     F.col("pricing__value").alias("price"),
                     F.col("availability__unavailable").alias("unavailable"), "_load_id")


def stream_lead_upsert(spark: SparkSession, data_dir: str, buckets: int = KEY_BUCKETS,
                       folder: str | None = None) -> DataFrame:
    """Landed lead rows streamed into a lead table upserted by uid."""
    return _run(spark, data_dir, "raw_leads", lead_rows, ["uid"], "stream_lead_upsert", buckets, folder)


def stream_message_upsert(spark: SparkSession, data_dir: str, buckets: int = KEY_BUCKETS,
                          folder: str | None = None) -> DataFrame:
    """Landed messages streamed into a table upserted by (uid, thread, lead)."""
    return _run(spark, data_dir, "raw_messages", message_rows, ["uid", "thread_uid", "lead_uid"],
                "stream_message_upsert", buckets, folder)


def stream_calendar_upsert(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Landed calendar rows streamed into a calendar upserted by (property, date);
    each batch rewrites only the months it touches."""
    return _run(spark, data_dir, "raw_property_calendar", calendar_rows, ["property_uid", "date"],
                "stream_calendar_upsert", None, folder)
