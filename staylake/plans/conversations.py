"""Message and conversation jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylake.plans.model import RentalModel


def dedupe_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed messages without reloaded copies, earliest load kept."""
    return RentalModel(spark, data_dir).deduped_messages.select(
        "uid", "thread_uid", "lead_uid", "created_utc_date_time", "sender_type", "_load_id")


def response_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean staff response minutes and response count per thread."""
    return RentalModel(spark, data_dir).response_times


def thread_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message count, last time and last sender per thread."""
    return RentalModel(spark, data_dir).thread_activity
