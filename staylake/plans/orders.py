"""Order fee jobs over the current orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylake.operators import fees
from staylake.sources.tables import current_rows, read_table


def _current_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_rows(read_table(spark, data_dir, "raw_orders"))


def classify_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category of every fee item of the current orders."""
    return fees.classify_fees(_current_orders(spark, data_dir))


def dedupe_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    """One fee item per order and exact name, by priority."""
    return fees.dedupe_fees(_current_orders(spark, data_dir))


def fee_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconciled fee totals in six categories per current order."""
    return fees.fee_totals(_current_orders(spark, data_dir))
