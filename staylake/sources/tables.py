"""Landed raw tables.

Every ``raw_*`` table keeps every landed version of a record; the current
version of a key is its row with the greatest ``_load_id`` (sortable text).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.operators.keys import latest_per_key
from staylake.schemas import RAW_TABLE_SCHEMAS

RAW_TABLES = (
    "raw_leads", "raw_orders", "raw_transactions", "raw_messages", "raw_properties",
    "raw_property_calendar", "raw_property_reviews_airbnb", "raw_agency",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One landed table as a DataFrame (lazy; columns are pruned by Catalyst).

    Known tables are read with their declared schema, so a drifted file
    fails loudly instead of changing types downstream, and no footer has
    to be read to plan the query.
    """
    reader = spark.read
    if name in RAW_TABLE_SCHEMAS:
        reader = reader.schema(RAW_TABLE_SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def unless_absent(read: Callable[[], DataFrame]) -> DataFrame | None:
    """What ``read`` returns, or None when its path doesn't exist."""
    try:
        return read()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def try_read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame | None:
    """The table, or None when nothing has been landed under that name."""
    return unless_absent(lambda: read_table(spark, data_dir, name))


def read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at a path, or None when there is none yet."""
    return unless_absent(lambda: spark.read.parquet(path))


def current_rows(df: DataFrame, keys: tuple[str, ...] = ("uid",)) -> DataFrame:
    """Current version per key: the row with the greatest ``_load_id``."""
    return latest_per_key(df, list(keys), [F.col("_load_id").desc()])
