"""Joins with the version that was valid at a given time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def as_of_join(rows: DataFrame, versions: DataFrame, key: str, at: str, valid_from: str, order: str, values: list[str]) -> DataFrame:
    """Add to each row the ``values`` of its key's last version that began at or before ``at``.

    Of versions that began together, the greatest by ``order`` counts. Rows
    without a time, a key or such a version get nulls.

    No row meets more than one version: rows and versions are sorted together
    and the last version is carried on. A key is sorted month by month, each
    month starting with what the months before it left, so a key with very many
    rows is spread over its months.
    """
    month = F.date_trunc("month", "_at")
    no_version = F.lit(None).cast(versions.select(F.struct(valid_from, order, *values)).schema[0].dataType)
    events = rows.select(F.col(key).alias("_of"), F.col(at).alias("_at"), F.lit(1).alias("_asks"), F.struct("*").alias("_row"), no_version.alias("_version"))
    events = events.unionByName(versions.filter(F.col(valid_from).isNotNull()).select(
        F.col(key).alias("_of"), F.col(valid_from).alias("_at"), F.lit(0).alias("_asks"),
        F.struct(valid_from, order, *values).alias("_version")), allowMissingColumns=True).withColumn("_month", month)
    earlier = Window.partitionBy("_of").orderBy("_month").rowsBetween(Window.unboundedPreceding, -1)
    months = events.groupBy("_of", "_month").agg(F.max("_version").alias("_newest")).select(
        F.col("_of").alias("_key"), F.col("_month").alias("_in"), F.max("_newest").over(earlier).alias("_left")).filter("_left is not null")
    so_far = Window.partitionBy("_of", "_month").orderBy("_at", "_asks").rowsBetween(Window.unboundedPreceding, 0)
    asked = events.withColumn("_found", F.max("_version").over(so_far)).filter("_asks = 1")
    found = F.coalesce("_found", "_left")
    return asked.join(months, (F.col("_of") == F.col("_key")) & (F.col("_month") == F.col("_in")), "left").select(
        "_row.*", *[found[v].alias(v) for v in values])
