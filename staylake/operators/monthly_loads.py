"""Landed loads merged into lasting tables, and what they changed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylake.functions.times import load_instant
from staylake.sources.lasting import CHANGE, CHANGE_LOAD, DIGEST, KEY, LastingTable

COUNTS = ("loads", "inserted", "changed", "unchanged")


def load_month(load_id: Column) -> Column:
    """The first day of the month in which a load ran."""
    return F.to_date(F.date_trunc("month", load_instant(load_id)))


def run_new_loads(table: LastingTable, landed: DataFrame) -> None:
    """Merge every landed load that no earlier call merged, in the order of ``_load_id``.

    The result is that of merging load by load, found in one pass: a key's last
    row stays, and each of its rows is compared with the one before it. The
    counts by month go into the table's log with the commit.
    """
    last = table.last_commit()
    if last is not None:
        landed = landed.filter(F.col("_load_id") > last["mark"])
    newest = landed.agg(F.max("_load_id")).first()[0]
    if newest is None:
        return
    rows = table.arriving(landed).dropDuplicates([KEY, "_load_id"])
    by_load = Window.partitionBy(KEY).orderBy("_load_id")
    rows = rows.withColumn("_before", F.lag(DIGEST).over(by_load))
    latest = rows.withColumns({
        "_first_digest": F.first(DIGEST).over(by_load), "_first_load": F.first("_load_id").over(by_load),
        "_next_load": F.lead("_load_id").over(by_load)}).filter("_next_load is null").drop("_next_load", "_before")
    version, written = table.write(last, latest)

    def counted(changes: DataFrame, load: str, change: Column) -> DataFrame:
        return changes.groupBy(load_month(F.col(load)).alias("load_month")).agg(
            F.lit(0).cast("long").alias("loads"), *[F.count_if(change == c).alias(c) for c in COUNTS[1:]])

    met = counted(written.filter(f"{CHANGE} is not null"), CHANGE_LOAD, F.col(CHANGE))
    later = counted(rows.filter("_before is not null"), "_load_id", F.when(F.col("_before") == F.col(DIGEST), "unchanged").otherwise("changed"))
    loads = landed.groupBy(load_month(F.col("_load_id")).alias("load_month")).agg(
        F.countDistinct("_load_id").alias("loads"), *[F.lit(0).cast("long").alias(c) for c in COUNTS[1:]])
    report = met.unionByName(later).unionByName(loads).groupBy("load_month").agg(*[F.sum(c).alias(c) for c in COUNTS])
    table.commit(last, version, written, newest, report)


def monthly_report(table: LastingTable) -> DataFrame:
    """``table_name, load_month`` and the counts of all merged loads, with the table's size after each month."""
    months = table.spark.read.parquet(f"{table.path}/commits").groupBy("load_month").agg(*[F.sum(c).alias(c) for c in COUNTS])
    # One row for each month of one table.
    so_far = Window.orderBy("load_month").rowsBetween(Window.unboundedPreceding, 0)
    return months.select(F.lit(table.name).alias("table_name"), "load_month", *COUNTS, F.sum("inserted").over(so_far).alias("table_rows"))
