"""Build, test and publish the whole model."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.operators import quality
from staylake.operators.history import continue_history
from staylake.plans.history import HISTORIES, KEPT_ONLY, snapshot_promo_codes
from staylake.plans.model import RentalModel
from staylake.plans.quality import NOT_NULL_CHECKS, RELATIONSHIPS, UNIQUE_CHECKS
from staylake.session import run_folder, written
from staylake.sources.lasting import ADDED, LastingTable, compared_versions

STAGING_MODELS = [
    "stg_leads", "stg_messages", "stg_orders", "stg_threads", "stg_transactions", "stg_agencies",
    "stg_employees", "stg_promo_codes", "stg_properties", "stg_airbnb_data", "stg_booking_status",
    "stg_booking_settings", "stg_owners", "stg_amenities", "stg_calendar", "stg_channel_links",
    "stg_descriptions", "stg_property_owners", "stg_airbnb_reviews", "stg_booking_reviews", "stg_rules"]
MARTS = [
    "fct_bookings", "fct_order_transactions", "fct_pricing", "dim_guests", "dim_threads",
    "dim_properties", "dim_property_amenities", "dim_property_policies", "dim_agencies",
    "dim_airbnb_reviews", "dim_booking_reviews", "dim_promo_codes", "dim_employees", "dim_messages"]


# Marts written partitioned, so readers prune by date and rebuilds can
# replace single months.
PARTITIONED_MARTS = {"fct_pricing": ["year", "month"]}


def publish(df: DataFrame, folder: str, layer: str, name: str) -> DataFrame:
    """Staging models become temp views; marts are written as replaced Parquet tables."""
    if layer == "staging":
        df.createOrReplaceTempView(name)
        return df
    path = f"{folder}/{layer}/{name}"
    writer = df.write.mode("overwrite")
    if name in PARTITIONED_MARTS:
        writer = writer.partitionBy(*PARTITIONED_MARTS[name])
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def model_build(spark: SparkSession, data_dir: str, fail_on_test_failure: bool = False) -> DataFrame:
    """Build every staging view and mart, run the data tests and publish.

    Returns one row per published model with its layer and row count, and
    one row per data test (layer ``test``) with its failure count. Marts
    are published only after the tests ran; with ``fail_on_test_failure``
    a failing test stops the build before anything is published.
    """
    m = RentalModel(spark, data_dir)
    folder = run_folder(spark, "model_build")
    # Guests and data tests read the booking fact too: it is computed once.
    facts = f"{folder}/work/bookings"
    m.fct_bookings_internal.write.parquet(facts)
    m.fct_bookings_internal = spark.read.parquet(facts)
    report = quality.quality_report({n: getattr(m, n) for n in
                                     {*(x for x, _ in UNIQUE_CHECKS), *NOT_NULL_CHECKS,
                                      *(r.child_model for r in RELATIONSHIPS),
                                      *(r.parent_model for r in RELATIONSHIPS)}},
                                    UNIQUE_CHECKS, NOT_NULL_CHECKS, RELATIONSHIPS)
    report = publish(report, folder, "tests", "quality_report")
    if fail_on_test_failure:
        quality.assert_passed(report)
    counts = []
    for name in STAGING_MODELS:
        publish(getattr(m, name), folder, "staging", name)
    for name in MARTS:
        out = publish(getattr(m, name), folder, "marts", name)
        counts.append(out.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit("marts").alias("layer"), F.lit(name).alias("model"), "rows"))
    summary = counts[0]
    for c in counts[1:]:
        summary = summary.unionByName(c)
    tests = report.select(F.lit("test").alias("layer"),
                          F.concat_ws(":", "check_type", "model", "column_name").alias("model"),
                          F.col("failures").alias("rows"))
    return summary.unionByName(tests)


#: Models that are published for others to read, and their keys.
PUBLISHED = {
    "dim_agencies": ("agency_id",), "dim_airbnb_reviews": ("review_id",), "dim_booking_reviews": ("property_id",),
    "dim_guests": ("guest_id",), "dim_promo_codes": ("promo_code_id",), "dim_properties": ("property_id",),
    "dim_property_amenities": ("property_id",), "dim_property_policies": ("property_id",),
    "dim_threads": ("thread_id", "lead_id"), "fct_bookings": ("lead_id", "order_id"), "fct_order_transactions": ("order_id",),
    "fct_pricing": ("property_id", "date"), "snapshot_bookings": ("lead_id", "valid_from"),
    "snapshot_pricing": ("property_id", "date", "valid_from"), "snapshot_promo_codes": ("promo_code_id", "valid_from"),
    "snapshot_properties": ("property_id", "valid_from"),
}


def publish_models(spark: SparkSession, data_dir: str, folder: str, loads_before: str | None = None) -> DataFrame:
    """Build all models and make them the published ones, over those of the last run.

    Every model is written before the first one is committed, so a build that
    fails leaves the last publication as it was. Histories continue from the
    published ones. Returns what changed in each model. Read a published model
    with :func:`published`.
    """
    m = RentalModel(spark, data_dir, loads_before=loads_before)
    # Guests read the booking fact too: it is computed once.
    m.fct_bookings_internal = written(m.fct_bookings_internal)
    ready, changes = [], []
    for name, keys in PUBLISHED.items():
        table = LastingTable(spark, folder, name, keys)
        last, mark = table.last_commit(), None
        if name in HISTORIES:
            source, rows_of, key, replay = HISTORIES[name]
            landed = m.raw(source)
            mark = landed.agg(F.max("_load_id")).first()[0]
            if last is not None:
                landed, mark = landed.filter(F.col("_load_id") > (last["mark"] or "")), max(mark or "", last["mark"] or "")
            rows = continue_history(table.current(), rows_of(landed), key, replay)
        elif name == "snapshot_promo_codes":
            rows = snapshot_promo_codes(spark, data_dir, existing=table.current())
        else:
            rows = getattr(m, name)
        version, stored = table.write_whole(last, rows)
        former = stored.limit(0) if last is None else table.read(last["version"], last["columns"])
        columns = [c for c in stored.columns if c not in (*ADDED, *keys, *KEPT_ONLY)]
        changes.append(compared_versions(former, stored, columns).select(F.lit(name).alias("model"), "*"))
        ready.append((table, last, version, stored, mark))
    for table, *commit in ready:
        table.commit(*commit)
    return reduce(DataFrame.unionByName, changes)


def published(spark: SparkSession, folder: str, name: str) -> DataFrame | None:
    """A model as it was last published, or None before the first time."""
    rows = LastingTable(spark, folder, name, PUBLISHED[name]).current()
    return None if rows is None else rows.drop(*KEPT_ONLY)


def model_refresh(spark: SparkSession, data_dir: str, folder: str | None = None, loads_before: str = "1782000000") -> DataFrame:
    """Publish the models as of an earlier load, then over it those of all loads, and report what changed."""
    folder = folder or run_folder(spark, "model_refresh")
    publish_models(spark, data_dir, folder, loads_before)
    return publish_models(spark, data_dir, folder)
