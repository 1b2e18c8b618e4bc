"""History (SCD type 2) jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.functions.times import load_instant, parse_date, parse_instant
from staylake.operators import beliefs, history, ingest, legacy
from staylake.operators.keys import latest_per_key
from staylake.plans.model import RentalModel
from staylake.session import ensure_utc, run_folder
from staylake.sources.api import read_responses
from staylake.sources.lasting import LastingTable
from staylake.sources.tables import read_table

RUN_AS_OF = "2026-07-01T00:00:00Z"


def snapshot_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lead versions opened only by a strictly newer source update time."""
    leads = read_table(spark, data_dir, "raw_leads")
    updated = parse_instant(F.get_json_object("metadata", "$.updatedUtcDateTime"))
    h = history.replay_timestamp_history(leads.select("uid", "status", "metadata", "_load_id"),
                                         ["uid"], updated)
    return h.select(F.col("uid").alias("lead_id"), F.col("status").alias("lead_status"),
                    F.col("valid_from").alias("updated_at"), "valid_from", "valid_to")


def snapshot_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing versions whenever any landed value changes, valid from the load time."""
    props = read_table(spark, data_dir, "raw_properties")
    compare = [c for c in props.columns if c not in ("uid", "_load_id")]
    h = history.replay_check_history(props, ["uid"], compare)
    return h.select(F.col("uid").alias("property_id"), "name", "is_active", "valid_from", "valid_to")


def snapshot_pricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar versions per property and date whenever any value changes."""
    cal = read_table(spark, data_dir, "raw_property_calendar")
    compare = [c for c in cal.columns if c not in ("property_uid", "date", "_load_id")]
    h = history.replay_check_history(cal, ["property_uid", "date"], compare)
    return h.select(F.col("property_uid").alias("property_id"), parse_date(F.col("date")).alias("date"),
                    F.col("pricing__value").alias("price"),
                    F.col("availability__unavailable").alias("is_unavailable"), "valid_from", "valid_to")


def snapshot_promo_codes(spark: SparkSession, data_dir: str, as_of: str = RUN_AS_OF,
                         existing: DataFrame | None = None) -> DataFrame:
    """Promo code history on status, value and end of validity only."""
    src = RentalModel(spark, data_dir).stg_promo_codes.select(
        "promo_code_id", "status", "value", F.col("valid_to").alias("valid_to_at"))
    h = history.apply_check_snapshot(existing, src, ["promo_code_id"], ["status", "value", "valid_to_at"], as_of)
    return h.select("promo_code_id", "status", "value", "valid_to_at", "valid_from", "valid_to")


def booking_history_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The booking history after one run over the newly landed lead records.

    The next history is written to a folder of its own, so the former one
    stays whole if the run fails.
    """
    ensure_utc(spark)
    former = snapshot_bookings(spark, data_dir)
    batch = latest_per_key(
        ingest.lead_records(read_responses(spark, data_dir)).filter(F.col("rec.uid").isNotNull()).withColumn(
            "lead_id", F.col("rec.uid")), ["lead_id"],
        [F.col("updated_at").desc_nulls_last(), F.col("response_id").desc(), F.col("position").desc()])
    after = history.apply_timestamp_run(
        former, batch.select("lead_id", F.col("rec.status").alias("lead_status"), "updated_at"), ["lead_id"], "updated_at")
    path = f"{run_folder(spark, 'booking_history')}/history"
    after.write.parquet(path)
    return spark.read.parquet(path)


def bookings_as_known(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Which status a lead had at any time, as believed at any other time.

    ``folder`` keeps the history. A later call applies what was landed since to
    what is still believed; earlier loads aren't read. A first call stores all
    loads but the newest, and then applies that one.
    """
    ensure_utc(spark)
    table = LastingTable(spark, folder or run_folder(spark, "bookings_as_known"), "bookings_as_known", ("lead_id", "valid_from", "known_from"))
    rows = read_table(spark, data_dir, "raw_leads").select(
        F.col("uid").alias("lead_id"), "status", parse_instant(F.get_json_object("metadata", "$.updatedUtcDateTime")).alias("valid_from"),
        load_instant(F.col("_load_id")).alias("known_from"), F.col("_load_id").alias("load")).filter("valid_from is not null and known_from is not null")
    newest = rows.agg(F.max("known_from").cast("long").cast("string")).first()[0]
    last = table.last_commit()
    known = F.col("known_from").cast("long")
    if last is None:
        before = rows.filter(known < F.lit(newest).cast("long"))
        table.merge(beliefs.beliefs(before, "lead_id", "status"), before.agg(F.max(known).cast("string")).first()[0])
        last = table.last_commit()
    if newest is not None and int(newest) > int(last["mark"] or -1):
        arrived = rows.filter(known > int(last["mark"] or -1))
        table.merge(beliefs.belief_changes(table.current(), arrived, "lead_id", "status"), newest)
    return table.current().select("lead_id", "status", "valid_from", "valid_to", "known_from", "known_to")


def legacy_property_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of the listing fees, photos, rooms and rate multipliers.

    Fees, photos and rooms open a version with a newer update time, the
    multipliers with a changed value. One row per version.
    """
    ensure_utc(spark)
    landed, keep = read_table(spark, data_dir, "raw_listing_resources"), ("_load_id",)
    rows = {name: legacy.resource_rows(landed, name) for name in legacy.RECORDS}
    models = (
        ("property_fees", legacy.stg_property_fees(rows["property_fees"], keep), "property_fee_id"),
        ("property_photos", legacy.stg_property_photos(rows["property_photos"], keep), "property_photo_id"),
        ("property_rooms", legacy.stg_property_rooms(rows["property_rooms"], keep), "room_id"))
    multipliers = history.replay_check_history(
        legacy.stg_rate_multipliers(rows["rate_multipliers"], keep), ["multiplier_id"], legacy.MULTIPLIER_COLUMNS)
    out = multipliers.select(
        F.lit("rate_multipliers").alias("model"), F.col("multiplier_id").alias("record_id"),
        F.lit(None).cast("string").alias("property_id"), F.lit(None).cast("timestamp").alias("updated_at_utc"),
        "valid_from", "valid_to")
    for model, staged, key in models:
        out = out.unionByName(legacy.timestamp_history(staged, key).select(
            F.lit(model).alias("model"), F.col(key).alias("record_id"), "property_id", "updated_at_utc",
            "valid_from", "valid_to"))
    return out


def _by_update_time(rows: DataFrame) -> DataFrame:
    return history.replay_timestamp_history(rows, ["lead_id"], F.col("updated_at"))


def _by_value(*keys: str):
    return lambda rows: history.replay_check_history(rows, list(keys), ["compared"])


def _compared(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.withColumn("compared", history.compared_values([c for c in rows.columns if c not in (*keys, "_load_id")]))


#: Histories that grow with the landed loads: the source, its rows as the
#: history keeps them, their key, and how versions are opened.
HISTORIES = {
    "snapshot_bookings": ("raw_leads", lambda rows: rows.select(
        F.col("uid").alias("lead_id"), F.col("status").alias("lead_status"),
        parse_instant(F.get_json_object("metadata", "$.updatedUtcDateTime")).alias("updated_at"), "_load_id"), ["lead_id"], _by_update_time),
    "snapshot_properties": ("raw_properties", lambda rows: _compared(rows, "uid").select(
        F.col("uid").alias("property_id"), "name", "is_active", "compared", "_load_id"), ["property_id"], _by_value("property_id")),
    "snapshot_pricing": ("raw_property_calendar", lambda rows: _compared(rows, "property_uid", "date").select(
        F.col("property_uid").alias("property_id"), F.col("date").alias("landed_date"), parse_date(F.col("date")).alias("date"),
        F.col("pricing__value").alias("price"), F.col("availability__unavailable").alias("is_unavailable"), "compared", "_load_id"),
        ["property_id", "landed_date"], _by_value("property_id", "landed_date")),
}

#: Columns of a kept history that only serve to continue it.
KEPT_ONLY = ("compared", "landed_date", "_load_id")
