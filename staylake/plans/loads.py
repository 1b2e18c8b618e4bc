"""Load jobs: merge a landed batch of API responses into the raw tables.

Each job triages the responses first and merges whole rows into lasting tables
(:mod:`staylake.sources.lasting`), then advances its cursor or sync state - data
before state, so a crash replays a load instead of skipping it. A run holding an
aborting response never advances its state. With a ``folder``, a job continues
from the tables and the state that its last run left there; without one it
starts from the landed raw tables, in a folder of its own. The returned
DataFrame reads what was written, which also cuts the lineage of the merge.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylake import schemas
from staylake.functions.times import parse_date, parse_instant, utc_literal
from staylake.operators import enrich, ingest, monthly_loads, sync
from staylake.operators.keys import latest_per_key
from staylake.plans.ingestion import (BACKFILL_END, BACKFILL_START, CHANGED_SINCE, TODAY,
                                      fetch_successes)
from staylake.session import ensure_utc, run_folder, written
from staylake.sources.api import read_responses, records
from staylake.sources.lasting import CHANGE, LastingTable
from staylake.sources.tables import current_rows, read_if_present, read_table, try_read_table


#: Tables that grow load by load, and the columns that identify a row.
MERGE_KEYS = {
    "raw_leads": ("uid",), "raw_orders": ("uid",), "raw_transactions": ("uid",),
    "raw_messages": ("uid", "thread_uid", "lead_uid"), "raw_properties": ("uid",),
    "raw_property_calendar": ("property_uid", "date"), "raw_property_reviews_airbnb": ("uid",),
}


def _write(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return df.sparkSession.read.parquet(path)


def _any(df: DataFrame) -> bool:
    return bool(df.limit(1).count())


def current_lead_mark(spark: SparkSession, data_dir: str):
    """The greatest update time over the current version of each lead."""
    current = current_rows(read_table(spark, data_dir, "raw_leads"))
    times = current.select(parse_instant(F.get_json_object("metadata", "$.updatedUtcDateTime")).alias("t"))
    return ingest.high_water_mark(times, "t")


def kept_lead_records(spark: SparkSession, data_dir: str, responses: DataFrame) -> DataFrame:
    """Landed lead records updated at or after the current lead mark."""
    recs = ingest.lead_records(responses)
    return ingest.since_mark(recs, "updated_at", current_lead_mark(spark, data_dir))


def run_aborted(responses: DataFrame, run: str) -> bool:
    """Whether any landed response of a run (hourly, daily, biweekly) is an abort."""
    triage = ingest.response_triage(responses)
    return _any(triage.filter((F.col("run") == run) & (F.col("label") == "abort")))


def _lead_batch_order():
    return [F.col("updated_at").desc_nulls_last(), F.col("response_id").desc(), F.col("position").desc()]


def landed_table(spark: SparkSession, data_dir: str, folder: str, name: str) -> tuple[LastingTable, DataFrame | None]:
    """A load's lasting copy of a landed table, and the rows it starts with if it has no version yet."""
    table = LastingTable(spark, folder, name, MERGE_KEYS[name])
    landed = None if table.last_commit() else try_read_table(spark, data_dir, name)
    return table, None if landed is None else ingest.replay_loads(landed, list(table.keys))


def _response_order():
    return [F.col("response_id").desc(), F.col("position").desc()]


def was_merged(rows: DataFrame):
    """``from_batch``: whether the last merge brought the row."""
    return (F.col(CHANGE).isNotNull() if CHANGE in rows.columns else F.lit(False)).alias("from_batch")


# ---------------------------------------------------------------- hourly leads

def lead_columns(rows: DataFrame) -> DataFrame:
    return rows.select(
        "uid", "property_uid", "status", F.get_json_object("assignee", "$.uid").alias("assignee_uid"),
        parse_instant(F.get_json_object("metadata", "$.updatedUtcDateTime")).alias("updated_at"), was_merged(rows))


def hourly_lead_load(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Merge changed lead records, with repaired assignees, into the lead table.

    A rate-limited (429) lead-list response aborts the load: the result is
    then the existing table, unchanged. With a 429 on any other response of
    the hourly run the merged rows are returned but nothing is written, and
    with any other aborting response the cursor and the ledger stay as they
    are, so the next run takes these records again.
    """
    ensure_utc(spark)
    folder = folder or run_folder(spark, "hourly_lead_load")
    responses = read_responses(spark, data_dir)
    table, start = landed_table(spark, data_dir, folder, "raw_leads")
    last = table.last_commit()
    if _any(responses.filter((F.col("endpoint") == "leads") & (F.col("status") == 429))):
        return lead_columns(table.current() if last else start)
    mark = int(last["mark"]) if last else current_lead_mark(spark, data_dir)
    landed = ingest.table_rows(responses, "leads", schemas.RAW_TABLE_SCHEMAS["raw_leads"]).withColumn(
        "updated_at", parse_instant(F.get_json_object("metadata", "$.updatedUtcDateTime")))
    changed = latest_per_key(ingest.since_mark(landed, "updated_at", mark), ["uid"], _lead_batch_order())
    (assignees,) = enrich.REPAIR_RULES
    changed = written(enrich.with_repairs(changed, responses, assignees))
    batch = table.arriving(changed.drop("response_id", "position", "parent_key", "updated_at", "repaired"))
    if _any(responses.filter(F.col("endpoint").isin(*ingest.HOURLY) & (F.col("status") == 429))):
        return lead_columns(table.merged(last, batch, start))
    version, rows = table.write(last, batch, start)
    _write(ingest.response_triage(responses), f"{folder}/triage/{version}")
    aborted = run_aborted(responses, "hourly")
    newest = mark if aborted else ingest.high_water_mark(changed, "updated_at")
    table.commit(last, version, rows, str(max(mark, newest)))
    if not aborted:
        ledger = LastingTable(spark, folder, "enrichment_ledger", ("endpoint", "uid"))
        before = None if ledger.last_commit() else read_table(spark, data_dir, "enrichment_ledger").select("endpoint", "uid").distinct()
        ledger.merge(changed.filter("repaired").select(F.lit("lead_detail").alias("endpoint"), "uid"), start=before)
    return lead_columns(rows)


# ---------------------------------------------------------------- orders & transactions

def lead_order_fanout_load(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Orders of changed leads and transactions of those orders, merged by uid."""
    ensure_utc(spark)
    folder = folder or run_folder(spark, "lead_order_fanout_load")
    responses = read_responses(spark, data_dir)
    (orders, old_orders), (payments, old_payments) = (
        landed_table(spark, data_dir, folder, name) for name in ("raw_orders", "raw_transactions"))
    last = payments.last_commit()  # written after the orders
    mark = int(last["mark"]) if last else current_lead_mark(spark, data_dir)
    leads = ingest.since_mark(ingest.lead_records(responses), "updated_at", mark)

    def children(table: LastingTable, endpoint: str, parents: DataFrame, parent: str) -> DataFrame:
        rows = ingest.table_rows(responses, endpoint, schemas.RAW_TABLE_SCHEMAS[table.name]).filter("uid is not null")
        found = rows.withColumn(parent, F.col("parent_key")).join(parents, parent, "left_semi")
        return latest_per_key(found, ["uid"], _response_order()).drop("response_id", "position", "parent_key")

    order_batch = written(children(orders, "orders", leads.select(F.col("rec.uid").alias("lead_uid")), "lead_uid"))
    payment_batch = children(payments, "transactions", order_batch.select(F.col("uid").alias("order_uid")), "order_uid")
    newest = mark if run_aborted(responses, "hourly") else ingest.high_water_mark(leads, "updated_at")
    newest = str(max(mark, newest))
    order_rows, payment_rows = orders.merge(order_batch, newest, old_orders), payments.merge(payment_batch, newest, old_payments)
    return order_rows.select(
        F.lit("order").alias("kind"), "uid", F.col("lead_uid").alias("parent_uid"), F.col("total_amount").alias("amount"),
        was_merged(order_rows)).unionByName(payment_rows.select(
            F.lit("transaction").alias("kind"), "uid", F.col("order_uid").alias("parent_uid"), "amount", was_merged(payment_rows)))


# ---------------------------------------------------------------- messages

def message_history_load(spark: SparkSession, data_dir: str, since: str = CHANGED_SINCE, folder: str | None = None) -> DataFrame:
    """Messages of threads changed since the mark, stamped with their lead and merged.

    ``since`` is the mark of a first run; later runs in a folder continue from
    the newest thread that the last one saw.
    """
    ensure_utc(spark)
    folder = folder or run_folder(spark, "message_history_load")
    responses = read_responses(spark, data_dir)
    threads = ingest.thread_records(responses)
    table, start = landed_table(spark, data_dir, folder, "raw_messages")
    last = table.last_commit()

    def columns(rows: DataFrame) -> DataFrame:
        return rows.select("uid", "thread_uid", "lead_uid", "sender_type",
                           parse_instant(F.col("created_utc_date_time")).alias("created_at"), was_merged(rows))

    if _any(responses.filter((F.col("endpoint") == "threads") & ~F.col("status").eqNullSafe(F.lit(200)))):
        # the load stops before writing: the message table stays as it was
        if last is None and start is None:
            raise RuntimeError("threads responses failed on a first run; nothing to keep")
        return columns(table.current() if last else start)
    since = last["mark"] if last else since
    if last is None and start is None:
        # first run: the history of every known lead, whatever its update time
        leads_of_threads = ingest.thread_leads(threads)
    else:
        leads_of_threads = ingest.changed_threads(threads, since).select("thread_uid", "lead_uid")
    landed = ingest.table_rows(responses, "messages", schemas.RAW_TABLE_SCHEMAS["raw_messages"]).drop("thread_uid", "lead_uid")
    batch = landed.withColumnRenamed("parent_key", "thread_uid").join(leads_of_threads.filter("lead_uid is not null"), "thread_uid")
    batch = latest_per_key(batch, list(table.keys), _response_order()).drop("response_id", "position")
    newest = None if run_aborted(responses, "hourly") else threads.agg(
        F.date_format(F.max("last_update"), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")).first()[0]
    return columns(table.merge(batch, max(since, newest or since), start))


# ---------------------------------------------------------------- properties

CHILD_RESOURCES = {
    "property_amenities": (schemas.AMENITY_RECORD, ["uid"]),
    "property_rules": (schemas.RULE_RECORD, ["rule"]),
    "property_descriptions": (schemas.DESCRIPTION_RECORD, ["locale"]),
    "property_channel_links": (schemas.CHANNEL_LINK_RECORD, ["channel"]),
    "property_owner": (schemas.PROPERTY_OWNER_RECORD, []),
    "booking_settings": (schemas.BOOKING_SETTINGS_RECORD, []),
    "booking_status": (schemas.BOOKING_STATUS_RECORD, []),
}


def daily_property_load(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Changed listings and their seven child resources, filtered and merged.

    Returns the kept record count per (resource, property).
    """
    ensure_utc(spark)
    folder = folder or run_folder(spark, "daily_property_load")
    responses = read_responses(spark, data_dir)
    table, start = landed_table(spark, data_dir, folder, "raw_properties")
    last = table.last_commit()
    updated = parse_instant(F.col("updated_utc_date_time"))
    mark = int(last["mark"]) if last else ingest.high_water_mark(
        current_rows(read_table(spark, data_dir, "raw_properties")).select(updated.alias("t")), "t")
    # the changed listings and their child responses feed ten writes: keep them once
    landed = ingest.table_rows(responses, "properties", schemas.RAW_TABLE_SCHEMAS["raw_properties"]).withColumn("updated_at", updated)
    changed = ingest.since_mark(landed, "updated_at", mark).filter("uid is not null").persist()
    changed_ids = changed.select(F.col("uid").alias("property_uid")).distinct().persist()
    children_src = responses.filter(F.col("endpoint").isin(*CHILD_RESOURCES) & (F.col("status") == 200)
                                    & F.col("body").isNotNull())
    children_src = children_src.join(changed_ids, children_src["parent_key"] == changed_ids["property_uid"],
                                     "left_semi").persist()
    counts = changed_ids.select(F.lit("properties").alias("resource"), "property_uid",
                                F.lit(1).cast("bigint").alias("records"))
    for resource, (ddl, item_keys) in CHILD_RESOURCES.items():
        kids = records(children_src, resource, ddl).withColumn("property_uid", F.col("parent_key"))
        if resource == "property_descriptions":
            kids = kids.filter(~F.col("rec.locale").eqNullSafe(F.lit("en-US")))
        if resource == "booking_settings":
            kids = kids.filter(F.col("rec.hotelId").isNotNull())
        keyed = kids.select("property_uid", *[F.col(f"rec.{k}").alias(k) for k in item_keys],
                            "response_id", "position", "rec", "_load_id")
        LastingTable(spark, folder, resource, ("property_uid", *item_keys)).merge(latest_per_key(
            keyed, ["property_uid", *item_keys], _response_order()).drop("response_id", "position"))
        counts = counts.unionByName(kids.groupBy("property_uid").agg(
            F.count(F.lit(1)).alias("records")).select(F.lit(resource).alias("resource"),
                                                        "property_uid", "records"))
    report = written(counts)
    # an aborted run keeps its cursor, so the next run loads these changes again
    newest = mark if run_aborted(responses, "daily") else ingest.high_water_mark(changed, "updated_at")
    batch = latest_per_key(changed, ["uid"], _lead_batch_order()).drop("response_id", "position", "parent_key", "updated_at")
    table.merge(batch, str(max(mark, newest)), start)
    for df in (children_src, changed_ids, changed):
        df.unpersist()
    return report


# ---------------------------------------------------------------- calendar & reviews

def synced_state(spark: SparkSession, data_dir: str, folder: str) -> tuple[LastingTable, DataFrame]:
    """The last sync dates, by feed and property."""
    table = LastingTable(spark, folder, "sync_state", ("feed", "property_uid"))
    return table, table.current() if table.last_commit() else read_table(spark, data_dir, "sync_state")


def calendar_sync_load(spark: SparkSession, data_dir: str, today: str = TODAY, folder: str | None = None) -> DataFrame:
    """Merge landed calendar entries of due properties and advance their sync date."""
    ensure_utc(spark)
    folder = folder or run_folder(spark, "calendar_sync_load")
    responses = read_responses(spark, data_dir)
    states, state = synced_state(spark, data_dir, folder)
    keys = read_table(spark, data_dir, "raw_properties").select(F.col("uid").alias("property_uid")).distinct()
    windows = sync.calendar_windows(keys, state, today, BACKFILL_START, BACKFILL_END)
    checked = written(windows.join(sync.validate_windows(windows.filter(F.col("action") != "skip")),
                                   "property_uid", "left"))
    due = checked.filter(F.col("action") != "skip").select("property_uid")
    table, start = landed_table(spark, data_dir, folder, "raw_property_calendar")
    landed = ingest.table_rows(responses, "calendar", schemas.RAW_TABLE_SCHEMAS["raw_property_calendar"])
    entries = ingest.attach_children(due, landed, child_fk=F.col("property_uid"))
    batch = latest_per_key(entries, list(table.keys), _response_order()).drop("response_id", "position", "parent_key")
    rows = table.merge(batch, start=start)
    answered = fetch_successes(responses).filter(F.col("feed") == "calendar") \
        .join(due, "property_uid", "left_semi")
    if not run_aborted(responses, "daily"):
        states.merge(sync.advance_sync_state(state, answered, today))
    return rows.select("property_uid", parse_date(F.col("date")).alias("date"), F.col("pricing__value").alias("price"),
                       F.col("availability__unavailable").alias("unavailable"), was_merged(rows))


def review_sync_load(spark: SparkSession, data_dir: str, today: str = TODAY, folder: str | None = None) -> DataFrame:
    """Stage Booking.com review scores of properties not synced today; advance their state."""
    ensure_utc(spark)
    folder = folder or run_folder(spark, "review_sync_load")
    responses = read_responses(spark, data_dir)
    states, state = synced_state(spark, data_dir, folder)
    done = state.filter((F.col("feed") == "reviews_booking") & (F.col("last_synced") == today)) \
        .select("property_uid")
    scores = records(responses, "reviews_booking", schemas.REVIEW_SCORES_RECORD)
    scores = scores.join(done, scores["parent_key"] == done["property_uid"], "left_anti")
    scores = latest_per_key(scores, ["parent_key"], [F.col("response_id").desc()])
    rows = LastingTable(spark, folder, "review_scores", ("property_uid",)).merge(
        scores.select(F.col("parent_key").alias("property_uid"), "rec", "_load_id"))
    answered = fetch_successes(responses).filter(F.col("feed") == "reviews_booking")
    answered = answered.join(done, "property_uid", "left_anti")
    if not run_aborted(responses, "daily"):
        states.merge(sync.advance_sync_state(state, answered, today))
    return rows.filter(was_merged(rows)).select("property_uid", *[F.col(f"rec.{field}.score").alias(name) for name, field in (
        ("reply_score", "replyScore"), ("content_score", "contentScore"), ("review_score", "reviewScore"),
        ("quality_rating_score", "qualityRatingScore"), ("work_friendly_score", "workFriendlyScore"))])


# ---------------------------------------------------------------- employees & promo codes

def biweekly_load(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Merge landed employees and promo codes into their tables, beside the agencies.

    Pages that failed give no rows and remove none: what an earlier run in
    ``folder`` merged stays. The run is recorded as done only without an
    aborting response; ``run_completed`` says so.
    """
    ensure_utc(spark)
    folder = folder or run_folder(spark, "biweekly_load")
    responses = read_responses(spark, data_dir)
    completed = not run_aborted(responses, "biweekly")
    done = responses.agg(F.max("_load_id")).first()[0] if completed else None
    full_name = F.concat(F.coalesce("firstName", F.lit("")), F.lit(" "), F.coalesce("lastName", F.lit("")))
    tables = [current_rows(read_table(spark, data_dir, "raw_agency")).select(
        F.lit("agency").alias("resource"), "uid", F.col("uid").alias("agency_id"), "name", F.col("_load_id").alias("load_id"))]
    for resource, endpoint, ddl, name in (("employee", "employees", schemas.EMPLOYEE_RECORD, full_name),
                                          ("promo_code", "promo_codes", schemas.PROMO_CODE_RECORD, F.col("code"))):
        landed = records(responses, endpoint, ddl).select("response_id", "position", "rec.*", "_load_id").filter("uid is not null")
        table = LastingTable(spark, folder, endpoint, ("uid",))
        last = table.last_commit()
        rows = table.merge(latest_per_key(landed, ["uid"], _response_order()).drop("response_id", "position"),
                           done or (last and last["mark"]))
        tables.append(rows.select(F.lit(resource).alias("resource"), "uid", F.col("agencyUid").alias("agency_id"),
                                  name.alias("name"), F.col("_load_id").alias("load_id")))
    return reduce(DataFrame.unionByName, tables).withColumn("run_completed", F.lit(completed))


# ---------------------------------------------------------------- loads that continue from each other

def resumed_lead_loads(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Run every landed lead load that no earlier call ran, in order.

    A load merges its rows updated at or after the cursor that the load before
    it left, and misses the others. ``folder`` keeps the merged table, with all
    landed columns, and the cursor between calls; the cursor is written last,
    so a call that fails is run again. Returns each lead's merged version and
    how many loads missed it.
    """
    ensure_utc(spark)
    folder = (folder or run_folder(spark, "resumed_lead_loads")).rstrip("/")
    cursors = read_if_present(spark, f"{folder}/cursor")
    last = None if cursors is None else cursors.orderBy(F.col("run").desc()).first()
    run = 1 + (last["run"] if last else 0)
    landed = read_table(spark, data_dir, "raw_leads")
    columns = landed.columns
    if last:
        landed = landed.filter(F.col("_load_id") > last["load_id"])
    table = spark.read.parquet(f"{folder}/leads/run={last['run']}") if last else None
    start = F.lit(last["mark"]) if last else F.unix_micros(utc_literal(ingest.DEFAULT_MARK))
    rows = landed.dropDuplicates(["uid", "_load_id"]).withColumn(
        "_at", F.unix_micros(parse_instant(F.get_json_object("metadata", "$.updatedUtcDateTime"))))
    # One row per load: the cursor it finds is the greatest time of all before it.
    before = Window.orderBy("_load_id").rowsBetween(Window.unboundedPreceding, -1)
    marks = rows.groupBy("_load_id").agg(F.max("_at").alias("_newest")).select(
        "_load_id", F.greatest(start, F.max("_newest").over(before)).alias("_mark"))
    merged = F.coalesce(F.col("_at") >= F.col("_mark"), F.lit(False))
    batch = rows.join(marks, "_load_id").groupBy("uid").agg(
        F.max_by(F.struct(*columns), F.when(merged, F.col("_load_id"))).alias("lead"),
        F.count(F.when(~merged, 1)).alias("missed_loads"))
    if table is not None:
        batch = table.unionByName(batch).groupBy("uid").agg(
            F.max_by("lead", "lead._load_id").alias("lead"), F.sum("missed_loads").alias("missed_loads"))
    newest = rows.agg(F.max("_load_id").alias("load_id"), F.greatest(start, F.max("_at")).alias("mark")).first()
    if newest["load_id"] is not None:
        table = _write(batch, f"{folder}/leads/run={run}")
        spark.createDataFrame([(run, newest["load_id"], newest["mark"])], "run int, load_id string, mark long").write.mode(
            "append").parquet(f"{folder}/cursor")
    table = batch if table is None else table
    return table.select("uid", F.col("lead.status").alias("status"), parse_instant(F.get_json_object(
        "lead.metadata", "$.updatedUtcDateTime")).alias("updated_at"), F.col("lead._load_id").alias("merged_load_id"), "missed_loads")


def account_loads(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Run every landed load of the account into lasting tables and report each month's changes.

    ``folder`` keeps the tables, with all landed columns, between calls; a later
    call runs only the loads landed since. Read a table there with
    ``LastingTable(spark, folder, name, MERGE_KEYS[name]).current()``.
    """
    ensure_utc(spark)
    folder = folder or run_folder(spark, "account_loads")
    tables = [LastingTable(spark, folder, name, keys) for name, keys in MERGE_KEYS.items()]
    for table in tables:
        monthly_loads.run_new_loads(table, read_table(spark, data_dir, table.name))
    return reduce(DataFrame.unionByName, [monthly_loads.monthly_report(t) for t in tables if t.last_commit()])


def full_lead_repair(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Clear the ledger of repaired leads and repair every incomplete lead anew.

    The repaired leads are merged first, then the new ledger replaces the old
    one, so a run that fails between the two is repeated whole. Entries of other
    endpoints stay in the ledger.
    """
    ensure_utc(spark)
    folder = folder or run_folder(spark, "full_lead_repair")
    (rule,) = enrich.REPAIR_RULES
    table, start = landed_table(spark, data_dir, folder, "raw_leads")
    leads = start if table.last_commit() is None else table.current()
    ledger = LastingTable(spark, folder, "enrichment_ledger", ("endpoint", "uid"))
    old = written((read_table(spark, data_dir, "enrichment_ledger") if ledger.last_commit() is None else ledger.current()).select(
        "endpoint", "uid").distinct())
    repaired = written(enrich.repair_anew(leads, read_responses(spark, data_dir), rule))
    last = table.last_commit()
    table.merge(repaired.drop("outcome"), last and last["mark"], start)
    known = repaired.filter("outcome <> 'no_detail'").select(F.lit(rule.detail).alias("endpoint"), "uid")
    ledger.replace(old.filter(F.col("endpoint") != rule.detail).unionByName(known).distinct())
    before = old.filter(F.col("endpoint") == rule.detail).select("uid", F.lit(True).alias("listed"))
    return repaired.join(before, "uid", "left").select("uid", "outcome", F.coalesce("listed", F.lit(False)).alias("was_in_ledger"))
