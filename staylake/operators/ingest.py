"""Incremental ingestion of landed API responses.

Responses of a load are landed as rows (see :mod:`staylake.sources.api`);
these operators turn them into table rows: unwrap records, rebuild cursor
chains, normalise names, attach child resources to their parents, filter,
select changed records since a high-water mark and merge into tables.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from staylake import schemas
from staylake.functions.times import parse_date, parse_instant, utc_literal
from staylake.operators.keys import latest_per_key
from staylake.session import written
from staylake.sources.api import SELECTORS, ok_responses, records

DEFAULT_MARK = "2020-01-01T00:00:00Z"


# ---------------------------------------------------------------- unwrapping

def landed_records(responses: DataFrame) -> DataFrame:
    """``response_id, endpoint, position, rec`` of every status-200 response's records, by endpoint selector."""
    ok = responses.filter((F.col("status") == 200) & F.col("body").isNotNull()
                          & F.col("endpoint").isin(*SELECTORS))
    v = F.try_parse_json(F.col("body"))
    branches = None
    for endpoint, (path, kind) in SELECTORS.items():
        if kind == "array":
            arr = F.try_variant_get(v, f"$.{path}", "array<variant>")
        elif kind == "object":
            obj = F.try_variant_get(v, f"$.{path}", "variant")
            arr = F.when(F.schema_of_variant(obj).startswith("OBJECT"), F.array(obj))
        elif kind == "root":
            arr = F.when(F.schema_of_variant(v).startswith("OBJECT"), F.array(v))
        else:
            under = F.try_variant_get(v, f"$.{path}", "variant")
            rec = F.when(under.isNotNull(), under).otherwise(v)
            arr = F.when(F.schema_of_variant(rec).startswith("OBJECT"), F.array(rec))
        cond = F.col("endpoint") == endpoint
        branches = F.when(cond, arr) if branches is None else branches.when(cond, arr)
    return ok.select("response_id", "endpoint", F.posexplode(branches).alias("position", "rec"))


def unwrap_pages(responses: DataFrame) -> DataFrame:
    """One row per record of every status-200 response.

    ``record_uid`` is the record's ``uid`` when it is a JSON string.
    """
    rows = landed_records(responses)
    uid = F.try_variant_get(F.col("rec"), "$.uid", "variant")
    return rows.select("response_id", "endpoint", "position", F.when(
        F.schema_of_variant(uid) == "STRING", F.try_variant_get(uid, "$", "string")).alias("record_uid"))


# ---------------------------------------------------------------- cursor chains

def page_chains(responses: DataFrame, endpoint: str = "leads", selector: str = "leads") -> DataFrame:
    """Rebuild cursor-paged request chains and report each chain.

    A chain starts at a page with no request cursor; a page's successor is
    the page whose request cursor equals its next cursor. Each round adds to
    every chain the pages as far again as it already reaches, so a chain of n
    pages needs about log2(n) rounds. A page counts once: a cursor that
    points back closes a loop, and such a chain is never complete.
    """
    body = F.from_json("body", f"struct<{selector}:array<string>,_paging:struct<_nextCursor:string>>")
    ok = F.coalesce(F.col("status") == 200, F.lit(False))
    pages = written(responses.filter(F.col("endpoint") == endpoint).select(
        "response_id", "request_cursor", ok.alias("ok"), F.when(ok, body).alias("page")).select(
        "response_id", "request_cursor", "ok", F.col("page._paging._nextCursor").alias("next_cursor"),
        F.coalesce(F.size(f"page.{selector}"), F.lit(0)).cast("bigint").alias("records")))
    by_cursor = latest_per_key(pages.filter(F.col("request_cursor").isNotNull()),
                               ["request_cursor"], [F.col("response_id").asc()])
    jumps = pages.select(F.col("response_id").alias("from"), "next_cursor").join(
        by_cursor.select(F.col("request_cursor").alias("next_cursor"), F.col("response_id").alias("to")),
        "next_cursor").select("from", "to")
    reached = pages.filter(F.col("request_cursor").isNull()).select(
        F.col("response_id").alias("first_response_id"), "response_id")
    before, count = 0, reached.count()
    while count > before:
        further = reached.join(jumps, F.col("response_id") == F.col("from")).select(
            "first_response_id", F.col("to").alias("response_id"))
        reached = written(reached.unionByName(further).distinct())
        jumps = written(jumps.join(jumps.select(F.col("from").alias("to"), F.col("to").alias("twice")), "to").select(
            "from", F.col("twice").alias("to")))
        before, count = count, reached.count()
    return reached.join(pages, "response_id").groupBy("first_response_id").agg(
        F.count("*").cast("int").alias("pages"), F.sum("records").alias("records"),
        (F.bool_and("ok") & F.bool_or(F.col("next_cursor").isNull())).alias("complete"))


# ---------------------------------------------------------------- normalisation

def snake_case(name: str) -> str:
    """camelCase to snake_case: an underscore before each upper-case letter."""
    return re.sub(r"([A-Z])", r"_\1", name).lower()


def camel_case(name: str) -> str:
    """snake_case to camelCase; two underscores lead into a nested object."""
    return re.sub(r"_([a-z])", lambda m: m[1].upper(), name.replace("__", "."))


def table_rows(responses: DataFrame, endpoint: str, columns: str) -> DataFrame:
    """An endpoint's records as whole rows of the table that they are landed in.

    ``columns`` is the table's DDL. Nested values become JSON text. The parent
    key and the place in the responses come along.
    """
    recs = records(responses, endpoint, "variant")
    landed = {"_load_id": F.col("_load_id"), "_loaded_at": F.col("fetched_at")}
    return recs.select("response_id", "position", "parent_key", *[
        landed.get(f.name, F.try_variant_get("rec", f"$.{camel_case(f.name)}", f.dataType.simpleString())).alias(f.name)
        for f in StructType.fromDDL(columns)])


def record_variants(responses: DataFrame, endpoint: str) -> DataFrame:
    """Records of an endpoint as VARIANT values with their position."""
    path, kind = SELECTORS[endpoint]
    ok = ok_responses(responses, endpoint)
    arr = F.try_variant_get(F.try_parse_json(F.col("body")), f"$.{path}", "array<variant>")
    return ok.select("response_id", "parent_key", "_load_id", F.posexplode(arr).alias("position", "rec"))


def record_fields(recs: DataFrame) -> list[tuple[str, str | None]]:
    """Distinct (key, child key) pairs over all records; child is None for scalars.

    Only key names reach the driver: the set is bounded by the schema, not
    by the data.
    """
    top = recs.select(F.explode(F.try_variant_get("rec", "$", "map<string,variant>"))
                      .alias("k", "v"))
    kids = top.select("k", F.explode_outer(F.try_variant_get("v", "$", "map<string,variant>"))
                      .alias("c", "cv"))
    pairs = kids.select("k", F.when(F.col("cv").isNotNull() | F.col("c").isNotNull(), F.col("c"))
                        .alias("c")).distinct().collect()
    objects = {r["k"] for r in pairs if r["c"] is not None}
    fields = {(r["k"], r["c"]) for r in pairs if r["k"] in objects and r["c"] is not None}
    fields |= {(r["k"], None) for r in pairs if r["k"] not in objects}
    return sorted(fields, key=lambda kv: (kv[0], kv[1] or ""))


def _json_path(*keys: str) -> str:
    return "$" + "".join(f"['{k}']" for k in keys)


def normalize_records(recs: DataFrame, fields: list[tuple[str, str | None]] | None = None) -> DataFrame:
    """Flatten records one level to snake_case text columns.

    Scalars keep their (snake_case) name; an object becomes one column per
    child key named ``parent__child``. Values are the JSON values as text,
    absent keys null. Nested values deeper than one level stay JSON text.
    """
    if fields is None:
        fields = record_fields(recs)
    cols = []
    for key, child in fields:
        if child is None:
            path, name = _json_path(key), snake_case(key)
        else:
            path, name = _json_path(key, child), f"{snake_case(key)}__{snake_case(child)}"
        cols.append(F.try_variant_get("rec", path, "string").alias(name))
    return recs.select("response_id", "position", *cols, "_load_id")


# ---------------------------------------------------------------- children

def distinct_keys(df: DataFrame, key: str, alias: str | None = None) -> DataFrame:
    """Distinct non-null ids that drive dependent loads (leads, properties)."""
    return df.select(F.col(key).alias(alias or key)).filter(F.col(alias or key).isNotNull()).distinct()


def attach_children(parents: DataFrame, children: DataFrame, parent_key: str = "parent_key",
                    child_fk: Column | None = None, fk_name: str = "property_uid") -> DataFrame:
    """Keep children of known parents and stamp the parent key where missing.

    ``parents`` has one column of parent keys; a left-semi join keeps only
    children whose landed parent key is known.
    """
    keys = parents.distinct()
    kept = children.join(keys, children[parent_key] == keys[keys.columns[0]], "left_semi")
    fk = F.col(parent_key) if child_fk is None else F.coalesce(child_fk, F.col(parent_key))
    return kept.withColumn(fk_name, fk)


def calendar_children(responses: DataFrame, parents: DataFrame) -> DataFrame:
    entries = records(responses, "calendar", schemas.CALENDAR_ENTRY_RECORD)
    out = attach_children(parents, entries, child_fk=F.col("rec.propertyUid"))
    return out.select("response_id", "position", "property_uid",
                      parse_date(F.col("rec.date")).alias("date"),
                      F.col("rec.pricing.value").alias("price"),
                      F.col("rec.availability.unavailable").alias("unavailable"))


def ingest_filters(responses: DataFrame, dropped_locale: str = "en-US") -> DataFrame:
    """Kept descriptions (locale not exactly ``dropped_locale``) and settings with a hotel id."""
    d = records(responses, "property_descriptions", schemas.DESCRIPTION_RECORD)
    d = d.filter(~F.col("rec.locale").eqNullSafe(F.lit(dropped_locale))).select(
        F.lit("descriptions").alias("resource"), F.col("parent_key").alias("property_uid"),
        "position", F.col("rec.locale").alias("locale"), F.lit(None).cast("string").alias("hotel_id"))
    s = records(responses, "booking_settings", schemas.BOOKING_SETTINGS_RECORD)
    s = s.filter(F.col("rec.hotelId").isNotNull()).select(
        F.lit("booking_settings").alias("resource"), F.col("parent_key").alias("property_uid"),
        "position", F.lit(None).cast("string").alias("locale"), F.col("rec.hotelId").alias("hotel_id"))
    return d.unionByName(s)


# ---------------------------------------------------------------- incremental selection

def high_water_mark(times: DataFrame, col: str, default: str = DEFAULT_MARK) -> int:
    """The greatest time in ``col``, or ``default``: the stored cursor of a load.

    A cursor is one value of state, read once per load by a single
    aggregate; it then filters the batch as a literal. It is returned in
    whole microseconds since 1970, which no time zone can shift.
    """
    return times.agg(F.coalesce(F.unix_micros(F.max(col)), F.unix_micros(utc_literal(default)))).first()[0]


def since_mark(batch: DataFrame, ts_col: str, mark: int) -> DataFrame:
    """Rows at or after the mark (inclusive); unparseable or missing times drop."""
    return batch.filter(F.col(ts_col).isNotNull() & (F.col(ts_col) >= F.timestamp_micros(F.lit(mark))))


def incremental_since(batch: DataFrame, ts_col: str, mark: int) -> DataFrame:
    """Rows at or after the mark, with ``new_mark`` on every row.

    ``new_mark`` is the greatest of the mark and every kept time: the
    cursor the load stores after writing.
    """
    kept = since_mark(batch, ts_col, mark)
    newest = kept.agg(F.unix_micros(F.max(ts_col))).first()[0]
    return kept.withColumn("new_mark", F.timestamp_micros(F.lit(max(mark, newest or mark))))


def lead_records(responses: DataFrame) -> DataFrame:
    r = records(responses, "leads", schemas.LEAD_RECORD)
    return r.withColumn("updated_at", parse_instant(F.col("rec.metadata.updatedUtcDateTime")))


def thread_records(responses: DataFrame) -> DataFrame:
    r = records(responses, "threads", schemas.THREAD_RECORD)
    return r.withColumn("last_update", parse_instant(F.col("rec.lastUpdateDate")))


def _lead_participants(rec: Column) -> Column:
    return F.filter(rec.getField("participants"), lambda p: p.getField("participantType") == "LEAD")


def latest_thread_records(threads: DataFrame) -> DataFrame:
    """Per thread uid, its record with the latest update (greatest response id on ties)."""
    t = threads.withColumn("thread_uid", F.col("rec.uid"))
    return latest_per_key(t, ["thread_uid"], [F.col("last_update").desc_nulls_last(),
                                              F.col("response_id").desc(), F.col("position").desc()])


def changed_threads(threads: DataFrame, since: str) -> DataFrame:
    """Threads updated strictly after ``since`` that have a LEAD participant."""
    leads = _lead_participants(F.col("rec"))
    kept = threads.filter((F.col("last_update") > utc_literal(since)) & (F.size(leads) > 0))
    latest = latest_thread_records(kept)
    return latest.select(
        "thread_uid", "last_update",
        F.get(_lead_participants(F.col("rec")), 0).getField("participantUid").alias("lead_uid"),
        F.size(_lead_participants(F.col("rec"))).cast("int").alias("lead_participants"))


def thread_leads(threads: DataFrame) -> DataFrame:
    """Each thread's first LEAD participant from its latest record (null when none)."""
    latest = latest_thread_records(threads)
    return latest.select("thread_uid", F.get(_lead_participants(F.col("rec")), 0)
                         .getField("participantUid").alias("lead_uid"))


def message_records(responses: DataFrame) -> DataFrame:
    return records(responses, "messages", schemas.MESSAGE_RECORD)


def thread_messages(messages: DataFrame, leads_of_threads: DataFrame) -> DataFrame:
    """Stamp messages with their thread (the parent key) and its lead.

    Messages of threads without a lead are skipped; a repeated (uid,
    thread) keeps the greatest response id.
    """
    tl = leads_of_threads.filter(F.col("lead_uid").isNotNull())
    m = messages.withColumn("thread_uid", F.col("parent_key")).withColumn("uid", F.col("rec.uid"))
    j = m.join(tl, "thread_uid", "inner")
    j = latest_per_key(j, ["uid", "thread_uid"], [F.col("response_id").desc(), F.col("position").desc()])
    return j.select("uid", "thread_uid", "lead_uid",
                    parse_instant(F.col("rec.createdUtcDateTime")).alias("created_at"),
                    F.col("rec.senderType").alias("sender_type"), "rec", "response_id", "position")


# ---------------------------------------------------------------- merging

def merge_upsert(existing: DataFrame, batch: DataFrame, keys: list[str],
                 batch_order: list[Column]) -> DataFrame:
    """Merge a batch into a table by key: the batch wins, nothing is deleted.

    The batch is first reduced to one row per key under ``batch_order``.
    Existing rows whose key is in the batch are dropped with an anti join
    (null keys match null keys), then the batch is appended. Columns new
    in the batch are admitted; rows missing them get nulls.
    """
    b = latest_per_key(batch, keys, batch_order).withColumn("from_batch", F.lit(True))
    bk = b.select(*[F.col(k).alias(f"_bk_{k}") for k in keys])
    cond = None
    for k in keys:
        c = existing[k].eqNullSafe(bk[f"_bk_{k}"])
        cond = c if cond is None else cond & c
    kept = existing.join(bk, cond, "left_anti").withColumn("from_batch", F.lit(False))
    return kept.unionByName(b, allowMissingColumns=True)


def replay_loads(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The table left by merging every load in ``_load_id`` order into an empty one.

    Each merge replaces whole rows by key, so the result holds each key's
    row of the greatest load; replaying a load again changes nothing.
    """
    return latest_per_key(rows, keys, [F.col("_load_id").desc()])


# ---------------------------------------------------------------- triage

HOURLY = ("leads", "lead_detail", "orders", "transactions", "threads", "messages")
BIWEEKLY = ("employees", "promo_codes")


def response_label(endpoint: Column, status: Column) -> Column:
    """ok, empty, skip or abort for one response by its endpoint's policy."""
    missing = status.isNull()
    item = endpoint.isin("lead_detail", "orders", "transactions", "messages")
    return (F.when(status == 200, "ok")
            .when(status == 429, "abort")
            .when(item & (status == 404), "empty")
            .when(item, "skip")
            .when(endpoint == "calendar", F.when(missing, "skip").otherwise("abort"))
            .when(endpoint == "reviews_booking",
                  F.when(status == 400, "empty").when(missing, "skip").otherwise("abort"))
            .when(endpoint == "booking_status", F.when(status == 400, "empty").otherwise("abort"))
            .otherwise("abort"))


def load_run(endpoint: Column) -> Column:
    return (F.when(endpoint.isin(*HOURLY), "hourly").when(endpoint.isin(*BIWEEKLY), "biweekly")
            .otherwise("daily"))


def response_triage(responses: DataFrame) -> DataFrame:
    """Label every response and flag runs that must stop before state advances."""
    r = responses.select("response_id", "endpoint", load_run(F.col("endpoint")).alias("run"),
                         response_label(F.col("endpoint"), F.col("status")).alias("label"))
    runs = r.groupBy("run").agg(F.bool_or(F.col("label") == "abort").alias("run_aborted"))
    # at most three rows (one per run cadence), so broadcasting them is safe
    return r.join(F.broadcast(runs), "run", "left").select(
        "response_id", "endpoint", "run", "label", "run_aborted")
