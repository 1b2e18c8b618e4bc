"""Repair of incomplete lead records from landed detail responses."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylake import schemas
from staylake.operators.keys import latest_per_key
from staylake.sources.api import has_key, lead_detail_record, ok_responses


@dataclass(frozen=True)
class RepairRule:
    """Which nested field of a table's records is repaired, and from where.

    ``field`` (JSON text) is incomplete when it is an object without a value
    at ``id_path``. The responses of ``detail`` hold the complete record under
    ``record_key``, or as the whole body when that key is absent, and there
    the field is named ``detail_field``.
    """

    table: str
    field: str
    detail: str
    record_key: str
    detail_field: str
    id_path: str = "uid"


#: Repairs known to be needed: lead lists leave out who a lead is assigned to.
REPAIR_RULES = (RepairRule("raw_leads", "assignee", "lead_detail", "lead", "assignee"),)


def incomplete(json_col: Column, id_path: str = "uid") -> Column:
    """True when the JSON value is an object whose id is missing or null.

    A null value, or an object with an id, is complete.
    """
    v = F.try_parse_json(json_col)
    is_object = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
    return is_object & F.try_variant_get(v, f"$.{id_path}", "string").isNull()


def detect_incomplete(leads: DataFrame, field: str = "assignee", id_path: str = "uid") -> DataFrame:
    return leads.select("uid", incomplete(F.col(field), id_path).alias("incomplete"))


def lead_details(responses: DataFrame) -> DataFrame:
    """Per lead, its latest status-200 detail response: whether its record
    has an ``assignee`` key, and that value parsed."""
    d = ok_responses(responses, "lead_detail")
    d = latest_per_key(d, ["parent_key"], [F.col("response_id").desc()])
    body = F.col("body")
    under_lead = has_key(body, "lead")
    rec_has_assignee = F.when(under_lead, has_key(body, "lead.assignee")).otherwise(has_key(body, "assignee"))
    rec = lead_detail_record(body, f"struct<assignee:{schemas.ASSIGNEE}>")
    return d.select(F.col("parent_key").alias("_detail_uid"),
                    F.coalesce(rec_has_assignee, F.lit(False)).alias("_has_assignee"),
                    rec.getField("assignee").alias("_detail_assignee"))


def patch_from_detail(leads: DataFrame, responses: DataFrame) -> DataFrame:
    """Replace the whole assignee of incomplete leads from their detail record.

    No detail, or a detail without the key, keeps the bulk value; an
    explicit null in the detail overwrites it.
    """
    inc = leads.filter(incomplete(F.col("assignee"))).select(
        "uid", F.from_json("assignee", schemas.ASSIGNEE).alias("_bulk"))
    det = lead_details(responses)
    j = inc.join(det, inc["uid"] == det["_detail_uid"], "left")
    patched = F.coalesce(F.col("_has_assignee"), F.lit(False))
    asg = F.when(patched, F.col("_detail_assignee")).otherwise(F.col("_bulk"))
    return j.select("uid", asg.getField("uid").alias("assignee_uid"),
                    asg.getField("type").alias("assignee_type"), patched.alias("patched"))


def enriched_ledger(ledger: DataFrame, responses: DataFrame, endpoint: str = "lead_detail") -> DataFrame:
    """Ledger of ids repaired from a non-empty detail response, per endpoint."""
    before = ledger.select("endpoint", "uid").distinct()
    new = ok_responses(responses, endpoint).select(F.lit(endpoint).alias("endpoint"),
                                                   F.col("parent_key").alias("uid")).distinct()
    fresh = new.join(before, ["endpoint", "uid"], "left_anti").withColumn("newly_added", F.lit(True))
    return before.withColumn("newly_added", F.lit(False)).unionByName(fresh)


def detail_records(responses: DataFrame, rule: RepairRule) -> DataFrame:
    """``detail_uid, record`` of each record's latest detail response that has a body."""
    latest = latest_per_key(ok_responses(responses, rule.detail), ["parent_key"], [F.col("response_id").desc()])
    body = F.try_parse_json("body")
    record = F.when(has_key(F.col("body"), rule.record_key),
                    F.try_variant_get(body, f"$.{rule.record_key}", "variant")).otherwise(body)
    return latest.select(F.col("parent_key").alias("detail_uid"), record.alias("record"))


def detail_values(responses: DataFrame, rule: RepairRule) -> DataFrame:
    """Per record, the field's value in its latest detail response that has a
    body. Records whose detail lacks the field are left out."""
    return detail_records(responses, rule).select(
        "detail_uid", F.try_variant_get("record", f"$.{rule.detail_field}", "variant").alias("found")).filter("found is not null")


def repair_fields(records: DataFrame, responses: DataFrame, rule: RepairRule) -> DataFrame:
    """``table, field, uid, value, patched`` of each record that a rule finds incomplete.

    ``value`` is the whole field as JSON text after the repair. A null in the
    detail is taken over; without a detail value the old one stays.
    """
    broken = records.filter(incomplete(F.col(rule.field), rule.id_path)).select("uid", F.col(rule.field).alias("old"))
    details = detail_values(responses, rule)
    patched = F.col("found").isNotNull()
    new = F.when(~F.is_variant_null("found"), F.to_json("found"))
    return broken.join(details, F.col("uid") == F.col("detail_uid"), "left").select(
        F.lit(rule.table).alias("table"), F.lit(rule.field).alias("field"), "uid",
        F.when(patched, new).otherwise(F.col("old")).alias("value"), patched.alias("patched"))


def with_repairs(records: DataFrame, responses: DataFrame, rule: RepairRule) -> DataFrame:
    """The records with a rule's field repaired, and ``repaired`` where the detail had a value for it."""
    details = detail_values(responses, rule)
    repaired = incomplete(F.col(rule.field), rule.id_path) & F.col("found").isNotNull()
    new = F.when(~F.is_variant_null("found"), F.to_json("found"))
    return records.join(details, F.col("uid") == F.col("detail_uid"), "left").withColumn(
        "repaired", F.coalesce(repaired, F.lit(False))).withColumn(
        rule.field, F.when(F.col("repaired"), new).otherwise(F.col(rule.field))).drop("detail_uid", "found")


def repair_by_rules(tables: dict[str, DataFrame], responses: DataFrame, rules: Iterable[RepairRule]) -> DataFrame:
    """The repairs of all rules; ``tables`` holds the current records by table name."""
    return reduce(DataFrame.unionByName, [repair_fields(tables[r.table], responses, r) for r in rules])


def repair_anew(records: DataFrame, responses: DataFrame, rule: RepairRule) -> DataFrame:
    """Repair every incomplete record, whatever was repaired before.

    Returns the incomplete records with the field after the repair and an
    ``outcome``: ``no_detail`` when no detail record was landed, ``repaired``
    when the field has its id now, ``unassigned`` when it is null, and
    ``still_incomplete`` otherwise.
    """
    broken = records.filter(incomplete(F.col(rule.field), rule.id_path))
    details = detail_records(responses, rule).filter(F.schema_of_variant("record").startswith("OBJECT")).select(
        "detail_uid", F.struct(F.try_variant_get("record", f"$.{rule.detail_field}", "variant").alias("value")).alias("detail"))
    found = F.col("detail.value")
    new = F.when(found.isNull(), F.col(rule.field)).when(~F.is_variant_null(found), F.to_json(found))
    has_id = F.get_json_object(rule.field, f"$.{rule.id_path}").isNotNull()
    return broken.join(details, F.col("uid") == F.col("detail_uid"), "left").withColumn(rule.field, new).withColumn(
        "outcome", F.when(F.col("detail").isNull(), "no_detail").when(F.col(rule.field).isNull(), "unassigned").when(
            has_id, "repaired").otherwise("still_incomplete")).drop("detail_uid", "detail")
