"""Landed API responses and their records.

``api_responses`` holds one row per HTTP response of a load: endpoint,
parent key, request cursor, status and the JSON body. Records sit under an
endpoint-specific selector: an array, a nested array, a single object, or
the body itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.operators.keys import latest_per_key
from staylake.sources.tables import read_table

# endpoint -> (selector path, kind); kind is array, object, root or lead
# (the object under ``lead`` when the body has that key, else the body).
SELECTORS = {
    "leads": ("leads", "array"),
    "orders": ("orders", "array"),
    "transactions": ("transactions", "array"),
    "threads": ("threads", "array"),
    "messages": ("messages", "array"),
    "properties": ("properties", "array"),
    "property_amenities": ("amenities", "array"),
    "property_rules": ("propertyRules", "array"),
    "property_descriptions": ("propertyDescriptions", "array"),
    "property_channel_links": ("channelLinks", "array"),
    "owners": ("owners", "array"),
    "employees": ("agencyEmployees", "array"),
    "promo_codes": ("promoCodes", "array"),
    "calendar": ("calendar.entries", "array"),
    "lead_detail": ("lead", "lead"),
    "property_owner": ("propertyOwner", "object"),
    "reviews_booking": ("reviewScores", "object"),
    "booking_status": (None, "root"),
    "booking_settings": (None, "root"),
}

RESPONSE_COLUMNS = ["response_id", "endpoint", "parent_key", "request_cursor", "status",
                    "quota_remaining", "fetched_at", "_load_id"]


def read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "api_responses")


def ok_responses(responses: DataFrame, endpoint: str) -> DataFrame:
    """Status-200 responses with a body for one endpoint."""
    return responses.filter((F.col("endpoint") == endpoint) & (F.col("status") == 200)
                            & F.col("body").isNotNull())


def _wrap(path: str, inner: str) -> tuple[str, list[str]]:
    """DDL of a body holding ``inner`` at dotted ``path``; and the field names."""
    parts = path.split(".")
    ddl = inner
    for name in reversed(parts):
        ddl = f"struct<{name}:{ddl}>"
    return ddl, parts


def parse_at(body: Column, path: str | None, ddl: str) -> Column:
    """Parse the value at ``path`` of a JSON body with schema ``ddl``."""
    if path is None:
        return F.from_json(body, ddl)
    wrapped, parts = _wrap(path, ddl)
    col = F.from_json(body, wrapped)
    for name in parts:
        col = col.getField(name)
    return col


def records(responses: DataFrame, endpoint: str, record_ddl: str, *,
            only_ok: bool = True) -> DataFrame:
    """One row per record of an endpoint's responses.

    Columns: the response columns, ``position`` (0-based; 0 for single
    objects) and ``rec`` (the parsed record struct).
    """
    path, kind = SELECTORS[endpoint]
    src = ok_responses(responses, endpoint) if only_ok else responses.filter(
        F.col("endpoint") == endpoint)
    keep = [c for c in RESPONSE_COLUMNS if c in src.columns]
    if kind == "array":
        arr = parse_at(F.col("body"), path, f"array<{record_ddl}>")
        return src.select(*keep, F.posexplode(arr).alias("position", "rec"))
    if kind == "object":
        rec = parse_at(F.col("body"), path, record_ddl)
    elif kind == "root":
        rec = F.from_json(F.col("body"), record_ddl)
    else:
        rec = lead_detail_record(F.col("body"), record_ddl)
    return (src.select(*keep, F.lit(0).alias("position"), rec.alias("rec"))
            .filter(F.col("rec").isNotNull()))


def has_key(body: Column, path: str) -> Column:
    """Whether the JSON object at ``path`` exists, even when its value is null."""
    return F.try_variant_get(F.try_parse_json(body), f"$.{path}", "variant").isNotNull()


def lead_detail_record(body: Column, record_ddl: str) -> Column:
    """The record of a lead-detail body: the value under ``lead`` if that
    key exists (possibly null), else the body itself."""
    return F.when(has_key(body, "lead"), parse_at(body, "lead", record_ddl)).otherwise(
        F.from_json(body, record_ddl))


def latest_record(df: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the record of the greatest response id, last in list order."""
    return latest_per_key(df, keys, [F.col("response_id").desc(), F.col("position").desc()])
