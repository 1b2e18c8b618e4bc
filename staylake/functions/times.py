"""Parsing of the ISO time texts landed by the API.

A plain cast is not enough: Spark also accepts words such as ``today`` or
``yesterday`` and partial dates, so every parse is guarded by a strict
ISO-8601 shape first and uses ``try_cast`` so impossible dates give null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE = r"\d{4}-\d{2}-\d{2}"
_TIME = r"\d{2}:\d{2}:\d{2}(\.\d{1,9})?"
_ZONE = r"(Z|[+-]\d{2}:?\d{2})"
ISO_INSTANT = rf"^{_DATE}[T ]{_TIME}{_ZONE}?$"
ISO_LOCAL = rf"^{_DATE}[T ]{_TIME}$"
ISO_DATE = rf"^{_DATE}$"


def parse_instant(col: Column) -> Column:
    """Instant from ISO text; text without a zone is read as UTC."""
    has_zone = col.rlike(rf"{_ZONE}$")
    text = F.when(has_zone, col).otherwise(F.concat(col, F.lit("Z")))
    return F.when(col.rlike(ISO_INSTANT), text.try_cast("timestamp"))


def parse_local_date(col: Column) -> Column:
    """Date part of a local date-time text; null unless a real date-time."""
    return F.when(col.rlike(ISO_LOCAL), F.to_date(col.try_cast("timestamp_ntz")))


def parse_date(col: Column) -> Column:
    """A ``YYYY-MM-DD`` text naming a real calendar day, else null."""
    return F.when(col.rlike(ISO_DATE), col.try_cast("date"))


def load_instant(load_id: Column) -> Column:
    """Load time of a ``SECONDS.MICROS`` load id: the whole seconds, UTC."""
    seconds = F.split(load_id, r"\.").getItem(0).try_cast("bigint")
    return F.timestamp_seconds(seconds)


def utc_literal(text: str) -> Column:
    """A timestamp literal given as ISO text in UTC."""
    return F.lit(text).try_cast("timestamp")
