"""Guest contact cleansing rules and the surrogate-key hash."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from staylake.functions.text import strip_ws, title_case

# The operator's own brand: addresses containing it are staff, not guests.
DEFAULT_BLOCKED_EMAIL_TEXT = "vivarent"

# 2+ local characters, then @, then 2+ character labels joined by dots.
WELL_FORMED_EMAIL = r"^[a-z0-9._%+-]{2,}@[a-z0-9-]{2,}(\.[a-z0-9-]{2,})+\z"

# Text written for a null part of a surrogate key.
NULL_KEY_PART = "_dbt_utils_surrogate_key_null_"


def clean_name(col: Column) -> Column:
    """Trim and lower; drop test, empty and one-letter values; title-case."""
    s = F.lower(strip_ws(col))
    bad = s.contains("test") | (F.length(s) < 2)
    return F.when(s.isNull() | bad, None).otherwise(title_case(s))


def clean_email(col: Column, blocked: str = DEFAULT_BLOCKED_EMAIL_TEXT) -> Column:
    """Trim and lower; null for empty, blocked, test or malformed addresses."""
    s = F.lower(strip_ws(col))
    bad = ((s == "") | s.contains(blocked) | s.startswith("test")
           | ~s.rlike(WELL_FORMED_EMAIL))
    return F.when(s.isNull() | bad, None).otherwise(s)


def clean_phone(col: Column) -> Column:
    """Cleanse a phone number to ``+`` and its digits.

    Rules in order: empty or containing an ASCII letter gives null; a
    doubled Egyptian prefix ``+2020`` becomes ``+20`` with nothing else
    changed; fewer than 8 characters gives null; else ``+`` and the digits.
    """
    s = strip_ws(col)
    return (F.when(s.isNull() | (s == "") | s.rlike("[A-Za-z]"), None)
            .when(s.startswith("+2020"), F.concat(F.lit("+20"), F.substring(s, 6, 1 << 30)))
            .when(F.length(s) < 8, None)
            .otherwise(F.concat(F.lit("+"), F.regexp_replace(s, "[^0-9]", ""))))


def surrogate_key(*cols: Column) -> Column:
    """MD5 hex of the values as text joined by ``-``; nulls become a marker."""
    parts = [F.coalesce(c.cast("string"), F.lit(NULL_KEY_PART)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def guest_key(email: Column, phone: Column, first: Column, last: Column) -> Column:
    """Guest id over cleaned contact fields, when they identify a person.

    Null unless there is an email, or a phone plus at least one name.
    """
    weak = email.isNull() & (phone.isNull() | (first.isNull() & last.isNull()))
    return F.when(weak, None).otherwise(surrogate_key(email, phone, first, last))
