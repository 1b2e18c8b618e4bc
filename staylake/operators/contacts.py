"""Guest contact cleansing, guest identity and phone-country inference."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylake import schemas
from staylake.functions.contacts import (DEFAULT_BLOCKED_EMAIL_TEXT, clean_email,
                                         clean_name, clean_phone, guest_key)
from staylake.functions.times import parse_instant

# An email-like text: local part, @, domain labels, a dot and 2+ letters.
# The look-behind and possessive local part only skip start positions inside
# a run of local-part characters; the leftmost match is unchanged.
EMAIL_IN_TEXT = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"


def email_in_text(text: Column) -> Column:
    """First (leftmost, greedy) email-like substring of a text, or null."""
    return F.when(text.contains("@"), F.regexp_substr(text, F.lit(EMAIL_IN_TEXT)))


def with_guest_information(leads: DataFrame) -> DataFrame:
    """Add ``gi``: the parsed guest_information JSON of raw leads."""
    return leads.withColumn("gi", F.from_json("guest_information", schemas.GUEST_INFORMATION))


def clean_names(leads: DataFrame) -> DataFrame:
    g = with_guest_information(leads)
    return g.select("uid", clean_name(F.col("gi.firstName")).alias("first_name"),
                    clean_name(F.col("gi.lastName")).alias("last_name"))


def clean_emails(leads: DataFrame, blocked: str = DEFAULT_BLOCKED_EMAIL_TEXT) -> DataFrame:
    g = with_guest_information(leads)
    return g.select("uid", clean_email(F.col("gi.email"), blocked).alias("email"))


def clean_phones(leads: DataFrame) -> DataFrame:
    g = with_guest_information(leads)
    return g.select("uid", clean_phone(F.col("gi.phoneNumber")).alias("phone"))


def guest_identity(leads: DataFrame, blocked: str = DEFAULT_BLOCKED_EMAIL_TEXT) -> DataFrame:
    g = with_guest_information(leads)
    email = clean_email(F.col("gi.email"), blocked)
    phone = clean_phone(F.col("gi.phoneNumber"))
    first = clean_name(F.col("gi.firstName"))
    last = clean_name(F.col("gi.lastName"))
    return g.select("uid", guest_key(email, phone, first, last).alias("guest_id"))


def thread_lead_summary(raw_messages: DataFrame) -> DataFrame:
    """One pass over landed messages, grouped by (thread, lead).

    Per group: first and last time, distinct message count, and the email
    of the group's newest message holding one (with its ordering key), so
    thread emails can be rolled up from these rows without rescanning
    messages. Reduced partially before the shuffle, so a thread holding a
    large share of all messages never gathers in one task.
    """
    m = raw_messages.filter(F.col("thread_uid").isNotNull()).select(
        "thread_uid", "lead_uid", "uid",
        parse_instant(F.col("created_utc_date_time")).alias("ts"),
        email_in_text(F.get_json_object("content", "$.text")).alias("email"))
    # newest by time (unparseable oldest), then uid; versions of one message
    # that tie on both are settled by the greater email, so the pick is stable
    newest = F.when(F.col("email").isNotNull(),
                    F.struct(F.col("ts").isNotNull().alias("has_ts"), F.col("ts"), F.col("uid"), F.col("email")))
    return m.groupBy("thread_uid", "lead_uid").agg(
        F.min("ts").alias("created_at"), F.max("ts").alias("last_updated_at"),
        F.count_distinct("uid").alias("message_count"),
        F.max(newest).alias("email_order"),
        F.max_by("email", newest).alias("email"))


def thread_emails(summary: DataFrame) -> DataFrame:
    """Per thread, the email of its newest message holding one (any lead, or none)."""
    s = summary.filter(F.col("email_order").isNotNull())
    return s.groupBy("thread_uid").agg(F.max_by("email", F.col("email_order")).alias("email"))


def latest_thread_email(raw_messages: DataFrame) -> DataFrame:
    """Per thread, the first email-like text of the newest message holding one."""
    return thread_emails(thread_lead_summary(raw_messages))


def _codes_by_calling_code(codes: DataFrame) -> DataFrame:
    """One row per calling code: the first country by name, and its pattern."""
    per_code = codes.groupBy("calling_code").agg(
        F.min_by(F.struct("country_name", "expected_regex"), F.col("country_name")).alias("c"))
    return per_code.select("calling_code", F.col("c.country_name").alias("country_name"),
                           F.col("c.expected_regex").alias("expected_regex"),
                           F.length("calling_code").alias("code_len"))


def _code_lengths(lookup: DataFrame) -> list[int]:
    """Every length up to that of the longest calling code, 1 without any code."""
    return list(range(1, (lookup.agg(F.max("code_len")).first()[0] or 1) + 1))


def phone_country(phones: DataFrame, codes: DataFrame, phone_col: str = "phone") -> DataFrame:
    """Longest calling code that prefixes each phone, its country and local number.

    ``codes`` is the repaired seed. Every candidate prefix length is resolved
    with an equi-join, which Spark broadcasts while the seed is small: then
    the phones aren't shuffled. Without any codes no phone has a country.
    """
    lookup = _codes_by_calling_code(codes)
    lengths = _code_lengths(lookup)
    out = phones
    digits = F.regexp_replace(F.col(phone_col), r"^\+", "")
    starts_plus = F.col(phone_col).startswith("+")
    for k in lengths:
        side = lookup.filter(F.col("code_len") == k).select(
            F.col("calling_code").alias(f"_code{k}"),
            F.col("country_name").alias(f"_country{k}"),
            F.col("expected_regex").alias(f"_regex{k}"))
        out = out.withColumn(f"_pre{k}", F.when(starts_plus & (F.length(digits) >= k),
                                                 F.substring(digits, 1, k)))
        out = out.join(side, out[f"_pre{k}"] == side[f"_code{k}"], "left")
    longest_first = sorted(lengths, reverse=True)
    found = F.coalesce(*[F.when(F.col(f"_code{k}").isNotNull(), F.struct(
        F.col(f"_code{k}").alias("code"), F.col(f"_country{k}").alias("country"),
        F.col(f"_regex{k}").alias("regex"))) for k in longest_first])
    out = out.withColumn("_found", found).select(
        *[c for c in phones.columns], F.col("_found.code").alias("calling_code"),
        F.col("_found.country").alias("country_name"), F.col("_found.regex").alias("expected_regex"))
    return out.withColumn("local_number", F.when(
        F.col("calling_code").isNotNull(),
        F.expr(f"substring({phone_col}, length(calling_code) + 2)")))


def validity(phone, calling_code, expected_regex, local_number):
    """Whether a phone is valid for its inferred country's pattern."""
    return (F.when(phone.isNull(), F.lit(None).cast("boolean"))
            .when(calling_code.isNull(), F.lit(False))
            .when(expected_regex.isNull(), F.lit(None).cast("boolean"))
            .otherwise(F.regexp_like(local_number, expected_regex)))


def phone_validity(phones: DataFrame, codes: DataFrame, phone_col: str = "phone") -> DataFrame:
    """Adds ``is_valid`` to the output of :func:`phone_country`."""
    pc = phone_country(phones, codes, phone_col)
    return pc.withColumn("is_valid", validity(F.col(phone_col), F.col("calling_code"),
                                              F.col("expected_regex"), F.col("local_number")))
