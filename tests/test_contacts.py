"""Cleansing rules on small made-up guest records, including odd values."""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import functions as F

from staylake.functions.contacts import clean_email, clean_name, clean_phone, guest_key
from staylake.operators import contacts
from staylake.sources.seeds import load_calling_codes


def one_col(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_clean_name(spark):
    values = ["mary-jane", "o'dell", "aNNa", "  bob\t", "Test", "contest", "a", "", "   ", None,
              " zoe ", "jean.luc", "منى", "anne marie"]
    got = one_col(spark, values, clean_name)
    assert got == ["Mary-Jane", "O'dell", "Anna", "Bob", None, None, None, None, None, None,
                   "Zoe", "Jean.Luc", "منى", "Anne Marie"]


def test_clean_email(spark):
    values = ["  John.Doe@Mail.Example.com ", "test@x.com", "staff@vivarent.example", "a@b.co",
              "ab@c.co", "ab@cd.com", "ab@cd", "", None, "ab@cd.c", "x_y+z@do-main.org"]
    got = one_col(spark, values, clean_email)
    assert got == ["john.doe@mail.example.com", None, None, None, None, "ab@cd.com", None, None, None,
                   None, "x_y+z@do-main.org"]


def test_clean_phone(spark):
    values = [" +20201234 ", "+2020", "+1 (555) 123-4567", "0044 20 7946", "12ab3456789", "1234567",
              "", None, "+44-20-7946-0958"]
    got = one_col(spark, values, clean_phone)
    assert got == ["+201234", "+20", "+15551234567", "+0044207946", None, None, None, None, "+442079460958"]


def test_guest_key_rules(spark):
    rows = [("e@x.com", None, None, None), (None, "+123", "Ann", None), (None, "+123", None, None),
            (None, None, "Ann", "Lee")]
    df = spark.createDataFrame(rows, "e string, p string, f string, l string")
    got = [r[0] for r in df.select(guest_key(F.col("e"), F.col("p"), F.col("f"), F.col("l"))).collect()]
    marker = "_dbt_utils_surrogate_key_null_"
    expect0 = hashlib.md5(f"e@x.com-{marker}-{marker}-{marker}".encode()).hexdigest()
    expect1 = hashlib.md5(f"{marker}-+123-Ann-{marker}".encode()).hexdigest()
    assert got == [expect0, expect1, None, None]


def _codes(spark):
    rows = [("Canada", "CA", 1, r"^\d{10}$"), ("United States", "US", 1, r"^\d{10}$"),
            ("United Arab Emirates", "AE", 971, r"^5\d{8}$"), ("Made-up 9712", "ZZ", 9712, None),
            ("Egypt", "EG", 20, r"^1[0-9]{8-9}$")]
    return load_calling_codes(spark.createDataFrame(
        rows, "country_name string, iso_2 string, calling_code bigint, expected_regex string"))


def test_pattern_repair(spark):
    got = {r.country_name: r.expected_regex for r in _codes(spark).collect()}
    assert got["Egypt"] == "^1[0-9]{8,9}$"
    assert got["Made-up 9712"] is None


def test_phone_country_longest_code_and_validity(spark):
    phones = spark.createDataFrame(
        [("a", "+15551234567"), ("b", "+971501234567"), ("c", "+97121234"), ("d", "+4400"),
         ("e", "+20123456789"), ("f", None)], "uid string, phone string")
    out = {r.uid: r for r in contacts.phone_validity(phones, _codes(spark)).collect()}
    assert (out["a"].calling_code, out["a"].country_name, out["a"].local_number) == ("1", "Canada", "5551234567")
    assert out["a"].is_valid is True
    assert out["b"].calling_code == "971" and out["b"].is_valid is True
    assert out["c"].calling_code == "9712" and out["c"].is_valid is None
    assert out["d"].calling_code is None and out["d"].is_valid is False
    assert out["e"].calling_code == "20" and out["e"].is_valid is True
    assert out["f"].is_valid is None


def test_latest_thread_email_matches_brute_force(spark):
    # made-up messages: texts with and without addresses, ties in time
    rows = [("m1", "t1", "l1", "2024-01-01T00:00:00Z", {"text": "mail me: A.B@Ex-ample.co.uk now"}),
            ("m2", "t1", None, "2024-01-02T00:00:00Z", {"text": "no address"}),
            ("m3", "t1", "l1", "2024-01-01T00:00:00Z", {"text": "x@y.org and z@w.org"}),
            ("m4", "t2", "l2", "bad time", {"text": "old@one.com"}),
            ("m5", "t2", "l2", "2023-05-05T00:00:00Z", {"text": None}),
            ("m6", "t3", None, "2024-03-03T00:00:00Z", {"text": "a@b.c is too short"})]
    df = spark.createDataFrame([(u, t, lead, ts, json.dumps(c)) for u, t, lead, ts, c in rows],
                               "uid string, thread_uid string, lead_uid string, "
                               "created_utc_date_time string, content string")
    got = {r.thread_uid: r.email for r in contacts.latest_thread_email(df).collect()}
    assert got == {"t1": "x@y.org", "t2": "old@one.com"}
