"""Texts of many megabytes, and public identifiers beside secrets."""

from __future__ import annotations

import random
import time
import uuid

from staylake.llm import credentials, decontaminate


def test_benchmark_passage_in_a_text_of_16_megabytes(spark):
    passage = "ten words that stand together only in this benchmark item"
    long = "some plain words " * 1_000_000
    docs = spark.createDataFrame([(1, long + passage), (2, "short"), (3, long[:200])], "doc_id long, text string")
    bench = spark.createDataFrame([("q", passage)], "item_id string, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r.n_items) for r in decontaminate.contamination(docs, bench).collect()}
    assert got == {1: (3_000_010, 10, 1), 2: (1, 0, 0), 3: (36, 0, 0)}


def test_counts_without_ansi_mode_and_columns_with_clashing_names(spark):
    docs = spark.createDataFrame([(1, "alpha beta", "mine"), (2, "gamma", "kept")], "doc_id long, text string, text_key string")
    bench = spark.createDataFrame([("q", "alpha beta")], "item_id string, text string")
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        assert {r.doc_id: r.n_items for r in decontaminate.contamination(docs, bench).collect()} == {1: 1, 2: 0}
        assert decontaminate.without_benchmark(docs, bench).collect() == [(2, "gamma", "kept")]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_masking_takes_time_in_proportion_to_the_secrets(spark):
    draw = random.Random(4)
    # checksums made up for the test
    text = " ".join(f"file{i} {draw.getrandbits(160):040x}" for i in range(40_000))
    began = time.monotonic()
    (row,) = credentials.redacted(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert row.text == " ".join(f"file{i} [secret]" for i in range(40_000))
    assert time.monotonic() - began < 60


def test_public_identifiers_are_no_secrets():
    find, draw = credentials.finder(0.15), random.Random(8)
    ids = [str(uuid.UUID(int=draw.getrandbits(128), version=4)) for _ in range(500)]
    assert not [i for i in ids if find(f"id {i} of a record")[1]]
    names = ("com/watch/dQw4w9WgXcQ", "org/apache/commons/lang3/StringUtils", "apache-airflow-providers-google",
             "com/questions/11227809/why-is-processing", "kubernetes-1-28-ubuntu-22-04")
    assert not [n for n in names if find(f"see {n} for more")[1]]
