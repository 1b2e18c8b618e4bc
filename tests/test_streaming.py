"""The streaming upsert equals the batch result, across restarts and out-of-order loads."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from staylake.operators.keys import latest_per_key
from staylake.streaming.upsert import hash_part, merge_batch, read_current, stream_upsert
from tests.compare import rows_of


def project(df):
    return df.select("uid", "status", "_load_id")


def test_stream_upsert_restart_equals_batch(spark):
    root = tempfile.mkdtemp(prefix="staylake-stream-test-")
    landing, target, checkpoint = f"{root}/landing", f"{root}/target", f"{root}/checkpoint"
    # made-up loads: later loads change some keys; load 3 arrives before load 2
    loads = {
        "1": [("a", "NEW", "1.0"), ("b", "NEW", "1.0"), ("c", "NEW", "1.0")],
        "3": [("a", "BOOKED", "3.0"), ("d", "NEW", "3.0"), ("d", "NEW", "3.0")],
        "2": [("a", "ON_HOLD", "2.0"), ("b", "CANCELLED", "2.0"), (None, "ODD", "2.0")],
        "4": [("c", "BOOKED", "4.0"), ("b", "CANCELLED", "2.0")],
    }
    schema = "uid string, status string, _load_id string"
    order = ["1", "3", "2", "4"]
    def part():
        return hash_part(["uid"], 4)

    def land(name):
        spark.createDataFrame(loads[name], schema).coalesce(1).write.mode("append").parquet(landing)

    def run():
        q = stream_upsert(spark, landing, spark.createDataFrame([], schema).schema, project, ["uid"], part,
                          target, checkpoint, max_files_per_trigger=1)
        q.awaitTermination()

    for name in order[:2]:
        land(name)
    run()
    for name in order[2:]:
        land(name)
    run()  # restart: resumes from the checkpoint and only reads the new files
    got = sorted((r.uid or "", r.status, r._load_id) for r in
                 read_current(spark, target, spark.createDataFrame([], schema).schema).collect())
    everything = spark.createDataFrame([row for rows in loads.values() for row in rows], schema)
    expected = sorted((r.uid or "", r.status, r._load_id) for r in
                      latest_per_key(everything, ["uid"], [F.col("_load_id").desc()]).collect())
    assert got == expected

    # retrying an already committed batch changes nothing
    batch = spark.createDataFrame(loads["4"], schema)
    merge_batch(spark, batch, 3, target, ["uid"], part(), batch.schema)  # batch 3 held load 4
    again = sorted((r.uid or "", r.status, r._load_id) for r in
                   read_current(spark, target, batch.schema).collect())
    assert again == expected


def test_stream_jobs_equal_batch_latest_per_key(spark, sf_small):
    from staylake.plans import streams
    from staylake.sources.tables import read_table

    cases = [
        (streams.stream_lead_upsert, "raw_leads", streams.lead_rows, ["uid"]),
        (streams.stream_message_upsert, "raw_messages", streams.message_rows, ["uid", "thread_uid", "lead_uid"]),
        (streams.stream_calendar_upsert, "raw_property_calendar", streams.calendar_rows, ["property_uid", "date"]),
    ]
    for job, table, shape, keys in cases:
        got = rows_of(job(spark, sf_small).collect())
        batch = latest_per_key(shape(read_table(spark, sf_small, table)), keys, [F.col("_load_id").desc()])
        assert got == rows_of(batch.collect()), table
