"""Message de-duplication and per-thread conversation metrics.

One thread may hold a large share of all messages, so nothing here puts
a whole thread into one task: aggregates reduce partially before the
shuffle, and the ordered scan for response pairs runs per (thread, time
bucket) with each bucket's predecessor carried over from a small
per-bucket summary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylake import schemas
from staylake.functions.times import parse_instant
from staylake.operators.keys import round_ratio

# Bucket for messages whose time does not parse: sorts before every other.
_NO_TIME_BUCKET = -1

# Width of the time buckets that split a thread's ordered scan.
DEFAULT_BUCKET_SECONDS = 3600

# Versions of one message can tie on (time, uid) while differing in lead,
# sender or text; these break the tie, nulls first, so the order is total.
# The text enters as its MD5 so whole texts are never shuffled or sorted.
TIE_BREAK = ("lead_uid", "sender_type", "text_key")


def _with_text_key(df: DataFrame) -> DataFrame:
    return df.withColumn("text_key", F.md5(F.col("text"))).drop("text") if "text" in df.columns else df


def _tie_break(df: DataFrame) -> list[str]:
    return [c for c in TIE_BREAK if c in df.columns]


def _order_key(ties: list[str]):
    """Struct whose maximum is the last message in thread order."""
    return F.struct(F.col("ts").isNotNull(), F.col("ts"), F.col("uid"), *[F.col(c) for c in ties])


def dedupe_messages(raw_messages: DataFrame) -> DataFrame:
    """Keep each message's earliest load.

    Groups on (uid, thread, lead, created text, sender, text) with nulls
    equal; carries the other fields of the kept row.
    """
    m = raw_messages.withColumn("_content", F.from_json("content", schemas.MESSAGE_CONTENT))
    m = m.withColumn("text", F.col("_content.text")).withColumn("subject", F.col("_content.subject"))
    keys = ["uid", "thread_uid", "lead_uid", "created_utc_date_time", "sender_type", "text"]
    kept = F.min(F.struct("_load_id", "type", "status", "subject", "attachments"))
    return (m.groupBy(*keys).agg(kept.alias("_k"))
            .select(*keys, F.col("_k._load_id").alias("_load_id"), F.col("_k.type").alias("type"),
                    F.col("_k.status").alias("status"), F.col("_k.subject").alias("subject"),
                    F.col("_k.attachments").alias("attachments")))


def thread_activity(messages: DataFrame) -> DataFrame:
    """Per thread: message count, last message time and its sender.

    ``messages``: de-duplicated rows with ``thread_uid``, ``uid``,
    ``sender_type`` and ``created_utc_date_time``.
    """
    m = _with_text_key(messages).filter(F.col("thread_uid").isNotNull())
    m = m.withColumn("ts", parse_instant(F.col("created_utc_date_time")))
    newest = _order_key(_tie_break(m))
    return m.groupBy("thread_uid").agg(
        F.count(F.lit(1)).alias("message_count"),
        F.max("ts").alias("last_message_at"),
        F.max_by("sender_type", newest).alias("last_sender"))


def response_pairs(messages: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Each message with the sender and time of the message before it in its thread.

    Order within a thread: time (unparseable first), then uid, then
    :data:`TIE_BREAK` (nulls first). The scan is partitioned by (thread,
    time bucket); the first message of a bucket takes the last message of
    the thread's previous non-empty bucket from a per-bucket summary, so a
    thread of any size is spread over as many tasks as it has buckets.
    """
    messages = _with_text_key(messages).filter(F.col("thread_uid").isNotNull())
    ties = _tie_break(messages)
    m = messages.select(
        "thread_uid", "uid", *dict.fromkeys(["sender_type", *ties]),
        parse_instant(F.col("created_utc_date_time")).alias("ts"))
    bucket = F.floor(F.unix_seconds("ts") / F.lit(bucket_seconds))
    m = m.withColumn("bucket", F.coalesce(bucket, F.lit(_NO_TIME_BUCKET)).cast("bigint"))
    order = [F.col(c).asc_nulls_first() for c in ("ts", "uid", *ties)]
    w = Window.partitionBy("thread_uid", "bucket").orderBy(*order)
    m = (m.withColumn("prev_sender", F.lag("sender_type").over(w))
         .withColumn("prev_ts", F.lag("ts").over(w))
         .withColumn("first_in_bucket", F.row_number().over(w) == 1)
         .withColumn("last_in_bucket", F.lead(F.lit(1)).over(w).isNull()))
    # each bucket's last message comes from the same window pass, so the
    # per-bucket summary shares the scan and shuffle of the messages
    buckets = m.filter("last_in_bucket").select(
        "thread_uid", "bucket", F.struct(F.col("sender_type").alias("s"), F.col("ts").alias("t")).alias("last"))
    buckets = buckets.withColumn("carry", F.lag("last").over(
        Window.partitionBy("thread_uid").orderBy("bucket"))).select("thread_uid", "bucket", "carry")
    m = m.join(buckets, ["thread_uid", "bucket"], "left")
    return (m.withColumn("prev_sender", F.when(F.col("first_in_bucket"), F.col("carry.s"))
                         .otherwise(F.col("prev_sender")))
            .withColumn("prev_ts", F.when(F.col("first_in_bucket"), F.col("carry.t"))
                        .otherwise(F.col("prev_ts")))
            .drop("carry", "first_in_bucket", "last_in_bucket", "bucket",
                  *[c for c in ties if c != "sender_type"]))


def response_times(messages: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Staff response time per thread from de-duplicated messages.

    A response is an AGENCY message right after a GUEST message; minutes
    are whole elapsed minutes, truncated.
    """
    p = response_pairs(messages, bucket_seconds)
    resp = p.filter((F.col("sender_type") == "AGENCY") & (F.col("prev_sender") == "GUEST"))
    resp = resp.withColumn("minutes", F.floor(
        (F.unix_micros("ts") - F.unix_micros("prev_ts")) / F.lit(60_000_000)))
    agg = resp.filter(F.col("minutes").isNotNull()).groupBy("thread_uid").agg(
        F.sum("minutes").alias("_sum"), F.count("minutes").alias("responses"))
    return agg.select("thread_uid", round_ratio(F.col("_sum"), F.col("responses"), 2)
                      .alias("avg_minutes"), "responses")
