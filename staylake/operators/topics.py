"""What guests ask about, found without a list of topics."""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylake.functions.times import parse_instant
from staylake.operators.keys import latest_per_key
from staylake.session import run_folder, written

WORD = r"[\p{L}\p{M}\p{Nd}]+"
PLACE = ["property_id", "month"]

# Characters of text whose phrases one task counts.
PORTION = 2_000_000

# So many word pairs are sent to every task; more are joined through a shuffle.
BROADCAST_PAIRS = 1_000_000


def lead_properties(live: DataFrame, archived: DataFrame) -> DataFrame:
    """``lead_uid, property_id`` of every lead; the live table decides where both know a lead."""
    both = live.select("uid", "property_uid", "_load_id", F.lit(0).alias("archived")).unionByName(
        archived.select("uid", "property_uid", "_load_id", F.lit(1).alias("archived")))
    return latest_per_key(both, ["uid"], [F.col("archived"), F.col("_load_id").desc()]).select(
        F.col("uid").alias("lead_uid"), F.col("property_uid").alias("property_id"))


def word_pairs(texts: DataFrame) -> DataFrame:
    """Every ``word`` of each ``text`` that another follows, with the one or two words after it as ``second`` and ``third``."""
    kept = [c for c in texts.columns if c != "text"]
    words = texts.select(*kept, F.regexp_extract_all(F.lower("text"), F.lit(WORD), 0).alias("words"))
    # The outer form spares a filter on texts without words, which would split every text again.
    return words.select("*", F.posexplode_outer("words").alias("at", "word")).filter(F.col("at") + 1 < F.size("words")).select(
        *kept, "word", *[F.get("words", F.col("at") + n).alias(name) for n, name in ((1, "second"), (2, "third"))])


def dealt_by_place(asked: DataFrame, sizes: DataFrame) -> DataFrame:
    """The texts with those of one ``place`` in one task, so that its phrases are counted without a shuffle.

    A place with very much text is dealt over several tasks by lead, and its
    texts have a ``portion`` from 0; other texts have -1.
    """
    total = sizes.agg(F.coalesce(F.sum("characters"), F.lit(0))).first()[0]
    large = sizes.filter(F.col("characters") > PORTION).select(*PLACE, F.ceil(F.col("characters") / PORTION).alias("portions"))
    texts = asked.join(F.broadcast(large), PLACE, "left").select(  # at most one large place for each PORTION of text
        *PLACE, "lead_uid", "text", F.xxhash64(*PLACE).alias("place"),
        F.coalesce(F.pmod(F.xxhash64("lead_uid"), "portions"), F.lit(-1)).alias("portion"))
    return texts.repartition(total // PORTION + 8, "place", "portion")


def reaching(counts: DataFrame, keys: list[str], least: int) -> DataFrame:
    """The ``keys`` with at least so many ``leads`` over all portions of a place."""
    return counts.filter((F.col("leads") >= least) | (F.col("portion") >= 0)).groupBy(*keys).agg(
        F.sum("leads").alias("leads")).filter(F.col("leads") >= least)


def likelihood_ratio(both: Column, here: Column, used: Column, total: Column) -> Column:
    """How surely a phrase belongs to a place: twice the logarithm of the likelihood
    ratio of the four counts "here or not" by "used or not" against independence."""
    cells = ((both, here, used), (here - both, here, total - used), (used - both, total - here, used),
             (total - here - used + both, total - here, total - used))
    return 2 * reduce(Column.__add__, [F.when(seen > 0, seen * F.log(seen * total / (row * column))).otherwise(0.0) for seen, row, column in (
        tuple(c.cast("double") for c in cell) for cell in cells)])


def message_thread_topics(messages: DataFrame, leads: DataFrame, least: int = 3) -> DataFrame:
    """The phrases that a property's guests use more often in a month than guests elsewhere.

    ``messages`` has the landed ``lead_uid, sender_type, created_utc_date_time,
    content``. Leads are counted, not messages, so what one guest repeats or a
    load lands again counts once. Greetings are as common everywhere and drop out.
    """
    asked = messages.filter("sender_type = 'GUEST'").select(
        "lead_uid", F.to_date(F.date_trunc("month", parse_instant(F.col("created_utc_date_time")))).alias("month"),
        F.get_json_object("content", "$.text").alias("text")).filter("month is not null and text is not null")
    asked = asked.withColumn("characters", F.length("text")).join(leads, "lead_uid")
    sizes = written(asked.groupBy(*PLACE, "lead_uid").agg(F.sum("characters").alias("characters")).groupBy(*PLACE).agg(
        F.count("*").alias("writers"), F.sum("characters").alias("characters")))
    everyone = F.lit(sizes.agg(F.coalesce(F.sum("writers"), F.lit(0))).first()[0])
    texts = dealt_by_place(asked, sizes).persist(StorageLevel.DISK_ONLY)
    # A phrase can't reach ``least`` in a place where its first two words don't. Few pairs do
    # anywhere, and only phrases that begin with them are counted. Pairs are told apart by hash
    # here: two with the same one can only let more phrases through.
    pairs = word_pairs(texts).withColumn("key", F.xxhash64("word", "second"))
    counts = pairs.select("place", "portion", "key", "lead_uid").distinct().groupBy("place", "portion", "key").agg(
        F.count("*").alias("leads"))
    common = written(reaching(counts, ["place", "key"], least).select("key").distinct())
    if common.count() <= BROADCAST_PAIRS:
        common = F.broadcast(common)
    spelled = [F.concat_ws(" ", "word", "second"), F.when(F.col("third").isNotNull(), F.concat_ws(" ", "word", "second", "third"))]
    used = pairs.join(common, "key", "left_semi").select(
        "place", "portion", *PLACE, "lead_uid", F.explode(F.array(*spelled)).alias("phrase")).filter("phrase is not null").distinct()
    folder = run_folder(messages.sparkSession, "message_thread_topics")
    used.groupBy("place", "portion", *PLACE, "phrase").agg(F.count("*").alias("leads")).drop("place").write.parquet(folder)
    texts.unpersist()
    here = messages.sparkSession.read.parquet(folder)
    anywhere = here.groupBy("phrase").agg(F.sum("leads").alias("anywhere"))
    counted = reaching(here, [*PLACE, "phrase"], least).join(anywhere, "phrase").join(sizes.select(*PLACE, "writers"), PLACE)
    return counted.filter(F.col("leads") * everyone > F.col("anywhere") * F.col("writers")).select(
        *PLACE, "phrase", "leads", likelihood_ratio(F.col("leads"), F.col("writers"), F.col("anywhere"), everyone).alias("score"))
