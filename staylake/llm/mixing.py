"""Mixing the sources of a corpus to target weights by weighted fair queueing.

Every source is a queue of its documents in shuffled order, repeated up to
``repeats`` times. A copy's virtual finish time is the number of words up to
its end in its queue, divided by the source's target. Taking copies in order
of finish time serves all sources in proportion to their targets, and the mix
ends where the budget is used up.

No source is ordered as a whole: sources are cut into slices by shuffle order
and the mix into slots of equal virtual time. Only one small row for each
slice or slot is summed up across them.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylake.session import written


def word_count(text: Column) -> Column:
    """Words split at white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], repeats: int) -> DataFrame:
    """``source, source_size, target`` for each source of ``source, size`` rows.

    Sources in code-point order, null last, weigh ``weights`` in turn and
    share all words by weight. A source gives at most ``repeats`` times its
    words; what it can't give goes to the others by weight. Sources are few
    (their totals are in one task); their documents aren't.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weighed = totals.withColumn("weight", F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]),
        ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int")))
    # A source is full below some common level of words per weight. In order of
    # the level at which each fills up, the full ones come first.
    filled = repeats * F.col("source_size") / F.col("weight")
    by_level = Window.orderBy(filled, F.col("source").asc_nulls_last())
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    everything = by_level.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - repeats * F.coalesce(F.sum("source_size").over(before), F.lit(0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    levels = weighed.withColumn("level", left / weight_left).withColumn("fills", filled < F.col("level"))
    level = F.max(F.when(~F.col("fills"), F.col("level"))).over(everything)
    return levels.select("source", "source_size", F.when(
        F.col("fills"), (repeats * F.col("source_size")).cast("double")).otherwise(
        level * F.col("weight")).alias("target"))


def running_total(rows: DataFrame, group: list[str], order: list[Column], size: str, name: str,
                  within: list[str]) -> DataFrame:
    """Add the running total of ``size`` over the rows in ``order``.

    ``group`` cuts the order into consecutive parts, numbered by its last
    column, and ``within`` (the other columns of ``group``) are totalled apart.
    """
    sums = rows.groupBy(*group).agg(F.sum(size).alias("part size"))
    earlier = Window.partitionBy(*within).orderBy(group[-1]).rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(*[F.col(g).alias(f"part {g}") for g in group],
                       F.coalesce(F.sum("part size").over(earlier), F.lit(0)).alias("words before"))
    here = Window.partitionBy(*group).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    match = [F.col(g).eqNullSafe(F.col(f"part {g}")) for g in group]
    return rows.withColumn(name, F.sum(size).over(here)).join(sums, match).withColumn(
        name, F.col(name) + F.col("words before")).drop("words before", *[f"part {g}" for g in group])


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), repeats: int = 3,
                seed: int = 42, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Each document with the share that the mix takes of it.

    Returns the columns in ``keep`` with ``size`` (words), ``source_size``,
    ``target`` (words wanted of its source), ``copies`` and ``taken`` (words,
    copies counted). A copy is taken whole or not at all, so a source can stay
    below its target by less than one document.

    The order depends on ``seed`` and the ids alone, so reruns agree. Null or
    blank texts have no words and are taken 0 times. Null sources form one
    source. Rows are mixed one by one, so repeated rows each have their own
    place; an empty table gives an empty result.
    """
    added = {"size", "source_size", "target", "copies", "taken"}
    kept = [c for c in keep if c.lower() not in added]
    rows = written(docs.select(
        F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), F.col("source").cast("string").alias("source"),
        word_count(F.col("text")).alias("size"), F.xxhash64(F.lit(seed), "doc_id").alias("place"),
        F.monotonically_increasing_id().alias("number")))
    # As many slices as there are documents in one: neither their number nor
    # their size outgrows a task.
    parts = 1 + math.isqrt(rows.count())
    targets = source_targets(rows, weights, repeats)
    # Slices of equal width in hash order, as many in every source.
    rows = rows.withColumn("slice", F.shiftright("place", 33) + F.lit(2**30)).withColumn(
        "slice", (F.col("slice") * parts / 2**31).cast("long"))
    queued = running_total(rows, ["source", "slice"], [F.col("place"), F.col("number")], "size", "queued", ["source"])
    goals = targets.withColumnRenamed("source", "goal of")
    queued = queued.join(goals, F.col("source").eqNullSafe(F.col("goal of")))
    copies = queued.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1)))).withColumn(
        "finish", F.when(F.col("target") > 0, (F.col("copy") * F.col("source_size") + F.col("queued")) / F.col("target"))
        .otherwise(F.lit(0.0)))
    # All sources together give the same number of words in each slot of virtual time.
    copies = copies.withColumn("everywhere", F.lit(0)).withColumn("slot", (F.col("finish") * parts).cast("long"))
    served = running_total(copies, ["everywhere", "slot"], [F.col("finish"), F.col("place"), F.col("number")],
                           "size", "served", ["everywhere"])
    budget = rows.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    taken = (F.col("served") <= budget) & (F.col("size") > 0)
    return served.groupBy("number").agg(
        F.first("row").alias("row"), F.first("size").alias("size"), F.first("source_size").alias("source_size"),
        F.first("target").alias("target"), F.count(F.when(taken, 1)).alias("copies")).select(
        "row.*", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))


def mixture(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix with all their columns, and in ``copies`` how
    often the mix takes each. Takes the options of :func:`mix_sources`."""
    numbered = written(docs.drop("copies").withColumn("mixed row", F.monotonically_increasing_id()))
    mixed = mix_sources(numbered, keep=("mixed row",), **options).filter("copies > 0")
    return numbered.join(mixed.select("mixed row", "copies"), "mixed row").drop("mixed row")
