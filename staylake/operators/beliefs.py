"""History on two time axes: what was true when, as believed at any other time.

A row says that its key has a value from ``valid_from`` on, and is known from
``known_from`` on. Late rows split intervals that were believed before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylake.functions.times import utc_literal

#: Stands for "known before all new rows" when a history is continued.
BEFORE_ALL = "0001-01-01T00:00:00Z"


def beliefs(rows: DataFrame, key: str, value: str) -> DataFrame:
    """Every interval that was ever believed, and for how long it was.

    ``rows`` has ``key, value, valid_from, known_from, load``. Of rows known at
    one time with the same ``valid_from``, the greatest ``load`` counts. An
    interval ends at the next ``valid_from`` known by then. Returns ``key,
    value, valid_from, valid_to, known_from, known_to`` with exclusive ends,
    null while open.

    A new row changes the interval that it splits and no other, so the result
    has at most two rows for each row. Only rows that arrived late look for that
    interval among others, and only among late rows next to them.
    """
    stated = rows.groupBy(key, "valid_from", "known_from").agg(F.max(F.struct("load", value))[value].alias(value))
    first = stated.groupBy(key, "valid_from").agg(F.min("known_from").alias("known"))
    ascending, descending = (Window.partitionBy(key).orderBy(order) for order in (F.col("valid_from"), F.col("valid_from").desc()))
    after = F.min("known").over(descending.rowsBetween(Window.unboundedPreceding, -1))
    # A row on time was known before all that follow it. It begins a group that its late followers join.
    grouped = first.withColumn("on_time", F.coalesce(F.col("known") <= after, F.lit(True)).cast("long")).withColumns({
        "group": F.sum("on_time").over(ascending.rowsBetween(Window.unboundedPreceding, 0)),
        "next": F.lead(F.struct("valid_from", "known")).over(ascending)})
    groups = grouped.groupBy(key, "group").agg(F.array_sort(F.collect_list(F.struct("valid_from", "known"))).alias("own"),
                                               F.max_by("next", "valid_from").alias("next"))
    groups = groups.withColumn("all", F.when(F.col("next").isNull(), F.col("own")).otherwise(F.concat("own", F.array("next"))))

    def at_first(row):
        """The end of an interval when it became known."""
        known = F.filter("all", lambda r: (r["valid_from"] > row["valid_from"]) & (r["known"] <= row["known"]))
        return F.struct(row["valid_from"].alias("valid_from"), row["known"].alias("known_from"),
                        F.struct(F.get(known, F.lit(0))["valid_from"].alias("valid_to")).alias("end"))

    def split(row):
        """The interval that a row splits, with its new end."""
        known = F.filter("own", lambda r: (r["valid_from"] < row["valid_from"]) & (r["known"] <= row["known"]))
        former = F.get(known, F.size(known) - 1)
        return F.when(former["known"] < row["known"], F.struct(
            former["valid_from"].alias("valid_from"), row["known"].alias("known_from"), F.struct(row["valid_from"].alias("valid_to")).alias("end")))

    ends = groups.select(key, F.explode(F.concat(F.transform("own", at_first), F.filter(
        F.transform("all", split), lambda e: e.isNotNull()))).alias("event")).select(key, "event.*")
    events = ends.unionByName(stated.select(key, "valid_from", "known_from", F.struct(value).alias("said")), allowMissingColumns=True).groupBy(
        key, "valid_from", "known_from").agg(F.max("end").alias("end"), F.max("said").alias("said"))
    of_interval = Window.partitionBy(key, "valid_from").orderBy("known_from")
    filled = events.select(key, "valid_from", "known_from", F.struct(
        *[F.last(c, ignorenulls=True).over(of_interval).alias(c) for c in ("end", "said")]).alias("belief"))
    changed = filled.withColumn("before", F.lag("belief").over(of_interval)).filter(~F.col("belief").eqNullSafe(F.col("before")))
    return changed.select(key, F.col("belief.said")[value].alias(value), "valid_from", F.col("belief.end.valid_to").alias("valid_to"),
                          "known_from", F.lead("known_from").over(of_interval).alias("known_to"))


def belief_changes(history: DataFrame, rows: DataFrame, key: str, value: str) -> DataFrame:
    """What newly landed rows change in a history made by :func:`beliefs`: rows to add, and rows that end.

    All new rows must be known later than any row of the history. Only what is
    still believed about their keys is read, not what was landed before.
    """
    held = history.filter("known_to is null").join(rows.select(key).distinct(), key, "left_semi")
    seeds = held.select(key, value, "valid_from", utc_literal(BEFORE_ALL).alias("known_from"), F.lit("").alias("load"))
    after = beliefs(seeds.unionByName(rows), key, value)
    new = F.col("known_from") > utc_literal(BEFORE_ALL)
    since = held.select(F.col(key).alias("_key"), F.col("valid_from").alias("_from"), F.col("known_from").alias("_since"))
    ended = after.filter(~new & F.col("known_to").isNotNull()).join(
        since, (F.col(key) == F.col("_key")) & (F.col("valid_from") == F.col("_from"))).withColumn("known_from", F.col("_since"))
    return after.filter(new).unionByName(ended.select(after.columns))
