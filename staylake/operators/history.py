"""Slowly changing history (type 2) of models.

Two forms:

* replay - build the whole history from every landed load of a raw table
  in load order (one window pass per key, no driver loop over loads);
* apply  - move an existing history forward by one run of a source.

A version has ``valid_from`` and ``valid_to`` (null while open). Keys that
vanish from the source stay open; every key has exactly one open version.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylake.functions.times import load_instant, utc_literal


def _one_row_per_load(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Exact copies within one load count once."""
    return rows.dropDuplicates([*keys, "_load_id"])


def replay_timestamp_history(rows: DataFrame, keys: list[str], updated_at: Column) -> DataFrame:
    """Versions opened only when the source time is strictly newer than the open version's.

    The open version's time is the greatest time seen before in load order
    (a row only opens a version when it raises that maximum), so one
    running-max window per key decides every row. Late rows with an equal
    or older time record nothing, and a missing time is earlier than any
    other. Output: the opening rows with
    ``valid_from`` (= their time) and ``valid_to``.
    """
    r = _one_row_per_load(rows, keys).withColumn("_ts", updated_at)
    w = Window.partitionBy(*keys).orderBy("_load_id")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    r = (r.withColumn("_first", F.row_number().over(w) == 1)
         .withColumn("_prev_max", F.max("_ts").over(before)))
    opens = r.filter(F.col("_first") | (F.col("_ts").isNotNull() & (
        F.col("_prev_max").isNull() | (F.col("_ts") > F.col("_prev_max")))))
    wv = Window.partitionBy(*keys).orderBy("_load_id")
    return (opens.withColumn("valid_from", F.col("_ts"))
            .withColumn("valid_to", F.lead("valid_from").over(wv))
            .drop("_first", "_prev_max", "_ts"))


def replay_check_history(rows: DataFrame, keys: list[str], compare: list[str]) -> DataFrame:
    """Versions opened whenever a compared value changes, null-safely.

    A row that matches the open version records nothing, and a row that
    differs becomes the open version, so comparing with the previous row
    in load order is the same as comparing with the open version.
    ``valid_from`` is the load time (whole seconds of ``_load_id``).
    """
    r = _one_row_per_load(rows, keys).withColumn("_vals", F.struct(*compare))
    w = Window.partitionBy(*keys).orderBy("_load_id")
    prev = F.lag("_vals").over(w)
    r = r.withColumn("_first", F.row_number().over(w) == 1).withColumn("_same", F.col("_vals").eqNullSafe(prev))
    opens = r.filter(F.col("_first") | ~F.col("_same"))
    return (opens.withColumn("valid_from", load_instant(F.col("_load_id")))
            .withColumn("valid_to", F.lead("valid_from").over(w))
            .drop("_vals", "_first", "_same"))


def apply_check_snapshot(history: DataFrame | None, source: DataFrame, keys: list[str],
                         compare: list[str], as_of: str) -> DataFrame:
    """Move a history forward by one run of ``source`` taken at ``as_of``.

    New keys open a version; a key whose compared values changed closes
    its open version at ``as_of`` and opens a new one; unchanged and
    vanished keys keep their open version. Re-running with the same
    source changes nothing.
    """
    now = utc_literal(as_of)
    src = source.withColumn("valid_from", now).withColumn("valid_to", F.lit(None).cast("timestamp"))
    if history is None:
        return src
    is_open = F.col("valid_to").isNull()
    closed = history.filter(~is_open)
    open_ = history.filter(is_open)
    cur = F.struct(*[F.col(c) for c in compare])
    s = src.select(*keys, cur.alias("_new"))
    o = open_.select(*keys, cur.alias("_old"))
    changed_keys = s.join(o, keys, "inner").filter(~F.col("_new").eqNullSafe(F.col("_old"))).select(*keys)
    new_keys = s.join(o, keys, "left_anti").select(*keys)
    to_close = open_.join(changed_keys, keys, "left_semi").withColumn("valid_to", now)
    still_open = open_.join(changed_keys, keys, "left_anti")
    opened = src.join(changed_keys.unionByName(new_keys), keys, "left_semi")
    return closed.unionByName(to_close).unionByName(still_open).unionByName(opened, allowMissingColumns=True)


def apply_timestamp_run(history: DataFrame, batch: DataFrame, keys: list[str], updated_at: str) -> DataFrame:
    """Move a history forward by one run of newly landed rows, by their update time.

    ``batch`` has one row per key. A row opens a version if its key has none
    or its time is strictly later than the open version's, which it closes.
    ``change`` says what the run did to a version: opened, closed or kept.
    Applying a run again changes nothing.
    """
    open_now = history.filter(F.col("valid_to").isNull()).select(
        *[F.col(k).alias(f"_{k}") for k in keys], F.col("valid_from").alias("_from"))
    same = [F.col(k) == F.col(f"_{k}") for k in keys]
    later = F.col("_from").isNull() | (F.col(updated_at) > F.col("_from"))
    opened = batch.join(open_now.withColumn("_known", F.lit(True)), same, "left").filter(
        F.col("_known").isNull() | (F.col(updated_at).isNotNull() & later)).select(
        *batch.columns, F.col(updated_at).alias("valid_from"), F.lit(None).cast("timestamp").alias("valid_to"),
        F.lit("opened").alias("change"))
    ends = opened.select(*[F.col(k).alias(f"_{k}") for k in keys], F.col("valid_from").alias("_end"))
    closes = F.col("valid_to").isNull() & F.col("_end").isNotNull()
    former = history.join(ends, same, "left").withColumn(
        "change", F.when(closes, "closed").otherwise("kept")).withColumn(
        "valid_to", F.coalesce("valid_to", "_end")).drop("_end", *[f"_{k}" for k in keys])
    return former.unionByName(opened)


def compared_values(columns: list[str]) -> Column:
    """All compared values as one fingerprint, so that a history needn't keep them."""
    return F.md5(F.to_json(F.struct(*columns)))


def continue_history(history: DataFrame | None, rows: DataFrame, keys: list[str],
                     replay: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Move a history forward by all rows landed since, of one or many loads.

    ``replay`` builds a history from landed rows. Here it starts from the open
    version of each key that has new rows, not from the key's first load, and
    gives what replaying all loads would give. ``history`` keeps the columns of
    ``rows``, so that an open version can stand for what was landed before it.
    """
    if history is None:
        return replay(rows)
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    new_keys = rows.select(*[F.col(k).alias(f"_{k}") for k in keys]).distinct()
    # "" sorts before every load
    opened = history.filter("valid_to is null").join(new_keys, same, "left_semi").select(rows.columns).withColumn("_load_id", F.lit(""))
    versions = replay(opened.unionByName(rows))
    ends = versions.filter("_load_id = ''").select(*[F.col(k).alias(f"_{k}") for k in keys], F.col("valid_to").alias("_end"))
    still_open = F.col("valid_to").isNull()
    former = history.join(ends, reduce(Column.__and__, same, still_open), "left").withColumn(
        "valid_to", F.coalesce("valid_to", "_end")).select(history.columns)
    return former.unionByName(versions.filter("_load_id <> ''"))
