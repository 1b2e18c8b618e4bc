"""Keyed de-duplication helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str | Column], order: Sequence[Column]) -> DataFrame:
    """Keep the first row per key under ``order``; null keys form their own group.

    A ``row_number() == 1`` filter is planned as a window group limit, so
    each partition keeps its own top row before the shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_rank", F.row_number().over(w))
            .filter(F.col("_rank") == 1).drop("_rank"))


def round_ratio(num: Column, den: Column, places: int) -> Column:
    """``num / den`` for non-negative integers, rounded half away from zero.

    Done in integer arithmetic so no intermediate rounding can tip a
    half-way case; returned as double.
    """
    scale = 10 ** places
    n = num.cast("decimal(38,0)")
    d = den.cast("decimal(38,0)")
    q = F.floor((n * (2 * scale) + d) / (d * 2))
    return F.when(d > 0, q.cast("double") / scale)
