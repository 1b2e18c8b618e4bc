"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.session import written


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``a, b`` edges: the smallest node
    that can be reached.

    Alternates between hanging a node's larger and its smaller neighbours on
    its least neighbour until nothing changes (about the logarithm of the
    longest path in rounds). Every step takes minima by node, which are
    combined before the shuffle, so nodes with very many edges do no harm.
    Each round is written to the checkpoint folder.
    """
    pairs = written(pointing_down(edges))
    state = fingerprint(pairs)
    while state[0]:
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        pairs = pointing_down(hung(both, F.col("b") > F.col("a")))
        pairs = written(pointing_down(hung(pairs, F.lit(True)).unionByName(
            pairs.groupBy("a").agg(F.min("b").alias("b")))))
        state, before = fingerprint(pairs), state
        if state == before:
            break
    nodes = pairs.groupBy("a").agg(F.min("b").alias("component")).withColumnRenamed("a", "node")
    roots = nodes.select(F.col("component").alias("node"), "component").distinct()
    return nodes.unionByName(roots)


def hung(pairs: DataFrame, chosen) -> DataFrame:
    """Edges from the chosen neighbours of each node to the least of it and them."""
    least = pairs.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least")).withColumnRenamed("a", "at")
    return pairs.filter(chosen).join(least, F.col("a") == F.col("at")).select(
        F.col("b").alias("a"), F.col("least").alias("b"))


def pointing_down(pairs: DataFrame) -> DataFrame:
    """Each edge once, from its larger node to its smaller."""
    return pairs.filter(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def fingerprint(pairs: DataFrame) -> tuple:
    """The number of edges and a sum over them."""
    return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
