"""Exact search for the vectors with the greatest inner products.

A branch and bound search over columns: vectors lie on their side, one row of
memory for each dimension. A query adds up its products block by block, its
largest dimensions first. After each block, what the rest can add at most is
known from the vectors' lengths, and vectors that can't reach the best results
so far are left out of the next block.

Queries are dealt into blocks and candidates into parts; a task meets one block
of queries with one part of the candidates, which it reads batch by batch.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylake.llm.vectors import integers, is_finite

#: Queries that a task holds in memory, and candidates that are worth a task.
QUERIES, CANDIDATES = 2**15, 2**13

#: Dimensions added up between two comparisons with the bound.
BLOCK = 16


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64, vec_id: str = "vec_id",
                       vector: str = "embedding") -> DataFrame:
    """For each query, the ``k`` other vectors with the greatest inner products.

    ``is_query`` marks the rows to search for. Components count as
    ``floor(scale * x)``, so scores are integers and exact. Returns
    ``query_id, rank`` (from 1), ``vec_id, score``; equal scores go by id.

    Rows whose vector is null or holds a null, NaN or infinite component, and
    rows without an id take no part. An empty or shorter vector has zeros in
    its missing dimensions. Of query rows that share an id the greatest vector
    is searched for, and none of them is a result; candidates that share an id
    are results one by one. Components too large for the score's type count as
    the largest that fits. Fewer candidates than ``k`` give fewer rows.
    """
    rows = vectors.select(F.col(f"`{vec_id}`").cast("long").alias("id"), F.col(f"`{vector}`").alias("vector"),
                          F.coalesce(is_query, F.lit(False)).alias("asks")).filter(F.col("id").isNotNull() & is_finite(F.col("vector")))
    count, asked, size = rows.agg(F.count("*"), F.count_if("asks"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    tasks = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = max(1, math.ceil(asked / QUERIES))
    parts = max(1, min(math.ceil(tasks / blocks), math.ceil(count / CANDIDATES)))

    def dealt(rows: DataFrame, own: int, others: int, tile: Column) -> DataFrame:
        """Each row once for every part that it meets."""
        return rows.withColumn("own", F.pmod(F.xxhash64("id"), F.lit(own)).cast("int")).withColumn(
            "other", F.explode(F.sequence(F.lit(0), F.lit(others - 1)))).withColumn("tile", tile.cast("int"))

    queries = rows.filter("asks").groupBy("id").agg(F.max("vector").alias("vector"), F.lit(True).alias("asks"))
    tiles = dealt(queries, blocks, parts, F.col("own") * parts + F.col("other")).unionByName(
        dealt(rows.withColumn("asks", F.lit(False)), parts, blocks, F.col("other") * parts + F.col("own")))
    met = tiles.repartitionById(blocks * parts, F.col("tile")).sortWithinPartitions(F.desc("asks")).select("asks", "id", "vector")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = Search(k, scale, size)
        for batch in batches:
            asks = batch.column(0)
            search.ask(batch.filter(asks))
            search.offer(batch.filter(pc.invert(asks)))
        yield from search.results()

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = met.mapInArrow(run, "query_id long, vec_id long, score long")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


class Search:
    """The best results of a block of queries among the candidates offered so far."""

    def __init__(self, k: int, scale: int, size: int):
        self.k, self.scale, self.size = k, scale, size
        # A sum of ``size`` products of two such numbers fits into 63 bits.
        self.most = math.isqrt(2**62 // max(1, size))
        self.ids = np.zeros(0, np.int64)
        self.queries = np.zeros((0, size), np.int64)
        self.found: list[tuple[np.ndarray, np.ndarray]] = []

    def ask(self, rows: pa.RecordBatch) -> None:
        """Add queries, before any candidate is offered."""
        self.ids = np.concatenate([self.ids, rows.column(1).to_numpy()])
        self.queries = np.concatenate([self.queries, integers(rows.column(2), self.scale, self.size, self.most)])
        nothing = np.zeros(0, np.int64)
        self.found += [(nothing, nothing)] * rows.num_rows

    def offer(self, rows: pa.RecordBatch) -> None:
        """Search a batch of candidates for every query."""
        if not rows.num_rows:
            return
        ids = rows.column(1).to_numpy()
        columns = np.ascontiguousarray(integers(rows.column(2), self.scale, self.size, self.most).T)
        as_floats = columns.astype(np.float64)
        mass = np.einsum("ij,ij->j", as_floats, as_floats)
        for i, query in enumerate(self.queries):
            scores, known = self.found[i]
            least = scores[-1] if len(scores) == self.k else None
            near = np.flatnonzero(ids != self.ids[i]) if least is None else self.survivors(query, as_floats, mass, least)
            near = near[ids[near] != self.ids[i]]
            if len(near):
                scores = np.concatenate([scores, query @ columns[:, near]])
                known = np.concatenate([known, ids[near]])
                best = np.lexsort((known, -scores))[:self.k]
                self.found[i] = scores[best], known[best]

    def survivors(self, query: np.ndarray, columns: np.ndarray, mass: np.ndarray, least: int) -> np.ndarray:
        """Candidates whose score may be ``least`` or more; floats only serve to leave out the others."""
        order = np.argsort(-np.abs(query), kind="stable")
        weights = query[order].astype(np.float64)
        done = np.cumsum(weights * weights)
        slack = 1 + 1e-9 * math.sqrt(done[-1] * mass.max()) if self.size else 1
        near, sums = np.arange(len(mass)), np.zeros(len(mass))
        for start in range(0, self.size, BLOCK):
            dims, end = order[start:start + BLOCK], min(start + BLOCK, self.size) - 1
            block = columns[dims] if len(near) == len(mass) else columns[np.ix_(dims, near)]
            sums = sums + weights[start:end + 1] @ block
            # A candidate spent at least this much of its mass on the sum so far.
            spent = sums * sums / max(done[end], 1)
            rest = np.sqrt((done[-1] - done[end]) * np.maximum(mass[near] - spent, 0))
            reach = np.flatnonzero(sums + rest + slack >= least)
            near, sums = near[reach], sums[reach]
        return near

    def results(self) -> Iterator[pa.RecordBatch]:
        """``query_id, vec_id, score`` of all queries, in batches."""
        for start in range(0, len(self.found), 1024):
            part = self.found[start:start + 1024]
            owners = np.repeat(self.ids[start:start + 1024], [len(scores) for scores, _ in part])
            yield pa.RecordBatch.from_arrays(
                [pa.array(owners), pa.array(np.concatenate([known for _, known in part])),
                 pa.array(np.concatenate([scores for scores, _ in part]))], names=["query_id", "vec_id", "score"])
