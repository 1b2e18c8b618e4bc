"""Short codes for vectors: each part is replaced by its nearest codebook entry.

Codebooks are learnt by Lloyd's algorithm over two trees, one over the parts of
the vectors and one over the entries. Where the boxes of a node of parts and of
an entry show that no other entry can be nearer, the whole node goes to that
entry with sums that the node keeps. Only parts in leaves that stay open are
compared one by one. All numbers are integers, so results don't depend on how
the vectors are spread over the cluster.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.llm.vectors import integers, is_finite
from staylake.session import written

#: The greatest component, so that sums of squared distances stay exact.
MOST = 2**20

#: Parts in a leaf of their tree, at least.
LEAF = 16


class Tree:
    """Points in an order in which every node of a balanced tree is a slice.

    Node ``i`` of a level is cut into the nodes ``2i`` and ``2i + 1`` of the
    next one, across its longest side.
    """

    def __init__(self, points: np.ndarray, leaf: int, order: np.ndarray | None = None):
        self.depth = max(0, (len(points) // leaf).bit_length() - 1)
        #: Which of the given points stands at each place.
        self.order = self.sorted_order(points) if order is None else order
        self.points = points[self.order] if order is None else points
        self.sums = np.concatenate([np.zeros((1, points.shape[1]), np.int64), np.cumsum(self.points, axis=0)])

    def bounds(self, level: int) -> np.ndarray:
        """Where the nodes of a level start, and the end."""
        return len(self.points) * np.arange(2**level + 1) // 2**level

    def boxes(self, level: int) -> tuple[np.ndarray, np.ndarray]:
        """The least and greatest corner of each node of a level."""
        starts = self.bounds(level)[:-1]
        return np.minimum.reduceat(self.points, starts), np.maximum.reduceat(self.points, starts)

    def sorted_order(self, points: np.ndarray) -> np.ndarray:
        order = np.arange(len(points))
        for level in range(self.depth):
            self.points = points[order]
            bounds = self.bounds(level)
            low, high = self.boxes(level)
            node = np.repeat(np.arange(2**level), np.diff(bounds))
            across = np.argmax(high - low, axis=1)[node]
            order = order[np.lexsort((self.points[np.arange(len(order)), across], node))]
        return order


def nearest_entries(parts: Tree, entries: Tree) -> tuple[np.ndarray, np.ndarray]:
    """The index of each part's nearest entry, and the sums and counts by entry.

    Equally near entries go by index. The second result has a row for each
    entry: the sum of its parts in each dimension, and their number.
    """
    count = len(entries.points)
    owner = np.empty(len(parts.points), np.int64)
    totals = np.zeros((count, parts.points.shape[1] + 1), np.int64)
    a = b = np.zeros(1, np.int64)
    for level in range(max(parts.depth, entries.depth) + 1):
        p, e = min(level, parts.depth), min(level, entries.depth)
        (low, high), (least, most) = parts.boxes(p), entries.boxes(e)
        starts, firsts = parts.bounds(p), entries.bounds(e)
        gap = np.maximum(np.maximum(least[b] - high[a], low[a] - most[b]), 0)
        span = np.maximum(most[b] - low[a], high[a] - least[b])
        reach = np.full(2**p, np.iinfo(np.int64).max)
        np.minimum.at(reach, a, np.einsum("ij,ij->i", span, span))
        near = np.einsum("ij,ij->i", gap, gap) <= reach[a]
        a, b = a[near], b[near]
        sure = (np.bincount(a, minlength=2**p)[a] == 1) & (np.diff(firsts)[b] == 1)
        begin, end, entry = starts[a[sure]], starts[a[sure] + 1], entries.order[firsts[b[sure]]]
        node, place = in_slices(begin, end)
        owner[place] = entry[node]
        np.add.at(totals, entry, np.column_stack([parts.sums[end] - parts.sums[begin], end - begin]))
        a, b = a[~sure], b[~sure]
        if level < parts.depth:
            a, b = np.concatenate([2 * a, 2 * a + 1]), np.tile(b, 2)
        if level < entries.depth:
            a, b = np.tile(a, 2), np.concatenate([2 * b, 2 * b + 1])
    if len(a):
        pair, place = in_slices(starts[a], starts[a + 1])
        again, rival = in_slices(firsts[b[pair]], firsts[b[pair] + 1])
        place = place[again]
        apart = parts.points[place] - entries.points[rival]
        best = np.full(len(owner), np.iinfo(np.int64).max)
        np.minimum.at(best, place, np.einsum("ij,ij->i", apart, apart) * count + entries.order[rival])
        left = np.unique(place)
        owner[left] = best[left] % count
        np.add.at(totals, owner[left], np.column_stack([parts.points[left], np.ones(len(left), np.int64)]))
    return owner, totals


def in_slices(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every place in the slices, and before it the number of its slice."""
    lengths = ends - starts
    number = np.repeat(np.arange(len(starts)), lengths)
    return number, np.arange(len(number)) - np.repeat(np.cumsum(lengths) - lengths, lengths) + starts[number]


@dataclass(frozen=True)
class Cut:
    """How vectors are turned into integers and cut into parts."""

    parts: int
    width: int
    scale: int

    def points(self, vectors: pa.Array) -> np.ndarray:
        """Integer components by part, vector and place within the part."""
        whole = integers(vectors, self.scale, self.parts * self.width, MOST)
        return whole.reshape(-1, self.parts, self.width).transpose(1, 0, 2)

    def trees(self, block: dict) -> list[Tree]:
        """The stored trees of a batch of vectors, one for each part."""
        places = np.frombuffer(block["places"], np.int32).reshape(self.parts, -1)
        points = np.frombuffer(block["points"], np.int32).reshape(*places.shape, self.width)
        return [Tree(p.astype(np.int64), LEAF, order) for p, order in zip(points, places)]


def tree_blocks(rows: DataFrame, cut: Cut) -> DataFrame:
    """A row for each batch of ``vec_id, label, vector`` rows, with the trees over their parts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                trees = [Tree(points, LEAF) for points in cut.points(batch.column(2))]
                whole = pa.array([0, batch.num_rows], pa.int32())
                stored = [np.stack(x).astype(np.int32).tobytes() for x in ([t.order for t in trees], [t.points for t in trees])]
                yield pa.RecordBatch.from_arrays([*[pa.ListArray.from_arrays(whole, batch.column(i)) for i in (0, 1)],
                                                  *[pa.array([x]) for x in stored]], names=["vec_id", "label", "places", "points"])

    vec_id, label = (rows.schema[name].dataType.simpleString() for name in ("vec_id", "label"))
    return rows.mapInArrow(run, f"vec_id array<{vec_id}>, label array<{label}>, places binary, points binary")


def moved(blocks: DataFrame, cut: Cut, codebooks: np.ndarray) -> np.ndarray:
    """The codebooks with every entry at the mean of its parts, rounded down; unused entries stay."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = [Tree(book, 1) for book in codebooks]
        totals = np.zeros((*codebooks.shape[:2], cut.width + 1), np.int64)
        for batch in batches:
            for block in batch.to_pylist():
                for part, tree in enumerate(cut.trees(block)):
                    totals[part] += nearest_entries(tree, entries[part])[1]
        part, entry = np.nonzero(totals[:, :, -1])
        yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(entry), pa.array(totals[part, entry].tolist(), pa.list_(pa.int64()))],
                                         names=["part", "entry", "totals"])

    sums = blocks.select("places", "points").mapInArrow(run, "part long, entry long, totals array<long>").groupBy("part", "entry").agg(
        F.array(*[F.sum(F.col("totals")[i]) for i in range(cut.width + 1)]).alias("totals"))
    means = codebooks.copy()
    for part, entry, (*total, count) in sums.collect():  # one row for each entry of each codebook
        means[part, entry] = [x // count for x in total]
    return means


def encoded(blocks: DataFrame, cut: Cut, codebooks: np.ndarray) -> DataFrame:
    """``vec_id, label, code, error`` of each vector."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = [Tree(book, 1) for book in codebooks]
        for batch in batches:
            for row, block in enumerate(batch.select(["places", "points"]).to_pylist()):
                trees = cut.trees(block)
                codes = np.empty((len(trees[0].points), cut.parts), np.uint8)
                errors = np.zeros(len(codes), np.int64)
                for part, tree in enumerate(trees):
                    owner = nearest_entries(tree, entries[part])[0]
                    apart = tree.points - codebooks[part][owner]
                    codes[tree.order, part] = owner
                    errors[tree.order] += np.einsum("ij,ij->i", apart, apart)
                digits, wide = codes.tobytes().hex(), 2 * cut.parts
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id")[row].values, batch.column("label")[row].values,
                     pa.array([digits[i:i + wide] for i in range(0, len(digits), wide)]), pa.array(errors)],
                    names=["vec_id", "label", "code", "error"])

    vec_id, label = (blocks.schema[name].dataType.elementType.simpleString() for name in ("vec_id", "label"))
    return blocks.mapInArrow(run, f"vec_id {vec_id}, label {label}, code string, error long")


def compress(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256, vec_id: str = "vec_id",
             vector: str = "embedding", label: str = "label") -> tuple[DataFrame, np.ndarray]:
    """Learn codebooks and encode every vector.

    Returns ``vec_id, label, code, error`` rows, and the codebooks as integers
    by part, entry and place within the part. ``code`` has two hexadecimal
    digits for each part, its entry's index; ``error`` is the sum of the
    squared distances to the entries. The vectors with the least ids are the
    first codebooks, which ``rounds`` of learning improve.

    Components count as ``floor(scale * x)``, held within a million in either
    direction. Rows whose vector is null or holds a null, NaN or infinite
    component are dropped. Shorter vectors, and those that can't be cut evenly,
    are filled up with zeros. Ids and labels can repeat or be null; rows without
    an id come last. Without vectors the result is empty.
    """
    if not 0 < entries <= 256:
        raise ValueError("an entry's index has two hexadecimal digits")
    rows = vectors.select(F.col(f"`{vec_id}`").alias("vec_id"), F.col(f"`{label}`").alias("label"),
                          F.col(f"`{vector}`").alias("vector")).filter(is_finite(F.col("vector")))
    longest = rows.agg(F.coalesce(F.max(F.size("vector")), F.lit(0))).first()[0]
    cut = Cut(parts, max(1, -(-longest // parts)), scale)
    first = rows.select("vec_id", "vector").orderBy(F.asc_nulls_last("vec_id"), "vector").limit(entries).collect()
    codebooks = cut.points(pa.array([r["vector"] for r in first], pa.list_(pa.float64())))
    blocks = written(tree_blocks(rows, cut))
    for _ in range(rounds):
        codebooks = moved(blocks, cut, codebooks)
    return encoded(blocks, cut, codebooks), codebooks


def fingerprint(codebooks: np.ndarray) -> str:
    """SHA-256 of the codebooks' numbers, joined by commas."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
