"""Near-duplicate documents by MinHash with tensored banding.

A document is the set of its distinct word shingles. Two small collections of
MinHash groups are computed for it, and every pair of a group from either one
is a table key: with 8 groups in each, 32 MinHashes make 64 tables of four
hashes instead of the 256 that separate tables need.

Equal sets are merged first. Documents that share a key fall into one
neighbourhood, through the smallest document of each key rather than through
pairs. Inside a neighbourhood, blocks of documents are compared with each
other on the full sets: the sizes of all intersections of two blocks are one
product of matrices. Only enough links to connect the block leave the task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.llm.texts import Words, map_texts, mixed, range_hashes
from staylake.operators.components import connected_components
from staylake.session import run_folder, written

#: MinHashes in a group, and groups in each of the two collections.
GROUP, GROUPS = 2, 8

#: Documents of a neighbourhood that are compared in one block, about.
BLOCK = 1024


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of all texts as sorted 64-bit hashes, and the
    bounds of each text's. Fewer words than ``size`` are one shingle."""
    words = Words(texts)
    hashes = words.hashes(lower=True)
    count = np.where(words.count >= size, words.count - size + 1, np.minimum(words.count, 1))
    bounds = np.concatenate(([0], np.cumsum(count)))
    start = np.repeat(words.first[:-1] - bounds[:-1], count) + np.arange(bounds[-1])
    end = np.minimum(start + size, np.repeat(words.first[1:], count))
    shingles = range_hashes(hashes, start, end)
    sets = [np.unique(shingles[a:b]) for a, b in zip(bounds, bounds[1:])]
    return (np.concatenate(sets) if sets else shingles), np.concatenate(([0], np.cumsum([len(s) for s in sets], dtype=np.int64)))


def min_hashes(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each set that isn't empty, the hashes of its MinHash groups."""
    start = bounds[:-1][np.diff(bounds) > 0]
    factors = mixed(np.arange(1, 2 * GROUPS * GROUP + 1, dtype=np.uint64)) | np.uint64(1)
    least = np.stack([np.minimum.reduceat(mixed_once(shingles, f), start) for f in factors], axis=1)
    groups = np.zeros((len(start), 2 * GROUPS), np.uint64)
    for i in range(GROUP):
        groups = mixed(groups + least[:, i::GROUP])
    return groups


def mixed_once(x: np.ndarray, factor: np.uint64) -> np.ndarray:
    """A cheap hash of numbers that are already spread."""
    x = x * factor
    return x ^ (x >> np.uint64(32))


def sketches(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id, n_shingles, set_key, groups``: the size and hash of each
    document's shingle set, and its MinHash groups (null for an empty set)."""
    def kernel():
        def sketch(texts: pa.Array) -> tuple:
            shingles, bounds = shingle_sets(texts, shingle)
            size = np.diff(bounds)
            filled = np.flatnonzero(size)
            groups = np.full(len(size), None, object)
            groups[filled] = list(min_hashes(shingles, bounds).view(np.int64)) if len(filled) else []
            keys = range_hashes(shingles, bounds[:-1], bounds[1:]).view(np.int64)
            return size, keys, pa.array(groups, pa.list_(pa.int64()))
        return sketch

    return map_texts(docs, kernel, "n_shingles long, set_key long, groups array<long>")


def neighbourhoods(sets: DataFrame) -> DataFrame:
    """``node, component`` of documents (``first_id, groups``) linked by shared table keys."""
    tables = F.flatten(F.transform(F.slice("groups", 1, GROUPS), lambda a: F.transform(
        F.slice("groups", GROUPS + 1, GROUPS), lambda b: F.xxhash64(a, b))))
    keys = sets.select("first_id", F.explode(tables).alias("key"))
    hubs = keys.groupBy("key").agg(F.min("first_id").alias("hub"), F.max("first_id").alias("last")).filter("hub < last")
    return connected_components(keys.join(hubs, "key").select(F.col("first_id").alias("a"), F.col("hub").alias("b")))


def linked_documents(rows: pd.DataFrame, similarity: int) -> pd.DataFrame:
    """Links that connect all similar documents of one group of rows.

    ``rows`` has ``node`` and ``shingles`` (a sorted set as bytes). Similar are
    sets whose intersection is at least ``similarity`` percent of their union.
    """
    sets = [np.frombuffer(s, np.uint64) for s in rows["shingles"]]
    size = np.array([len(s) for s in sets])
    _, column, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), size)
    shared = uses[column] > 1
    row, column = row[shared], (np.cumsum(uses > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        part = slice(*np.searchsorted(column, [start, start + 4096]))
        matrix = np.zeros((len(sets), 4096), np.float32)
        matrix[row[part], column[part] - start] = 1
        common += matrix @ matrix.T
    common = common.astype(np.int64)
    similar = 100 * common >= similarity * (size[:, None] + size[None, :] - common)
    ids, left, links = rows["node"].to_numpy(), np.ones(len(sets), bool), []
    for root in range(len(sets)):
        reached = np.array([root]) if left[root] else []
        left[root] = False
        while len(reached):
            reached = np.flatnonzero(similar[reached].any(axis=0) & left)
            left[reached] = False
            links += [(ids[root], ids[i]) for i in reached]
    return pd.DataFrame(links, columns=["a", "b"])


def verified_links(docs: DataFrame, near: DataFrame, shingle: int, similarity: int) -> DataFrame:
    """``a, b`` links between similar documents of a neighbourhood, enough to
    connect all that are similar directly or through others."""
    parts = near.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("parts"))
    members = near.join(parts, "component").select(
        "node", "component", "parts", F.pmod(F.xxhash64("node"), "parts").alias("part"))

    def kernel():
        def to_sets(texts: pa.Array) -> tuple:
            shingles, bounds = shingle_sets(texts, shingle)
            return (pa.array([shingles[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary()),)
        return to_sets

    texts = docs.select("doc_id", "text").join(members, F.col("doc_id") == F.col("node"))
    sets = map_texts(texts, kernel, "shingles binary", keep=("node", "component", "parts", "part"))
    # Every two parts of a neighbourhood meet in one group.
    met = sets.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return met.groupBy("component", F.least("part", "other").alias("one"), F.greatest("part", "other").alias("two")).applyInPandas(
        lambda rows: linked_documents(rows, similarity), f"a {kind}, b {kind}")


def near_duplicates(docs: DataFrame, shingle: int = 5, similarity: int = 80) -> DataFrame:
    """Groups of near-duplicate documents.

    Documents are linked when their sets of lower-cased word shingles share at
    least ``similarity`` percent of their union. Returns ``doc_id,
    n_shingles, component_id`` (the smallest id that can be reached over links,
    the document's own included) and ``kept`` (whether it is that document).

    A text of fewer words than a shingle is one shingle. Null texts and texts
    without words have no shingles and are linked with nothing. Rows with the
    same id are one document: with different texts they link what either is
    similar to. Rows without an id are kept and have no component unless a
    document with an id has the same set. Tables find a pair at exactly 80
    percent with a chance of 99.9 percent, and more similar ones nearly always.
    """
    sets = written(sketches(docs, shingle))
    filled = sets.filter("n_shingles > 0")
    first = filled.groupBy("set_key", "n_shingles").agg(F.min("doc_id").alias("first_id"), F.first("groups").alias("groups"))
    first = written(first.filter("first_id is not null"))
    near = written(neighbourhoods(first))
    found = connected_components(verified_links(docs, near, shingle, similarity))
    firsts = first.select("set_key", "n_shingles", "first_id").join(
        found, F.col("first_id") == F.col("node"), "left").select(
        "set_key", "n_shingles", F.coalesce("component", "first_id").alias("component_id"))
    return sets.join(firsts, ["set_key", "n_shingles"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def without_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """One row of each group of near-duplicates, all columns kept.

    Every row is a document of its own here, whatever its id: copies under one
    id or without any are reduced to one row, and different texts under one id
    are judged apart. The row with the smallest id stays, one without an id
    only where no other has one. Rows without words all stay.
    """
    # Keys of rows hold only for one reading, so the rows are written with them.
    folder = run_folder(docs.sparkSession, "distinct")
    docs.withColumn("row key", F.monotonically_increasing_id()).write.parquet(folder)
    rows = docs.sparkSession.read.parquet(folder)
    groups = near_duplicates(rows.select(F.col("row key").alias("doc_id"), "text"), **options)
    ids = rows.select("row key", F.col("doc_id").alias("id"))
    kept = groups.join(ids, F.col("doc_id") == F.col("row key")).groupBy("component_id").agg(
        F.min(F.struct(F.col("id").isNull(), "id", "row key"))["row key"].alias("kept key"))
    return rows.join(kept, F.col("row key") == F.col("kept key"), "left_semi").select(*[F.col(f"`{c}`") for c in docs.columns])
