"""Choosing documents that look like a target collection.

Texts are compared by hashed features, runs of one to three words. A feature
gains weight when the target holds it more often than the corpus does. Random
noise added to each document's weight turns taking the highest scores into
drawing without replacement, by importance.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylake.llm.texts import map_texts, text_bytes, totals
from staylake.session import run_folder, written

#: What stands between words of letters and digits.
SEPARATORS = re.compile(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")

#: Up to three words from the start of any word; the groups hold the first two and the first.
RUNS = regex.compile(rb"(?<![^ ])(([^ ]++)(?: [^ ]++)?)(?: [^ ]++)?(?![^ ])")

_HASHES = 2**32


def feature_buckets(text: bytes, buckets: int) -> tuple[int, np.ndarray]:
    """The number of words of a text, and the bucket of each of its features."""
    line = SEPARATORS.sub(b" ", text.lower()).strip(b" ")
    hashes = np.fromiter((crc32(run) for match in RUNS.finditer(line, overlapped=True) for run in match.group(2, 1, 0)),
                         np.uint32).reshape(-1, 3)
    # Runs that start at the last words are cut short there and would count twice.
    features = np.concatenate([hashes[:, 0], hashes[:-1, 1], hashes[:-2, 2]])
    return len(hashes), (features % buckets).astype(np.uint16)


def with_features(docs: DataFrame, buckets: int, keep: Sequence[str] = ()) -> DataFrame:
    """``n_words, n_features`` and the features' buckets (two bytes each) of each text."""

    def kernel():
        def run(texts: pa.Array):
            data, bounds = text_bytes(texts)
            found = [feature_buckets(data[a:b].tobytes(), buckets) for a, b in zip(bounds, bounds[1:])]
            return ([n for n, _ in found], [len(x) for _, x in found], pa.array([x.tobytes() for _, x in found], pa.binary()))
        return run

    return map_texts(docs, kernel, "n_words long, n_features long, features binary", keep=keep)


def bucket_counts(features: DataFrame, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(buckets, np.int64)
        for batch in batches:
            sums += np.bincount(joined(batch.column(0))[0], minlength=buckets)
        used = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(sums[used])], names=["bucket", "features"])

    counts = np.zeros(buckets, np.int64)
    # One row for each bucket, however large the corpus is.
    for row in features.select("features").mapInArrow(count, "bucket long, features long").groupBy("bucket").agg(
            F.sum("features").alias("features")).collect():
        counts[row["bucket"]] = row["features"]
    return counts


def joined(features: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of all texts in a row, and where each text's start and end."""
    data, bounds = text_bytes(features)
    return data.view(np.uint16), bounds // 2


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the logarithm, rounded down, of how much likelier a bucket is
    in the target than in the corpus, with one more feature in each bucket."""
    size = len(corpus)
    s_all, t_all = float(corpus.sum()), float(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1.0) * (s_all + size) / ((s + 1.0) * (t_all + size))))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def weighed(features: DataFrame, gain: np.ndarray) -> DataFrame:
    """Add ``weight``, the sum of the gains of each text's features."""
    kept = [c for c in features.columns if c != "features"]

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, bounds = joined(batch.column(batch.num_columns - 1))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(totals(gain[found], bounds))], names=[*kept, "weight"])

    rows = features.select(*[f"`{c}`" for c in kept], "features")
    return rows.mapInArrow(weigh, rows.drop("features").withColumn("weight", F.lit(0).cast("long")).schema)


def noise(doc_id: Column, seed: int) -> Column:
    """1000 times a Gumbel variable that depends on seed and id alone, rounded down."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit("")))
    hashed = F.conv(F.substring(F.sha2(text, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((hashed + 0.5) / _HASHES)))


def importance_ranks(docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, buckets: int = 10_000,
                     seed: int = 42, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Weigh every document by its likeness to ``target`` and draw a part of them.

    Returns the columns in ``keep`` with ``n_features``, ``weight``, ``score``
    (weight and noise) and ``rank``. Of the documents with ``min_words`` words
    or more, ``percent`` in a hundred with the highest scores are drawn and
    ranked from 1; the others have a null rank. Equal scores go by ``doc_id``.
    Keep all columns and filter by ``rank`` to get the drawn documents.

    Null and empty texts have no features and weigh 0. Rows are drawn one by
    one, so repeated rows can both be drawn; rows without an id come last among
    equal scores. Without documents the result is empty, and with an empty
    target rare features weigh more. A text of any length is read whole.
    """
    if not 0 < buckets <= 2**16:
        raise ValueError("buckets are numbered with two bytes")
    named = {"n_words", "n_features", "features", "weight", "score", "rank"}
    kept = [c for c in keep if c.lower() not in named]
    path = f"{run_folder(docs.sparkSession, 'features')}/corpus"
    rows = docs.select(F.col("doc_id").alias("drawn id"), "text", F.struct(*[f"`{c}`" for c in kept]).alias("row"))
    with_features(rows, buckets, keep=("drawn id", "row")).write.option("compression", "zstd").parquet(path)
    features = docs.sparkSession.read.parquet(path)
    gain = gains(bucket_counts(features, buckets), bucket_counts(with_features(target, buckets), buckets))
    scored = weighed(features, gain).withColumn("score", F.col("weight") + noise(F.col("drawn id"), seed)).withColumn(
        "can be drawn", F.col("n_words") >= min_words)
    ordered = numbered(scored.orderBy(F.desc("can be drawn"), F.desc("score"), F.asc_nulls_last("drawn id")))
    eligible = features.filter(F.col("n_words") >= min_words).count()
    return ordered.select("row.*", "n_features", "weight", "score", F.when(
        F.col("place") <= percent * eligible // 100, F.col("place")).alias("rank"))


def numbered(ordered: DataFrame) -> DataFrame:
    """Add ``place``, counted from 1 in the order of already sorted rows.

    The sorted rows are written first. Then a row's place is its place in its
    partition and the number of rows in the partitions before it.
    """
    rows = written(ordered).withColumn("at", F.monotonically_increasing_id()).withColumn("part", F.shiftright("at", 33))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each partition.
    offsets = rows.groupBy("part").agg(F.count("*").alias("rows")).select(
        "part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("earlier"))
    within = F.col("at").bitwiseAND(F.lit(2**33 - 1))
    return rows.join(F.broadcast(offsets), "part").withColumn("place", F.col("earlier") + within + 1).drop("at", "part", "earlier")
