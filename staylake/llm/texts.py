"""Arrow batches of texts: cutting them by bytes, their words, and hashes.

Texts stay UTF-8 bytes in one buffer per batch. Word separators are ASCII, so
looking at single bytes finds the same words as looking at characters.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Texts handled at once, in bytes; a longer text is handled alone.
BATCH_BYTES = 2 << 20

_TEXT = "text to read"
_BASE = 0x9E3779B97F4A7C15 | 1

#: Bytes of words split at white space, and of words of letters and digits.
NOT_SPACE = np.array([b not in b" \t\n\v\f\r" for b in range(256)])
ALPHANUMERIC = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])


def map_texts(docs: DataFrame, make_kernel: Callable[[], Callable[..., Sequence]], results: str,
              keep: Sequence[str] = ("doc_id",), also: Sequence[str] = (), text: str = "text",
              flat: bool = False) -> DataFrame:
    """Columns computed from each whole text, beside the columns in ``keep``.

    ``make_kernel`` runs once per task. It returns a function from an array of
    texts (null as empty), and one array for each column in ``also``, to one
    array for each column of ``results`` (DDL). With ``flat`` that function
    returns any number of rows for a text, and first the index of each row's
    text. A kept column with the name of a result gives way to the result.
    """
    added = StructType.fromDDL(results)
    kept = [c for c in keep if c.lower() not in {f.name.lower() for f in added}]
    rows = docs.select(*[F.col(f"`{c}`") for c in kept],
                       F.coalesce(F.col(f"`{text}`").cast("string"), F.lit("")).alias(_TEXT),
                       *[F.col(f"`{c}`").alias(f"also {c}") for c in also])
    schema = StructType([rows.schema[i] for i in range(len(kept))] + list(added))
    names = kept + [f.name for f in added]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kernel = make_kernel()
        for batch in batches:
            for part in by_bytes(batch, len(kept)):
                columns = list(kernel(*part.columns[len(kept):]))
                carried = part.columns[:len(kept)]
                if flat:
                    index = pa.array(columns.pop(0))
                    carried = [c.take(index) for c in carried]
                arrays = [c if isinstance(c, pa.Array) else pa.array(c) for c in columns]
                yield pa.RecordBatch.from_arrays(carried + arrays, names=names)

    return rows.mapInArrow(run, schema)


def by_bytes(batch: pa.RecordBatch, text_column: int, limit: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive slices of a batch with about ``limit`` bytes of text each."""
    if not batch.num_rows:
        return
    sizes = pc.binary_length(batch.column(text_column)).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes) // limit
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for start, end in zip(cuts, cuts[1:]):
        yield batch.slice(start, end - start)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text starts and ends."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64 if wide else np.int32)
    bounds = bounds[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    if data is None or bounds[-1] == bounds[0]:
        return np.zeros(0, np.uint8), bounds - bounds[0]
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


class Words:
    """The words of a batch of texts: where they start and end, and whose they are."""

    def __init__(self, texts: pa.Array, word_bytes: np.ndarray = NOT_SPACE):
        self.data, self.bounds = text_bytes(texts)
        inside = word_bytes[self.data]
        first = np.zeros(len(self.data) + 1, bool)
        first[self.bounds] = True  # a text's first byte never continues the word before it
        before = np.concatenate(([False], inside[:-1])) if len(inside) else inside
        self.start = np.flatnonzero(inside & (~before | first[:-1]))
        after = np.concatenate((inside[1:], [False])) if len(inside) else inside
        self.end = np.flatnonzero(inside & (~after | first[1:])) + 1
        #: Words of text i are those from first[i] to first[i + 1].
        self.first = np.searchsorted(self.start, self.bounds)
        self.count = np.diff(self.first)

    def text_of(self) -> np.ndarray:
        """The index of each word's text."""
        return np.repeat(np.arange(len(self.count)), self.count)

    def hashes(self, lower: bool = False) -> np.ndarray:
        """A 64-bit hash of each word; ``lower`` takes A-Z as a-z."""
        return span_hashes(self.data, self.start, self.end, lower)


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of the bytes from each start to its end."""
    return range_hashes(byte_codes(lower)[data], start, end)


def range_hashes(codes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the codes from each start to its end, order included."""
    up, down = powers(len(codes) + 1)
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * up[:len(codes)], out=sums[1:])
    return mixed((sums[end] - sums[start]) * down[start] + (end - start).astype(np.uint64))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of each ``size`` consecutive word hashes, across texts."""
    start = np.arange(max(0, len(words) - size + 1))
    return range_hashes(words, start, start + size)


def whole_windows(first: np.ndarray, size: int) -> np.ndarray:
    """Whether the window that starts at each word ends in the same text.

    ``first`` holds where each text's words start, and the end; the result has
    an entry for each window of :func:`window_hashes`.
    """
    n = max(0, int(first[-1]) - size + 1)
    crossing = np.zeros(int(first[-1]) + 2, np.int32)
    np.add.at(crossing, np.maximum(first[1:] - size + 1, first[:-1]), 1)
    np.add.at(crossing, first[1:], -1)
    return np.cumsum(crossing)[:n] == 0


def covered(starts: np.ndarray, size: int, total: int) -> np.ndarray:
    """Which of ``total`` words lie in a window that begins at one of ``starts``."""
    edge = np.zeros(total + 1, np.int64)
    np.add.at(edge, starts, 1)
    np.add.at(edge, starts + size, -1)
    return np.cumsum(edge)[:total] > 0


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def byte_codes(lower: bool) -> np.ndarray:
    """A random odd 64-bit number for each byte."""
    codes = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE)) | np.uint64(1)
    if lower:
        codes[ord("A"):ord("Z") + 1] = codes[ord("a"):ord("z") + 1]
    return codes


_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(n: int) -> list[np.ndarray]:
    """At least ``n`` powers of an odd base and of its inverse, modulo 2**64."""
    if len(_powers[0]) < n:
        n = max(n, 2 * BATCH_BYTES)
        for i, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            each = np.full(n, base, np.uint64)
            each[0] = 1
            _powers[i] = np.cumprod(each, dtype=np.uint64)
    return _powers


def totals(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of the values between each two neighbouring bounds."""
    sums = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=sums[1:])
    return sums[bounds[1:]] - sums[bounds[:-1]]
