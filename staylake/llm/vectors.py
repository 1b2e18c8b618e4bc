"""Vectors in integers, and batches of them as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(vector: Column) -> Column:
    """Whether a vector is there and holds finite numbers only."""
    return vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))


def integers(vectors: pa.Array, scale: int, size: int, most: int) -> np.ndarray:
    """``floor(scale * x)`` of all components, one row for each vector.

    Vectors shorter than ``size`` are filled up with zeros. No component
    exceeds ``most`` in either direction.
    """
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    out = np.zeros((len(vectors), size), np.int64)
    row = np.repeat(np.arange(len(vectors)), lengths)
    place = np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    out[row, place] = np.clip(np.floor(scale * values), -most, most)
    return out
