"""Embedding vectors as whole numbers, for operators whose results must be exact."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Components beyond this are refused: squares and sums of them must stay exact.
LARGEST = 1 << 18


def usable(vector: str) -> Column:
    """Whether a vector is there and all of its components are finite numbers."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(math.inf))
    return F.col(vector).isNotNull() & F.forall(vector, finite)


def whole_components(vectors: pa.ListArray, width: int, scale: int = 256) -> np.ndarray:
    """A row per vector with ``floor(scale * x)`` of each component; short vectors end in zeros."""
    lengths = np.diff(vectors.offsets.to_numpy())
    values = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    if len(values) and np.abs(values).max() > LARGEST:
        raise ValueError(f"vector components beyond {LARGEST / scale} are not supported")
    rows = np.zeros((len(vectors), width), np.int64)
    rows[np.arange(width) < lengths[:, None]] = values
    return rows
