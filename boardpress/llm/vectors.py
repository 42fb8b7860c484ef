"""Shared helpers for embedding operators."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(vector: Column | str) -> Column:
    """Check that a vector has no null, infinite or NaN elements."""
    return F.forall(
        vector, lambda element: element.isNotNull() & (F.abs(element) < math.inf)
    )


def split_by_length(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split each batch by its ``length`` column, so that the vectors in each sub-batch form a matrix."""
    for batch in batches:
        lengths = batch["length"].to_numpy()
        for length in np.unique(lengths).tolist():
            yield length, batch.filter(lengths == length)


def as_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert one or more equal-length vectors to a matrix with one row per vector."""
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)
