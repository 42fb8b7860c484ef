"""PCA whitening: project embeddings onto their top principal components, scaled to unit variance.

Vectors are quantized to integers and deduplicated, so a vector shared by a million copies of one
page is multiplied only once. Its sample weight is its count, or one if duplicates should not bias
the components. The mean is computed from an exact sum. The covariance is a weighted matrix product
of centered blocks, which is numerically stable however far the mean is from zero.
Each distinct vector is whitened once, and the result is joined back to the input rows on its digest.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boardpress.llm.tables import stage, stage_lookup
from boardpress.llm.tasks import cache_per_worker, sum_arrays_by_key
from boardpress.llm.vectors import as_matrix, split_by_length, is_finite
from boardpress.operators.skew import salted_lookup

# Variances below this fraction of the largest are treated as rounding error.
_RANK_TOLERANCE = 1e-12
_LONG_LIMIT = 2**63


@dataclass(frozen=True)
class _Moments:
    """Total weight, weighted sums and covariance of the vectors of a given length."""

    n: int
    sums: list
    covariance: np.ndarray


@dataclass(frozen=True)
class _Projection:
    """Whitening transform for vectors of a given length. Zero-variance components have a zero column in ``axes``."""

    n: int
    sums: list[int]
    axes: np.ndarray
    explained: np.ndarray

    @classmethod
    def of(cls, moments: _Moments, n_components: int) -> _Projection:
        variances, axes = np.linalg.eigh(moments.covariance)
        variances = variances[::-1][:n_components]
        axes = axes[:, ::-1][:, :n_components]
        variances = np.where(variances > _RANK_TOLERANCE * variances[0], variances, 0)
        signs = np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(len(variances))])
        scaled_axes = axes * signs / np.sqrt(np.where(variances > 0, variances, np.inf))
        return cls(
            moments.n,
            moments.sums,
            scaled_axes,
            variances / (np.trace(moments.covariance) or 1),
        )

    def deviations(self, vectors: np.ndarray) -> pa.Array:
        """Return the sum of ``(n * x - sums) ** 2`` for each vector, or null if it overflows a long."""
        # int64 arithmetic wraps around, so the result is exact whenever it fits. A float estimate detects overflow.
        offsets = self.n * vectors - np.array(
            [total % 2**64 for total in self.sums], np.uint64
        ).view(np.int64)
        exact = (offsets * offsets).sum(axis=1)
        estimate = np.square(self.n * _center_vectors(vectors, self.n, self.sums)).sum(
            axis=1
        )
        return pa.array(exact, mask=(exact < 0) | (estimate > 1.5 * _LONG_LIMIT))


def whiten(
    embeddings: DataFrame,
    n_components: int,
    scale: float = 256,
    weight_by_count: bool = False,
) -> DataFrame:
    """Whiten ``vec_id, embedding`` rows into ``vec_id, whitened, n, deviation, explained, identity_error``.

    Each element ``c`` is quantized to ``x = floor(scale * c)``, clamped to the long range. Each distinct
    vector has weight one, or its row count with ``weight_by_count``; ``n`` is the total weight.
    ``whitened`` holds the first ``n_components`` coordinates in descending order of variance, with each
    axis signed so its largest element is positive. ``explained`` holds the explained variance ratios.
    ``deviation`` is exactly ``n`` squared times the squared distance from the mean, or null on long overflow.
    ``identity_error`` is the maximum absolute difference between the covariance of ``whitened`` and the identity.

    Vectors that are null, empty or contain a null or non-finite element are dropped. Null ids and
    duplicate rows are preserved. Each vector length is fitted separately, and the driver holds one square
    matrix per length. A zero-variance component is null, has an explained ratio of zero and is excluded from
    ``identity_error``. Components of equal variance are ordered arbitrarily but consistently across rows.
    """
    if n_components < 1 or not 0 < scale < math.inf:
        raise ValueError("n_components and scale must be positive.")
    vector = F.col("embedding").cast("array<double>")
    quantized = embeddings.filter((F.size(vector) > 0) & is_finite(vector)).select(
        F.col("vec_id").cast("long"),
        F.transform(vector, lambda element: F.floor(element * scale)).alias("x"),
    )
    quantized = stage(
        quantized.withColumn("digest", F.unhex(F.sha2(F.col("x").cast("string"), 256)))
    )
    weight = F.col("count") if weight_by_count else F.lit(1).cast("long")
    vector_counts = quantized.groupBy("digest", "x").count()
    distinct_vectors = stage(
        vector_counts.select(
            "digest", "x", F.size("x").alias("length"), weight.alias("weight")
        )
    )

    moments_by_length = _moments(
        distinct_vectors, "x", F.col("entry").cast("decimal(19,0)")
    )
    projections = {
        length: _Projection.of(moments, n_components)
        for length, moments in moments_by_length.items()
    }
    whitened = stage(_project_vectors(distinct_vectors, projections))
    joined = salted_lookup(quantized.drop("x"), whitened, "digest", "vec_id")
    with_summary = joined.join(_summarize_whitening(whitened, projections), "length")
    coordinates = F.zip_with(
        "whitened", "explained", lambda value, ratio: F.when(ratio > 0, value)
    )
    return with_summary.select(
        "vec_id",
        coordinates.alias("whitened"),
        "n",
        "deviation",
        "explained",
        "identity_error",
    )


def _moments(vectors: DataFrame, column: str, summand: Column) -> dict[int, _Moments]:
    """Compute an array column's moments per ``length``. ``summand`` is ``entry`` cast to the accumulator type."""
    entries = vectors.select(
        "length", "weight", F.posexplode(column).alias("at", "entry")
    )
    totals = entries.groupBy("length", "at").agg(
        F.sum("weight"), F.sum(F.col("weight") * summand)
    )
    totals_by_length = {}
    for length, _, n, total in sorted(totals.collect()):
        totals_by_length.setdefault(length, (n, []))[1].append(
            total if isinstance(total, float) else int(total)
        )

    def compute_scatter_matrices(
        batches: Iterable[pa.RecordBatch],
    ) -> dict[int, np.ndarray]:
        partial_scatter = {}
        for length, block in split_by_length(batches):
            centered = _center_vectors(
                as_matrix(block[column]), *totals_by_length[length]
            )
            partial_scatter[length] = (
                partial_scatter.get(length, 0)
                + (centered.T * block["weight"].to_numpy()) @ centered
            )
        return partial_scatter

    scatter = sum_arrays_by_key(
        vectors.select("length", "weight", column), compute_scatter_matrices, np.float64
    )
    return {
        length: _Moments(n, sums, scatter[length].reshape(len(sums), -1) / n)
        for length, (n, sums) in totals_by_length.items()
    }


def _project_vectors(
    distinct_vectors: DataFrame, projections: dict[int, _Projection]
) -> DataFrame:
    get_projections = cache_per_worker(
        distinct_vectors.sparkSession, lambda: projections
    )

    def project_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for length, block in split_by_length(batches):
            projection = get_projections()[length]
            vectors = as_matrix(block["x"])
            values = (
                _center_vectors(vectors, projection.n, projection.sums)
                @ projection.axes
            )
            offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
            projected = block.drop_columns("x").append_column(
                "whitened", pa.ListArray.from_arrays(offsets, values.ravel())
            )
            yield projected.append_column("deviation", projection.deviations(vectors))

    schema = (
        "digest binary, length int, weight long, whitened array<double>, deviation long"
    )
    return distinct_vectors.mapInArrow(project_batches, schema)


def _summarize_whitening(
    whitened: DataFrame, projections: dict[int, _Projection]
) -> DataFrame:
    """Return ``length, n, explained, identity_error``, measuring the error on the stored whitened vectors."""
    rows = []
    for length, moments in _moments(whitened, "whitened", F.col("entry")).items():
        explained = projections[length].explained
        error = np.abs(moments.covariance - np.diag(explained > 0)).max()
        rows.append((length, moments.n, explained.tolist(), float(error)))
    schema = "length int, n long, explained array<double>, identity_error double"
    return stage_lookup(whitened.sparkSession.createDataFrame(rows, schema))


def _center_vectors(vectors: np.ndarray, n: int, sums: list) -> np.ndarray:
    """Subtract the mean ``sums / n``, integer part first, so that a large mean causes no loss of precision."""
    quotient, remainder = np.array([divmod(total, n) for total in sums], float).T
    return vectors - quotient - remainder / n
