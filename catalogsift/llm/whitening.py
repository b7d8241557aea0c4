"""PCA whitening: centre embeddings, project them onto their principal components, and rescale.

Fitting never materializes the covariance matrix. The components come from `lanczos`, where each
iteration is one pass over the vectors: tasks compute partial products and Spark sums them. The
amount of data collected to the driver depends only on the number of dimensions.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalogsift.llm.arrays import (
    Batches,
    from_buffers,
    counts_to_offsets,
    owners,
    concat_ranges,
    to_buffers,
)
from catalogsift.llm.lanczos import compute_truncated_svd
from catalogsift.sources.workspace import scratch_scope, stash

BLOCK_SIZE = 8

_MAX_LONG = (1 << 63) - 1


def is_valid_vector(vector: Column | str) -> Column:
    """Return whether a vector is non-null and all its entries are non-null and finite."""
    # Each check returns null instead of false if the vector or one of its entries is null.
    # Use float literals, since doubles would make Spark upcast each vector three times.
    non_finite = (F.lit(float(name)).cast("float") for name in ("nan", "inf", "-inf"))
    has_nan, has_pos_inf, has_neg_inf = (
        F.array_contains(vector, value) for value in non_finite
    )
    return (has_nan | has_pos_inf | has_neg_inf).eqNullSafe(False)


@dataclass(frozen=True)
class Whitening:
    """A transform that gives the training vectors zero mean and identity covariance.

    Attributes:
        n_fitted: The number of training vectors, used as the divisor for all variances.
        mean: The mean of the training vectors.
        components: Unit eigenvectors of the covariance matrix as columns, in descending order of
            eigenvalue. The largest-magnitude entry of each is positive.
        deviations: The standard deviation along each component.
        total_variance: The trace of the covariance matrix.
    """

    n_fitted: int
    mean: np.ndarray
    components: np.ndarray
    deviations: np.ndarray
    total_variance: float

    @classmethod
    def fit(
        cls,
        vectors: DataFrame,
        n_components: int,
        column: str = "embedding",
        block_size: int = BLOCK_SIZE,
    ) -> Self:
        """Fit the top principal components of the valid vectors, ``block_size`` directions per pass.

        Null vectors and vectors with a null or non-finite entry are skipped. Shorter vectors are
        zero-padded to the maximum length. Rows are not deduplicated, and ids and other columns are
        ignored. Zero-variance directions cannot be whitened, so there may be fewer than
        ``n_components`` components, and none for empty input. For repeated eigenvalues, any
        orthonormal basis may be chosen.
        """
        if n_components < 1 or block_size < 1:
            raise ValueError(
                "at least one component and one vector per block are needed"
            )
        with scratch_scope(vectors.sparkSession):
            packed = stash(_pack_vectors(vectors, column), "packed-vectors")
            n_rows, n_dims = packed.agg(
                F.count("*"), F.zeroifnull(F.max("width"))
            ).first()
            mean = _sum_over_batches(packed, n_dims, lambda x: x.sum(axis=0)) / max(
                n_rows, 1
            )
            sum_squares = _sum_over_batches(
                packed, n_dims, lambda x: np.square(x - mean).sum(axis=0)
            ).sum()

            def compute_products(block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
                def compute_batch_products(x: np.ndarray) -> np.ndarray:
                    centred = x - mean
                    projected = centred @ block
                    return np.vstack([projected.T @ projected, centred.T @ projected])

                return tuple(
                    np.vsplit(
                        _sum_over_batches(packed, n_dims, compute_batch_products),
                        [block.shape[1]],
                    )
                )

            # Identical vectors have zero variance but can differ from their mean by rounding error.
            has_variance = sum_squares > n_rows * np.square(mean * 1e-14).sum()
            norm = np.sqrt(sum_squares) if has_variance else 0.0
            singular_values, axes, _ = compute_truncated_svd(
                compute_products, n_dims, norm, n_components, block_size
            )
        signs = np.array([np.sign(axis[np.abs(axis).argmax()]) for axis in axes.T])
        divisor = max(n_rows, 1)
        return cls(
            n_rows,
            mean,
            axes * signs,
            singular_values / np.sqrt(divisor),
            float(sum_squares / divisor),
        )

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.deviations**2 / self.total_variance

    def transform(
        self, vectors: DataFrame, column: str = "embedding", output: str = "whitened"
    ) -> DataFrame:
        """Add each row's whitened vector as ``output``, replacing any column of that name.

        The result is null for invalid vectors. Vectors are zero-padded or truncated to the fitted
        number of dimensions. All rows and other columns are preserved.
        """
        mean = self.mean
        projection = self.components / self.deviations

        @F.arrow_udf("array<double>")
        def whiten(batch: pa.Array) -> pa.Array:
            is_valid, entries, lengths = _flatten_valid_vectors(batch)
            whitened = (_to_matrix(entries, lengths, len(mean)) - mean) @ projection
            offsets = counts_to_offsets(is_valid * whitened.shape[1])
            return pa.ListArray.from_arrays(
                offsets, whitened.ravel(), mask=pa.array(~is_valid)
            )

        return vectors.withColumn(output, whiten(column))

    def identity_error(self, vectors: DataFrame, column: str = "embedding") -> float:
        """Return the maximum absolute difference between the whitened covariance and the identity.

        The covariance is computed around the fitted mean, so on new data this also measures drift.
        Returns 0 if there are no components.
        """
        mean = self.mean
        projection = self.components / self.deviations

        def compute_moments(x: np.ndarray) -> np.ndarray:
            augmented = np.column_stack([np.ones(len(x)), (x - mean) @ projection])
            return augmented.T @ augmented

        sums = _sum_over_batches(
            _pack_vectors(vectors, column), len(mean), compute_moments
        )
        covariance = sums[1:, 1:] / max(sums[0, 0], 1)
        return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))


def scaled_squared_distance(training_vectors: DataFrame, column: str) -> Column:
    """Compute ``sum((n * x - S) ** 2)`` exactly for each integer vector ``x``.

    ``n`` and ``S`` are the count and sum of ``training_vectors``, so this is ``n ** 2`` times the
    squared distance from their mean. Missing entries count as 0. The result is null if it overflows
    a long, or if the vector is null or longer than every training vector.
    """
    n_fitted = training_vectors.count()
    sums = _exact_sums(training_vectors.select(column))

    @F.arrow_udf("long")
    def compute_distance(batch: pa.Array) -> pa.Array:
        entries, lengths = _flatten_integer_vectors(batch)
        max_abs = max(int(entries.max(initial=0)), -int(entries.min(initial=0)))
        dtype = (
            np.int64
            if n_fitted * max_abs + max(map(abs, [0, *sums])) <= _MAX_LONG
            else object
        )
        diffs = n_fitted * _to_matrix(entries, lengths, len(sums)).astype(
            dtype
        ) - np.array(sums, dtype)
        totals = np.square(diffs).sum(axis=1)
        approx_totals = np.square(diffs.astype(float)).sum(axis=1)
        # A small int64 overflow wraps to a negative sum, but a larger one can wrap to any value.
        in_range = (
            (totals >= 0) & (totals <= _MAX_LONG) & (approx_totals < 1.5 * _MAX_LONG)
        )
        is_valid = in_range & (lengths <= len(sums)) & np.asarray(batch.is_valid())
        return pa.array(np.where(is_valid, totals, 0).astype(np.int64), mask=~is_valid)

    return compute_distance(column)


def _exact_sums(vectors: DataFrame) -> list[int]:
    """Sum integer vectors, adding the high and low 32 bits separately to avoid overflow."""

    def sum_batches(batches: Batches) -> Batches:
        for batch in batches:
            entries, lengths = _flatten_integer_vectors(batch[0])
            x = _to_matrix(entries, lengths, lengths.max(initial=0))
            high = (x >> 32).sum(axis=0)
            low = (x & 0xFFFFFFFF).sum(axis=0)
            yield pa.record_batch(
                {"dimension": np.arange(len(low)), "high": high, "low": low}
            )

    partial_sums = vectors.mapInArrow(
        sum_batches, "dimension long, high long, low long"
    )
    sum_exprs = (F.sum(F.col(half).cast("decimal(38)")) for half in ("high", "low"))
    dimension_sums = sorted(partial_sums.groupBy("dimension").agg(*sum_exprs).collect())
    return [(int(high) << 32) + int(low) for _, high, low in dimension_sums]


def _pack_vectors(vectors: DataFrame, column: str) -> DataFrame:
    """Serialize the valid vectors as raw bytes, which scan several times faster than arrays."""

    def pack_batches(batches: Batches) -> Batches:
        for batch in batches:
            _, entries, lengths = _flatten_valid_vectors(batch[0])
            packed = from_buffers(entries, counts_to_offsets(lengths))
            yield pa.record_batch({"width": lengths.astype(np.int64), "packed": packed})

    return vectors.select(column).mapInArrow(pack_batches, "width long, packed binary")


def _sum_over_batches(
    packed: DataFrame, n_dims: int, batch_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Unpack each batch of vectors into a matrix, apply ``batch_fn``, and sum the results."""
    zero = batch_fn(np.zeros((0, n_dims)))

    def sum_partition(batches: Batches) -> Batches:
        total = zero
        for batch in batches:
            data, offsets = to_buffers(batch["packed"])
            total = total + batch_fn(
                _to_matrix(data.view(np.float64), np.diff(offsets) // 8, n_dims)
            )
        flat_indices = np.flatnonzero(total)
        yield pa.record_batch(
            {"cell": flat_indices, "value": total.ravel()[flat_indices]}
        )

    partial_sums = packed.select("packed").mapInArrow(
        sum_partition, "cell long, value double"
    )
    flat_indices, values = partial_sums.groupBy("cell").sum("value").toArrow().columns
    result = np.zeros(zero.shape)
    result.put(flat_indices.to_numpy(), values.to_numpy())
    return result


def _flatten_valid_vectors(
    vectors: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a validity mask, the valid vectors' flattened entries as doubles, and their lengths."""
    doubles = vectors.flatten().cast(pa.float64(), safe=False)
    entries = doubles.fill_null(np.nan).to_numpy()
    lengths = _vector_lengths(vectors)
    is_valid = np.array(vectors.is_valid())
    is_valid[
        lengths.cumsum().searchsorted(np.flatnonzero(~np.isfinite(entries)), "right")
    ] = False
    return (
        is_valid,
        entries if is_valid.all() else entries[is_valid.repeat(lengths)],
        lengths[is_valid],
    )


def _flatten_integer_vectors(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened entries as longs, and the length of each vector."""
    return vectors.flatten().cast(pa.int64()).fill_null(0).to_numpy(), _vector_lengths(
        vectors
    )


def _vector_lengths(vectors: pa.Array) -> np.ndarray:
    return pc.list_value_length(vectors).fill_null(0).to_numpy()


def _to_matrix(entries: np.ndarray, lengths: np.ndarray, n_dims: int) -> np.ndarray:
    if (lengths == n_dims).all():
        return entries.reshape(len(lengths), n_dims)
    matrix = np.zeros((len(lengths), n_dims), entries.dtype)
    col_indices = concat_ranges(0, lengths)
    in_bounds = col_indices < n_dims
    matrix[owners(lengths)[in_bounds], col_indices[in_bounds]] = entries[in_bounds]
    return matrix
