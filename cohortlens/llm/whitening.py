"""PCA whitening of embeddings: centre, project onto the principal axes and scale to unit variance.

The covariance matrix is never formed. Each pass multiplies the centred rows by a few vectors within
each partition, and only partial sums on the order of the embedding dimension are shuffled. Every
pass reads a materialised table, so losing an executor only requires retrying its task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, length

from cohortlens.llm.frames import use_small_batches, sum_vectors
from cohortlens.llm.lanczos import compute_truncated_svd
from cohortlens.llm.words import to_binary_array, content, lengths_to_offsets
from cohortlens.workspace import materialise_as_parquet

# Larger values could overflow a sum of squares.
MAX_ABS_VALUE = 1e140
_BLOCK_CELLS = 2**16
# Narrow element types are preserved in storage. All arithmetic uses double precision.
_COMPACT_DTYPES = {
    "array<tinyint>": "i1",
    "array<smallint>": "<i2",
    "array<float>": "<f4",
}
_DOUBLE_DTYPE = np.dtype("<f8")

# Maps a block of rows to its contribution to a sum.
BlockTermFn = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class WhiteningModel:
    """The `mean` of `n` vectors and their top `components` as columns, by descending `deviations`.

    Variances are population variances (divisor `n`). `identity_error` is the largest absolute
    difference between the whitened covariance and the identity, measured on all vectors after
    fitting.
    """

    n: int
    mean: np.ndarray
    components: np.ndarray
    deviations: np.ndarray
    total_variance: float
    identity_error: float

    @classmethod
    def fit(
        cls, vectors: DataFrame, column: str = "embedding", n_components: int = 4
    ) -> WhiteningModel:
        """Fit up to `n_components` principal components to all valid vectors in `column`.

        A vector is invalid if it is null or has an element that is null, NaN or above 1e140 in
        magnitude. Short and empty vectors are zero-padded to the longest length. Duplicate rows are
        all counted, and other columns are ignored.

        Zero-variance directions cannot be scaled and are dropped, so an empty table or a single
        point gives no components. For tied variances, an arbitrary orthonormal basis is chosen.
        Each component's sign is set so that its largest-magnitude element is positive.
        """
        return cls.of(CentredMatrix.of(PackedVectors.of(vectors, column)), n_components)

    @classmethod
    def of(cls, matrix: CentredMatrix, n_components: int) -> WhiteningModel:
        """Fit a model to vectors that are already materialised and whose mean is known."""
        if n_components < 1:
            raise ValueError("n_components must be positive")
        sum_of_squares = matrix.sum_of_squares()
        svd = compute_truncated_svd(
            matrix.products, len(matrix.mean), n_components, sum_of_squares
        )
        n = max(matrix.n, 1)
        signs = [np.sign(axis[np.abs(axis).argmax()]) for axis in svd.vectors.T]
        components = svd.vectors * signs
        deviations = svd.values / np.sqrt(n)
        identity_error = 0.0
        if len(deviations):
            covariance = matrix.products(components / deviations)[1] / n
            identity_error = float(np.abs(covariance - np.eye(len(deviations))).max())
        return cls(
            matrix.n,
            matrix.mean,
            components,
            deviations,
            sum_of_squares / n,
            identity_error,
        )

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.deviations**2 / self.total_variance

    def whiten(self, column: str = "embedding") -> Column:
        """Project each vector onto the components, in standard deviations. Null if it is invalid.

        Elements beyond the fitted dimension are ignored.
        """
        whiten_block = self.projection()
        width = len(self.mean)

        def project(vectors: pa.Array) -> pa.Array:
            packed = _pack_vectors(vectors)
            whitened_blocks = [
                whiten_block(block) for block in iter_matrix_blocks(packed, width)
            ]
            return pc.if_else(
                packed.is_valid(), pa.concat_arrays(whitened_blocks), None
            )

        return arrow_udf(project, "array<double>")(col(column).cast("array<double>"))

    def projection(self) -> Callable[[np.ndarray], pa.Array]:
        """Return a serialisable function that whitens the rows of a matrix on executors."""
        mean = self.mean
        whitening_matrix = self.components / self.deviations

        def whiten_block(block: np.ndarray) -> pa.Array:
            offsets = (
                np.arange(len(block) + 1, dtype=np.int32) * whitening_matrix.shape[1]
            )
            return pa.ListArray.from_arrays(
                offsets, ((block - mean) @ whitening_matrix).ravel()
            )

        return whiten_block


@dataclass(frozen=True)
class PackedVectors:
    """A materialised `table` whose binary `vector` column packs up to `width` values of dtype `entry`."""

    table: DataFrame
    entry: np.dtype
    width: int

    @classmethod
    def of(cls, vectors: DataFrame, column: str) -> PackedVectors:
        """Pack and materialise the valid vectors in `column`."""
        use_small_batches(vectors.sparkSession)
        dtype = np.dtype(
            _COMPACT_DTYPES.get(vectors.select(column).dtypes[0][1], _DOUBLE_DTYPE)
        )

        def pack(arrays: pa.Array) -> pa.Array:
            return _pack_vectors(arrays, dtype)

        doubles = col(column).cast("array<double>")
        packed = arrow_udf(pack, "binary").asNondeterministic()(doubles)
        packed_df = materialise_as_parquet(
            vectors.select(packed.alias("vector")).dropna()
        )
        max_bytes = packed_df.agg(F.max(length("vector"))).first()[0] or 0
        return cls(packed_df, dtype, max_bytes // dtype.itemsize)

    def sum(
        self, term_fn: BlockTermFn, size: int, sql_type: str = "double"
    ) -> np.ndarray:
        """Sum `term_fn` over all blocks into `size` values. Each task emits one partial sum."""
        dtype, width = self.entry, self.width

        def sum_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            terms = (
                term_fn(x)
                for batch in batches
                for x in iter_matrix_blocks(batch["vector"], width, dtype)
            )
            if (first := next(terms, None)) is not None:
                yield pa.record_batch({"total": [sum(terms, first)]})

        partial_sums_df = self.table.select("vector").mapInArrow(
            sum_partition, f"total array<{sql_type}>"
        )
        return sum_vectors(partial_sums_df, "total", size)


@dataclass(frozen=True)
class CentredMatrix:
    """The matrix X of `n` materialised vectors, centred on their `mean`."""

    vectors: PackedVectors
    n: int
    mean: np.ndarray

    @classmethod
    def of(cls, vectors: PackedVectors) -> CentredMatrix:
        """Count the vectors and compute their mean."""
        # Shift by one of the rows to avoid losing precision when all rows share a large offset.
        origin = np.zeros(vectors.width)
        if row := vectors.table.first():
            values = np.frombuffer(row.vector, vectors.entry)
            origin[: len(values)] = values
        totals = vectors.sum(
            lambda x: np.append(len(x), (x - origin).sum(0)), 1 + vectors.width
        )
        return cls(vectors, int(totals[0]), origin + totals[1:] / max(totals[0], 1))

    def sum_of_squares(self) -> float:
        """Return the sum of squares of all elements of X (the squared Frobenius norm)."""
        mean = self.mean
        return float(
            self.vectors.sum(lambda x: np.array([((x - mean) ** 2).sum()]), 1)[0]
        )

    def products(self, block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Compute `X.T @ u` and `u.T @ u` for `u = X @ block` in a single pass."""
        mean, (width, n_columns) = self.mean, block.shape

        def compute_partial_products(rows: np.ndarray) -> np.ndarray:
            x = rows - mean
            u = x @ block
            return np.vstack([x.T @ u, u.T @ u]).ravel()

        stacked = self.vectors.sum(
            compute_partial_products, (width + n_columns) * n_columns
        ).reshape(-1, n_columns)
        return stacked[:width], stacked[width:]


def _pack_vectors(vectors: pa.Array, dtype: np.dtype = _DOUBLE_DTYPE) -> pa.Array:
    """Pack each valid vector as binary, which Spark transfers much faster than an array."""
    offsets = lengths_to_offsets(
        pc.fill_null(pc.list_value_length(vectors), 0).to_numpy()
    )
    values = np.asarray(pc.list_flatten(vectors), _DOUBLE_DTYPE)
    is_valid_value = np.abs(values) <= MAX_ABS_VALUE
    is_valid_vector = (
        np.diff(lengths_to_offsets(~is_valid_value)[offsets]) == 0
    ) & np.asarray(vectors.is_valid())
    packed = to_binary_array(np.where(is_valid_value, values, 0).astype(dtype), offsets)
    return pc.if_else(is_valid_vector, packed, None)


def iter_matrix_blocks(
    packed: pa.Array, width: int, dtype: np.dtype = _DOUBLE_DTYPE
) -> Iterator[np.ndarray]:
    """Yield the vectors as matrices of bounded size, zero-padded or truncated to `width`."""
    rows_per_block = max(_BLOCK_CELLS // max(width, 1), 1)
    for start in range(0, len(packed), rows_per_block):
        data, offsets = content(packed.slice(start, rows_per_block))
        lengths = np.diff(offsets) // dtype.itemsize
        value_mask = np.arange(max(lengths.max(), width)) < lengths[:, None]
        matrix = np.zeros(value_mask.shape, dtype)
        matrix[value_mask] = data.view(dtype)
        yield matrix[:, :width]
