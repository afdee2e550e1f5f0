"""Quantize embeddings to integers so that deduplication and distances from the mean are exact."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    arrow_udf,
    col,
    greatest,
    lit,
    posexplode,
    size,
)

from cohortlens.llm.frames import use_small_batches
from cohortlens.llm.whitening import (
    CentredMatrix,
    PackedVectors,
    WhiteningModel,
    iter_matrix_blocks,
)
from cohortlens.llm.words import to_binary_array, lengths_to_offsets
from cohortlens.workspace import materialise_as_parquet

STEPS_PER_UNIT = 256
_PROJECTION_SCHEMA = "struct<deviation long, coordinates array<double>>"
# Sums of limbs of this width fit in 64 bits for up to 2**47 rows.
_LIMB_BITS = 16


def quantize_embeddings(
    embeddings: DataFrame, steps: int = STEPS_PER_UNIT
) -> PackedVectors:
    """Return `vec_id` and a packed `vector` holding `floor(embedding * steps)`.

    Rows are dropped if the vector is null or has a null or non-finite element. Trailing zeros are
    trimmed, so a shorter vector equals its zero-padded form. Elements are stored as int16 if they
    all fit and as int64 otherwise, with out-of-range values clamped.
    """
    use_small_batches(embeddings.sparkSession)
    vector = col("embedding").cast("array<double>")
    max_abs = greatest(array_max(vector), -array_min(vector), lit(0.0))
    # The NaN check returns null for a vector with a null element, so those rows are dropped too.
    finite_df = embeddings.filter(
        ~array_contains(vector, math.nan) & (max_abs < math.inf)
    )
    width, global_max_abs = (
        n or 0 for n in finite_df.agg(F.max(size(vector)), F.max(max_abs)).first()
    )
    dtype = np.dtype("<i2" if global_max_abs * steps < 2**15 else "<i8")

    def quantize_batch(vectors: pa.Array) -> pa.Array:
        x = _floor_quantize(np.asarray(pc.list_flatten(vectors)), steps).astype(dtype)
        return _trim_trailing_zeros(x, pc.list_value_length(vectors).to_numpy())

    packed = arrow_udf(quantize_batch, "binary")(vector).alias("vector")
    return PackedVectors(
        materialise_as_parquet(finite_df.select("vec_id", packed)), dtype, width
    )


@dataclass(frozen=True)
class ExactMean:
    """The exact mean of `n` quantized vectors, represented as `wholes + remainders / n`."""

    n: int
    wholes: np.ndarray
    remainders: np.ndarray

    @classmethod
    def of(cls, vectors: PackedVectors) -> ExactMean:
        """Compute the mean by counting and summing the vectors in a single pass."""
        shifts = range(0, 8 * vectors.entry.itemsize, _LIMB_BITS)

        def count_and_sum_limbs(x: np.ndarray) -> np.ndarray:
            low_limbs = [(x >> shift) % 2**_LIMB_BITS for shift in shifts[:-1]]
            return np.append(
                len(x), np.hstack([*low_limbs, x >> shifts[-1]]).sum(0, dtype=np.int64)
            )

        totals = vectors.sum(
            count_and_sum_limbs, 1 + len(shifts) * vectors.width, "long"
        ).astype(object)
        n = totals[0]
        limb_sums = totals[1:].reshape(len(shifts), vectors.width)
        sums = sum(limb_sum << shift for limb_sum, shift in zip(limb_sums, shifts))
        return cls(
            n, (sums // max(n, 1)).astype(np.int64), (sums % max(n, 1)).astype(np.int64)
        )

    def rounded(self) -> np.ndarray:
        """Return the mean in double precision."""
        return self.wholes + self.remainders / max(self.n, 1)

    def scaled_deviations(self, x: np.ndarray) -> pa.Array:
        """Return each vector's squared distance from the mean times n**2, or null on int64 overflow."""
        deviations = (((x - self.wholes) * self.n - self.remainders) ** 2).sum(axis=1)
        # The integer result is exact modulo 2**64, so use a floating-point estimate to detect overflow.
        abs_diffs = (np.maximum(x, self.wholes) - np.minimum(x, self.wholes)).view(
            np.uint64
        )
        approx_diffs = (
            abs_diffs * np.where(x < self.wholes, -1.0, 1.0) * self.n - self.remainders
        )
        return pa.array(
            deviations,
            mask=(deviations < 0) | ((approx_diffs**2).sum(axis=1) > 1.5 * 2**63),
        )


def whiten_quantized_embeddings(
    embeddings: DataFrame, n_components: int = 4, steps: int = STEPS_PER_UNIT
) -> DataFrame:
    """Quantize and whiten embeddings, fitting on distinct vectors so duplicates cannot bias the axes.

    Returns one row per `quantize_embeddings` row and 1-based `component`, with `vec_id`, the
    distinct vector count `n`, the `deviation` from `ExactMean.scaled_deviations`, the `whitened`
    coordinate, the `explained` variance ratio and the model's `identity_error`. IDs may be null or
    duplicated. The result is empty if there are fewer than two distinct vectors.
    """
    quantized = quantize_embeddings(embeddings, steps)
    dtype, width = quantized.entry, quantized.width
    distinct_vectors = PackedVectors(
        materialise_as_parquet(quantized.table.select("vector").distinct()),
        dtype,
        width,
    )
    mean = ExactMean.of(distinct_vectors)
    model = WhiteningModel.of(
        CentredMatrix(distinct_vectors, mean.n, mean.rounded()), n_components
    )
    project = model.projection()

    def project_batch(packed: pa.Array) -> pa.Array:
        blocks = (
            {"deviation": mean.scaled_deviations(x), "coordinates": project(x)}
            for x in iter_matrix_blocks(packed, width, dtype)
        )
        return pa.concat_arrays(
            [pa.record_batch(block).to_struct_array() for block in blocks]
        )

    projected_df = quantized.table.select(
        "vec_id", arrow_udf(project_batch, _PROJECTION_SCHEMA)("vector").alias("own")
    )
    component_index = col("place")
    return projected_df.select(
        "*", posexplode("own.coordinates").alias("place", "whitened")
    ).select(
        "vec_id",
        (component_index + 1).alias("component"),
        lit(model.n).cast("long").alias("n"),
        "own.deviation",
        "whitened",
        lit(model.explained.tolist())
        .cast("array<double>")[component_index]
        .alias("explained"),
        lit(model.identity_error).alias("identity_error"),
    )


def _floor_quantize(values: np.ndarray, steps: int) -> np.ndarray:
    limit = 2.0**63
    scaled = np.maximum(np.floor(np.clip(values, -limit, limit) * steps), -limit)
    in_range = scaled < limit
    return np.where(
        in_range, (scaled * in_range).astype(np.int64), np.iinfo(np.int64).max
    )


def _trim_trailing_zeros(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Split `values` into vectors of the given lengths and pack each as bytes without trailing zeros."""
    offsets = lengths_to_offsets(lengths)
    positions = np.arange(1, len(values) + 1)
    last_nonzero = np.append(0, np.maximum.accumulate(positions * (values != 0)))[
        offsets[1:]
    ]
    keep_mask = positions <= np.repeat(last_nonzero, lengths)
    return to_binary_array(
        values[keep_mask],
        lengths_to_offsets(np.maximum(last_nonzero - offsets[:-1], 0)),
    )
