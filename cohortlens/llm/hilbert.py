"""NumPy implementation of shifted Hilbert curves over random projections of unit vectors."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

N_AXES = 16
BITS_PER_AXIS = 12
# A sort key concatenates the vector's dimension count, Hilbert index and ID.
KEY_TYPE = np.dtype(f"S{4 + N_AXES * BITS_PER_AXIS // 8 + 8}")


def compute_hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each column of integer coordinates, as bytes.

    Follows Skilling, "Programming the Hilbert curve" (2004): undo each level's rotations and
    reflections from the top down, Gray-code the result and interleave its bits.
    """
    x = cells.astype(np.uint16)
    for level in range(bits - 1, 0, -1):
        low_bits_mask = np.uint16((1 << level) - 1)
        for axis in range(len(x)):
            invert_mask = (x[axis] >> level & 1) * low_bits_mask
            swap_mask = (x[0] ^ x[axis]) & (low_bits_mask ^ invert_mask)
            x[0] ^= invert_mask ^ swap_mask
            x[axis] ^= swap_mask
    x = np.bitwise_xor.accumulate(x, axis=0)
    flip_mask = np.zeros_like(x[-1])
    for level in range(bits - 1, 0, -1):
        flip_mask ^= (x[-1] >> level & 1) * np.uint16((1 << level) - 1)
    x ^= flip_mask
    interleaved_bits = np.concatenate(
        [(x >> level & 1).astype(np.uint8) for level in range(bits - 1, -1, -1)]
    )
    return np.ascontiguousarray(np.packbits(interleaved_bits, axis=0).T)


@dataclass(frozen=True)
class HilbertCurve:
    """Orders vectors along a Hilbert curve through a shifted, low-dimensional random projection."""

    projection: np.ndarray
    centre: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, seed: int) -> HilbertCurve:
        """Draw random orthogonal axes and a shift, scaled to a unit-vector sample's standard deviation."""
        rng = np.random.default_rng(seed)
        dimensions = sample.shape[1]
        axes = np.linalg.qr(rng.normal(size=(max(dimensions, N_AXES), N_AXES)))[0][
            :dimensions
        ]
        projection = axes / np.maximum((sample @ axes).std(axis=0), 1e-9)
        return cls(
            projection,
            np.median(sample @ projection, axis=0) + rng.uniform(-0.3, 0.3, N_AXES),
        )

    def keys(self, unit_vectors: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Return binary sort keys in Hilbert order, breaking ties within a grid cell by ID."""
        # A sigmoid maps roughly normal coordinates to a near-uniform distribution over the grid.
        uniform_coords = 0.5 + 0.5 * np.tanh(
            0.85 * (unit_vectors @ self.projection - self.centre)
        )
        cells = np.minimum(uniform_coords * 2**BITS_PER_AXIS, 2**BITS_PER_AXIS - 1).T
        sortable_ids = (ids.view(np.uint64) ^ np.uint64(1 << 63)).astype(">u8")
        dimension_bytes = np.full((len(ids), 1), unit_vectors.shape[1], ">u4").view(
            "u1"
        )
        hilbert_keys = compute_hilbert_keys(np.ascontiguousarray(cells), BITS_PER_AXIS)
        return (
            np.hstack([dimension_bytes, hilbert_keys, sortable_ids[:, None].view("u1")])
            .view(KEY_TYPE)
            .ravel()
        )
