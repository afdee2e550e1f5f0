"""Shingle sets and their fast similarity sketches, for use inside tasks.

The sketch is that of Dahlgaard, Knudsen and Thorup, "Fast Similarity Sketching" (2017). Two sets
agree in a coordinate with the chance of their Jaccard similarity, as in MinHash, and the number of
agreements obeys the same Chernoff bounds, but a set of n shingles costs O(n + t log t), not O(n t).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from cohortlens.llm.words import (
    WordBlock,
    mix64,
    generate_odd_multipliers,
    lengths_to_offsets,
    hash_ngrams,
    iter_text_blocks,
)

PARITY_WORDS = 16

_EMPTY_BIN = np.iinfo(np.uint64).max
_ROUND_SHIFT = np.uint64(48)


def iter_shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its runs of `shingle_words` words.

    A text with fewer words has its whole sequence as one shingle, and one with none has no shingle.
    """
    for block in iter_text_blocks(texts):
        words = WordBlock.between_spaces(block)
        hashes = words.hashes()
        runs = hash_ngrams(hashes, shingle_words)
        for first, count in zip(words.bounds.tolist(), words.counts().tolist()):
            if count >= shingle_words:
                own = np.sort(runs[first : first + count - shingle_words + 1])
                yield own[np.concatenate([[True], own[1:] != own[:-1]])]
            else:
                yield hash_ngrams(hashes[first : first + count], max(count, 1))


class MinHashSketcher:
    """Sketches of `size` coordinates.

    In each of the first `size` rounds every shingle is hashed to a bin, and a bin keeps the
    smallest value of the earliest round that reaches it. In round `size + j` all shingles go to bin
    j, so even a set of one shingle fills every coordinate. Rounds stop as soon as all are filled.
    """

    def __init__(self, size: int):
        self.size = size
        self._salts = generate_odd_multipliers(2 * size, seed=1)[:, None]
        self._rounds = np.arange(2 * size, dtype=np.uint64)[:, None]

    def sketch(self, shingles: np.ndarray) -> np.ndarray:
        """The sketch of a set that is not empty."""
        size = np.uint64(self.size)
        sketch = np.full(self.size, _EMPTY_BIN)
        # About this many rounds fill all bins; doing a later one too early changes nothing.
        step = -(-7 * self.size // len(shingles))
        for first in range(0, 2 * self.size, step):
            rounds = self._rounds[first : first + step]
            hashed = mix64(shingles ^ self._salts[first : first + step])
            bins = (hashed & np.uint64(0xFFFFFFFF)) * size >> np.uint64(32)
            if first + step > self.size:
                bins = np.where(rounds < size, bins, rounds - size)
            values = rounds << _ROUND_SHIFT | hashed >> np.uint64(16)
            np.minimum.at(sketch, bins.view(np.int64).ravel(), values.ravel())
            if sketch.max() != _EMPTY_BIN:
                break
        return sketch


def compute_signatures(
    texts: pa.Array, shingle_words: int, bands: int, rows: int
) -> pa.StructArray:
    """Per text: its set's `size` and 128-bit `fingerprint`, and a bucket for each of the bands."""
    sketcher = MinHashSketcher(bands * rows)
    sizes = np.zeros(len(texts), np.int64)
    prints = np.zeros((len(texts), 2), np.uint64)
    buckets = np.zeros((len(texts), bands), np.uint64)
    factors = generate_odd_multipliers(bands * rows, seed=2).reshape(bands, rows)
    for index, shingles in enumerate(iter_shingle_sets(texts, shingle_words)):
        if len(shingles):
            sizes[index], prints[index] = len(shingles), (
                shingles.sum(),
                mix64(shingles).sum(),
            )
            buckets[index] = (
                sketcher.sketch(shingles).reshape(bands, rows) * factors
            ).sum(axis=1)
    fingerprints = pa.array([row.tobytes() for row in prints], pa.binary())
    return pa.StructArray.from_arrays(
        [pa.array(sizes), fingerprints, _to_int64_list_array(list(buckets))],
        ["size", "fingerprint", "buckets"],
    )


def compute_shingle_lists(texts: pa.Array, shingle_words: int) -> pa.ListArray:
    """The shingle sets as lists of signed integers."""
    return _to_int64_list_array(list(iter_shingle_sets(texts, shingle_words)))


def parities(sets: pa.Array) -> pa.Array:
    """For each set, whether each of 1,024 bins holds an odd number of its shingles, as bits.

    Where two sets' bits differ, the bin has a shingle that only one of them holds. So the number of
    differing bits is a lower bound on the number of shingles that they do not share.
    """
    shingles = np.asarray(sets.flatten())
    owners = np.asarray(sets.value_parent_indices())
    bits = np.zeros((len(sets), PARITY_WORDS), np.int64)
    np.bitwise_xor.at(
        bits, (owners, (shingles >> 6) % PARITY_WORDS), 1 << (shingles & 63)
    )
    return _to_int64_list_array(list(bits.view(np.uint64)))


def _to_int64_list_array(lists: list[np.ndarray]) -> pa.ListArray:
    offsets = lengths_to_offsets(
        np.array([len(items) for items in lists], np.int64)
    ).astype(np.int32)
    values = np.concatenate([np.zeros(0, np.uint64), *lists]).view(np.int64)
    return pa.ListArray.from_arrays(offsets, values)
