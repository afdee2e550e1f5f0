"""Splitting and hashing the words of many texts at once, for use inside tasks.

Words are compared by 64-bit hashes of their bytes. Two given words collide with a chance of 2^-64.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 19
SPACE = ord(" ")
WHITE_SPACE = " \t\n\v\f\r"
# Latin-1 signs, general punctuation and spaces, CJK punctuation and its full-width forms.
UNICODE_PUNCTUATION_PATTERN = (
    r"[\x{00A0}-\x{00BF}\x{2000}-\x{206F}\x{3000}-\x{303F}"
    r"\x{FF01}-\x{FF0F}\x{FF1A}-\x{FF20}\x{FF3B}-\x{FF40}\x{FF5B}-\x{FF65}]"
)
# The scripts that are written without spaces between words.
UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}]"
)

_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers one to one, by the SplitMix64 finaliser."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def generate_odd_multipliers(count: int, seed: int = 0) -> np.ndarray:
    """Fixed, random-looking odd multipliers."""
    return (
        mix64(
            (np.arange(count, dtype=np.uint64) + np.uint64(1 + (seed << 32)))
            * _GOLDEN_GAMMA
        )
        | 1
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive runs of these lengths start, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of all ranges `start .. start + length - 1`, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def content(items: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all strings or binaries in a row, and the offsets of the items in them."""
    items = items.cast(pa.binary())
    _, offsets, data = items.buffers()
    offsets = np.frombuffer(offsets, np.int32)[
        items.offset : items.offset + len(items) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of `content`, for an array of any numbers with offsets counted in those."""
    places = pa.py_buffer((offsets * data.itemsize).astype(np.int32))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, places, pa.py_buffer(data)]
    )


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """A view in which item i is the little-endian integer in bytes i to i + 7."""
    return np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))


def iter_text_blocks(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.Array]:
    """Whole texts in slices of about `block_bytes`, which bounds working memory. Null is empty."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy()
    block = lengths_to_offsets(sizes + 1)[:-1] // block_bytes
    for first, end in pairwise(
        [*np.flatnonzero(np.diff(block, prepend=-1)), len(texts)]
    ):
        yield pc.fill_null(texts.slice(first, end - first), "").cast(pa.string())
    # Arrow would otherwise keep what the blocks used for as long as the worker lives.
    pa.default_memory_pool().release_unused()


def _build_normalization_table(separators: str) -> bytes:
    """A byte table that lowers A to Z and turns the separators into spaces."""
    return bytes.maketrans(
        (string.ascii_uppercase + separators).encode(),
        (string.ascii_lowercase + " " * len(separators)).encode(),
    )


class WordBlock:
    """The words of a block of texts: those of text i are numbered `bounds[i]:bounds[i + 1]`."""

    def __init__(self, texts: pa.Array, separators: str):
        spaced = pc.binary_join_element_wise("", texts, " ")
        offsets = np.frombuffer(spaced.buffers()[1], np.int32, len(spaced) + 1)
        content = spaced.buffers()[2].to_pybytes()[: offsets[-1]]
        self.data = np.frombuffer(
            content.translate(_build_normalization_table(separators)) + b" " * 8,
            np.uint8,
        )
        inside = self.data != SPACE
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        self.starts = edges[0::2]
        self.lengths = edges[1::2] - self.starts
        self.bounds = np.searchsorted(self.starts, offsets)

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> WordBlock:
        """Runs of anything but ASCII white space, with A to Z lowered."""
        return cls(texts, WHITE_SPACE)

    @classmethod
    def without_punctuation(cls, texts: pa.Array) -> WordBlock:
        """Runs of anything but white space and punctuation, in lower case in every script.

        In a script without spaces, each character is a word.
        """
        apart = f"{UNICODE_PUNCTUATION_PATTERN}|({UNSPACED_SCRIPT_PATTERN})"
        plain = pc.replace_substring_regex(pc.utf8_lower(texts), apart, r" \1 ")
        return cls(plain, WHITE_SPACE + string.punctuation)

    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """The text that each word is in."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def heads(self, size: int = 8) -> np.ndarray:
        """The first `size` bytes of each word, eight at most, as an integer."""
        return (
            sliding_uint64_view(self.data)[self.starts]
            & _LOW_BYTE_MASKS[np.minimum(self.lengths, size)]
        )

    def hashes(self) -> np.ndarray:
        """The hash of each whole word."""
        hashes = mix64(self.heads()) + self.lengths.astype(np.uint64) * _GOLDEN_GAMMA
        longer = np.flatnonzero(self.lengths > 8)
        if len(longer):
            lanes = (self.lengths[longer] - 1) // 8
            word = np.repeat(longer, lanes)
            skipped = 8 * concat_ranges(np.ones_like(lanes), lanes)
            content = sliding_uint64_view(self.data)[self.starts[word] + skipped]
            content &= _LOW_BYTE_MASKS[np.minimum(self.lengths[word] - skipped, 8)]
            placed = mix64(mix64(content) + skipped.astype(np.uint64) * _GOLDEN_GAMMA)
            hashes[longer] += np.add.reduceat(placed, lengths_to_offsets(lanes)[:-1])
        return mix64(hashes)


def hash_ngrams(hashes: np.ndarray, length: int) -> np.ndarray:
    """The hash of every run of `length` consecutive word hashes."""
    count = max(len(hashes) - length + 1, 0)
    total = np.zeros(count, np.uint64)
    for place, factor in enumerate(generate_odd_multipliers(length)):
        total += hashes[place : place + count] * factor
    return mix64(total)
