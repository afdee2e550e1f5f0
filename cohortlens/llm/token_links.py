"""Laying two encodings of the same bytes side by side, for use inside tasks."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cohortlens.llm.tokenizer_pair import VocabularyMapping
from cohortlens.llm.words import to_binary_array, content, lengths_to_offsets

# A pair of ids is one number: that of A above this many bits, and that of B in them.
PAIR_BITS = 32
_BLOCK_BYTES = 1 << 18
# What follows an id: another of its side, the other side, the next group, or the end of the text.
_SEPARATORS = (",", "|", ";", "")


class TokenLinks:
    """The overlapping tokens of some texts, from their packed ids `a` and `b`.

    Between two neighbouring places where any token ends lies exactly one token of each side, so
    there is one link for each such place. Those of text i are numbered `bounds[i]:bounds[i + 1]`.
    A place where both sides end also ends a group.
    """

    def __init__(self, rows: pa.RecordBatch, vocabularies: VocabularyMapping):
        self.rows, self._twin = rows, vocabularies.twin
        id_type = vocabularies.id_type
        (self.a, self.a_bounds), (self.b, self.b_bounds) = (
            (data.view(id_type).astype(np.intp), offsets // id_type.itemsize)
            for data, offsets in (content(rows["a"]), content(rows["b"]))
        )
        a_ends = lengths_to_offsets(vocabularies.a_lengths[self.a])
        ending = np.zeros(a_ends[-1] + 1, np.uint8)
        ending[np.cumsum(vocabularies.b_lengths[self.b])] = 2
        ending[a_ends[1:]] += 1
        self.ends = np.flatnonzero(ending != 0)
        self.text_starts = a_ends[self.a_bounds]
        self.bounds = np.searchsorted(self.ends, self.text_starts, "right")
        sides = ending[self.ends]
        self.ends_group = sides == 3
        # The tokens of each side that end before a link; the last item counts them all.
        self._a_before = lengths_to_offsets(sides & 1)
        self._b_before = lengths_to_offsets(sides >> 1)
        self.a_ids, self.b_ids = (
            self.a[self._a_before[:-1]],
            self.b[self._b_before[:-1]],
        )

    @classmethod
    def in_blocks(
        cls, rows: pa.RecordBatch, vocabularies: VocabularyMapping
    ) -> Iterator[TokenLinks]:
        """The links of whole texts, a bounded number at a time."""
        block = (
            lengths_to_offsets(pc.binary_length(rows["a"]).to_numpy())[:-1]
            // _BLOCK_BYTES
        )
        for first, end in pairwise(
            [*np.flatnonzero(np.diff(block, prepend=-1)), rows.num_rows]
        ):
            yield cls(rows.slice(first, end - first), vocabularies)

    @cached_property
    def irregular(self) -> np.ndarray:
        """The numbers of the links whose two tokens are not twins."""
        return np.flatnonzero(self._twin[self.a_ids] != self.b_ids)

    def irregular_pairs(self) -> np.ndarray:
        """The pair of ids of each irregular link."""
        return self.a_ids[self.irregular] << PAIR_BITS | self.b_ids[self.irregular]

    def twin_counts(self) -> np.ndarray:
        """How often each id of A is linked with its twin."""
        every, others = (
            np.bincount(ids, minlength=len(self._twin))
            for ids in (self.a_ids, self.a_ids[self.irregular])
        )
        return every - others

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """The sum of a value of each link over each text."""
        return np.diff(lengths_to_offsets(values)[self.bounds])

    def group_offsets(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where the groups lie among the tokens of A, among those of B, and in the bytes."""
        after = np.concatenate([[0], np.flatnonzero(self.ends_group) + 1])
        return (
            self._a_before[after],
            self._b_before[after],
            np.append(0, self.ends)[after],
        )


class GroupSerializer:
    """Writes the groups of a text as `a1,a2|b1;a3|b2,b3`, with the ids in decimal."""

    def __init__(self, vocabularies: VocabularyMapping):
        n_ids = max(len(vocabularies.a_lengths), len(vocabularies.b_lengths))
        digits = pa.array(np.repeat(np.arange(n_ids), len(_SEPARATORS))).cast(
            pa.string()
        )
        self._items = pc.binary_join_element_wise(
            digits, pa.array(_SEPARATORS * n_ids), ""
        )

    def written(self, links: TokenLinks) -> pa.Array:
        """The groups of each text."""
        a_offsets, b_offsets, _ = links.group_offsets()
        a_items = links.a * len(_SEPARATORS)
        b_items = links.b * len(_SEPARATORS)
        a_items[a_offsets[1:] - 1] += _SEPARATORS.index("|")
        b_items[b_offsets[1:] - 1] += _SEPARATORS.index(";")
        b_items[np.unique(links.b_bounds)[1:] - 1] += _SEPARATORS.index(
            ""
        ) - _SEPARATORS.index(";")
        # The side changes where a group's ids of A end, and where the group does.
        changes = np.zeros(len(a_items) + len(b_items) + 1, bool)
        changes[a_offsets[1:] + b_offsets[:-1]] = changes[a_offsets + b_offsets] = True
        is_a = np.logical_xor.accumulate(changes[:-1])
        items = np.empty(len(is_a), np.intp)
        items[np.flatnonzero(is_a)], items[np.flatnonzero(~is_a)] = a_items, b_items
        text, places = content(self._items.take(items))
        return to_binary_array(text, places[links.a_bounds + links.b_bounds])

    def digests(self, links: TokenLinks) -> list[str]:
        """The SHA-256 of each text's groups in hexadecimal, or nothing if it has none."""
        written = self.written(links).to_pylist()
        return [
            hashlib.sha256(groups).hexdigest() if groups else "" for groups in written
        ]
