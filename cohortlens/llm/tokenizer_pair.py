"""Encode texts with two tokenizers whose tokens map to bytes, for use inside Spark tasks."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from cohortlens.llm.words import (
    SPACE,
    to_binary_array,
    content,
    lengths_to_offsets,
    iter_text_blocks,
)

BLOCK_BYTES = 2_200_000
MAX_CACHE_BYTES = 48 * 2**20
SPACE_MARKER = "▁"

# Byte-level vocabularies map these bytes to themselves, and the rest to code points from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# True for bytes that cannot start a UTF-8 whitespace character.
_IS_WORD_START = (np.arange(256) > SPACE) & ~np.isin(
    np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3]
)
_PROBE_TEXT = "One  two,\tthree's\n\n4 été (five) \u00a0 ﬁ ｘ e\u0301\r\n漢字 😀   six "


@dataclass(frozen=True)
class VocabularyMapping:
    """Token byte lengths for A and B. `twin` maps each A id to the byte-identical B id, or -1."""

    a_lengths: np.ndarray
    b_lengths: np.ndarray
    twin: np.ndarray

    @property
    def id_type(self) -> np.dtype:
        """The narrowest dtype that fits the token ids of both vocabularies."""
        return np.dtype(
            "<u2" if max(len(self.a_lengths), len(self.b_lengths)) <= 2**16 else "<u4"
        )


class TokenizerPair:
    """Wraps a byte-level `tokenizers` model (A) and a SentencePiece model with byte fallback (B).

    B prepends a space to each text, so one is added for A too. Special token strings are treated as
    plain text. If neither tokenizer merges across the space before a word, each word is encoded once
    and cached, which is several times faster and produces the same ids.
    """

    def __init__(self, serialised_a: bytes, serialised_b: bytes):
        # Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._a = Tokenizer.from_buffer(serialised_a)
        self._a.no_truncation()
        self._a.no_padding()
        self._a.encode_special_tokens = True
        self._b = SentencePieceProcessor(model_proto=serialised_b)
        self.a_bytes, self.b_bytes = _get_byte_level_tokens(
            self._a
        ), _get_sentencepiece_tokens(self._b)
        # Some bytes have two ids in B, which uses the byte fallback only if no regular piece exists.
        ids_by_priority = sorted(
            range(len(self.b_bytes)), key=lambda i: not self._b.is_byte(i)
        )
        b_token_to_id = {self.b_bytes[i]: i for i in ids_by_priority if self.b_bytes[i]}
        self._spellings = [
            pa.array(vocab, pa.binary()) for vocab in (self.a_bytes, self.b_bytes)
        ]
        self.vocabularies = VocabularyMapping(
            *(pc.binary_length(vocab).to_numpy() for vocab in self._spellings),
            np.array(
                [b_token_to_id.get(token, -1) for token in self.a_bytes], np.int32
            ),
        )
        self._known = self._encode_anew(pa.array([], pa.binary()))
        self.by_word = self._keeps_words_apart()

    def encode(self, texts: pa.Array) -> Iterator[list[pa.Array]]:
        """Yield the token ids from A and B for each block of texts, packed as `id_type`.

        A text has no ids if it is null or empty, or fails to round-trip through either tokenizer.
        """
        for block in iter_text_blocks(texts, BLOCK_BYTES):
            prefixed = pc.binary_join_element_wise("", block, " ")
            data, offsets = content(pc.if_else(pc.equal(block, ""), "", prefixed))
            is_boundary = np.zeros(len(data) + 1, bool)
            if self.by_word:
                is_boundary[1:-2] = (
                    (data[1:-1] == SPACE)
                    & (data[:-2] != SPACE)
                    & _IS_WORD_START[data[2:]]
                )
            is_boundary[offsets] = True
            word_offsets = np.flatnonzero(is_boundary)
            encoded, bounds = self._encode_words(
                to_binary_array(data, word_offsets)
            ), word_offsets.searchsorted(offsets)
            cumulative_mismatches = lengths_to_offsets(np.asarray(encoded["misspelt"]))[
                bounds
            ]
            yield [
                pc.if_else(
                    np.diff(cumulative_mismatches) > 0,
                    b"",
                    to_binary_array(packed, byte_offsets[bounds]),
                )
                for packed, byte_offsets in (content(encoded[side]) for side in "ab")
            ]

    def _encode_words(self, words: pa.Array) -> pa.RecordBatch:
        dict_encoded = words.dictionary_encode()
        distinct_words = dict_encoded.dictionary
        # Build the hash table on the smaller side and probe it with the large word cache.
        match_indices = pc.index_in(self._known["word"], value_set=distinct_words)
        hit_indices = match_indices.drop_null().to_numpy()
        is_new = np.ones(len(distinct_words), bool)
        is_new[hit_indices] = False
        new_entries = self._encode_anew(distinct_words.filter(is_new))
        entries = pa.concat_batches(
            [self._known.filter(match_indices.is_valid()), new_entries]
        )
        if self._known.nbytes + new_entries.nbytes <= MAX_CACHE_BYTES:
            self._known = pa.concat_batches([self._known, new_entries])
        entry_indices = np.empty(len(distinct_words), np.int32)
        entry_indices[np.concatenate([hit_indices, np.flatnonzero(is_new)])] = (
            np.arange(len(distinct_words))
        )
        return entries.drop_columns("word").take(
            entry_indices[dict_encoded.indices.to_numpy()]
        )

    def _encode_anew(self, words: pa.Array) -> pa.RecordBatch:
        """Encode each space-prefixed `word` to ids `a` and `b`; `misspelt` flags failed round trips."""
        texts = words.cast(pa.string()).to_pylist()
        a_ids = [
            encoding.ids
            for start in range(0, len(texts), 512)
            for encoding in self._a.encode_batch_fast(
                texts[start : start + 512], False, False
            )
        ]
        b_ids = self._b.encode([text[1:] for text in texts], num_threads=1)
        columns = {"word": words}
        is_mismatch = np.zeros(len(words), bool)
        for side, id_lists, vocab in zip("ab", (a_ids, b_ids), self._spellings):
            ids = pa.array(id_lists, pa.list_(pa.int32()))
            bounds, (decoded, byte_offsets) = ids.offsets.to_numpy(), content(
                vocab.take(ids.values)
            )
            is_mismatch |= np.asarray(
                pc.not_equal(to_binary_array(decoded, byte_offsets[bounds]), words)
            )
            columns[side] = to_binary_array(
                np.asarray(ids.values, self.vocabularies.id_type), bounds
            )
        return pa.record_batch({**columns, "misspelt": is_mismatch})

    def _keeps_words_apart(self) -> bool:
        pre_tokenizer = self._a.pre_tokenizer
        probe = self._encode_anew(pa.array([f" {_PROBE_TEXT}".encode()]))
        return (
            self._a.normalizer is None
            and isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and all(
                token.special for token in self._a.get_added_tokens_decoder().values()
            )
            and not any(re.search(b"[^ ] ", token) for token in self.b_bytes)
            and not probe["misspelt"][0].as_py()
        )


def _get_byte_level_tokens(tokenizer: Tokenizer) -> Sequence[bytes]:
    non_printable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
    code_point_to_byte = {
        0x100 + index: byte for index, byte in enumerate(non_printable)
    }
    added_tokens = tokenizer.get_added_tokens_decoder()
    return [
        (
            added_tokens[i].content.encode()
            if i in added_tokens
            else (tokenizer.id_to_token(i) or "")
            .translate(code_point_to_byte)
            .encode("latin-1")
        )
        for i in range(max(tokenizer.get_vocab().values()) + 1)
    ]


def _get_sentencepiece_tokens(model: SentencePieceProcessor) -> Sequence[bytes]:
    def decode_token(i: int) -> bytes:
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            return bytes([int(piece[1:-1], 16)])
        is_text = not (model.is_control(i) or model.is_unknown(i))
        return piece.replace(SPACE_MARKER, " ").encode() if is_text else b""

    return [decode_token(i) for i in range(model.get_piece_size())]
