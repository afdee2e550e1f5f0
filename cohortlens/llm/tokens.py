"""Batch tokenization of texts, for use inside Spark tasks."""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from cohortlens.llm.words import lengths_to_offsets, concat_ranges, iter_text_blocks

BLOCK_BYTES = 2_200_000
MAX_CACHED_WORDS = 800_000
_PROBE_TEXT = " One  two,\tthree's\n\n4 été\v(five)\f\rsix "
_LATIN_END = 0x250


class LatinWordFastPath:
    """Fast path for words of Latin letters with optional trailing periods or commas.

    Normalisation and pre-tokenization dominate a tokenizer's runtime, and these words can skip both:
    they are normalised with a per-character lookup table and passed directly to the model. The table
    is derived from the tokenizer, and the fast path is disabled unless probe words encode correctly.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        self._spelling = {
            code_point: pieces[0][1:-1]
            for code_point in range(_LATIN_END)
            if chr(code_point).isalpha()
            and len(pieces := self._pieces(f"a{chr(code_point)}a")) == 1
        }
        letters = "".join(map(chr, self._spelling))
        self._shape = re.compile(f"([{letters}]+)([.,]{{0,3}})" if letters else "(?!)")
        self._endings: dict[str, list[int]] = {}
        added_tokens = (
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        probes = [
            letters,
            *(f"{letter}b{letter}," for letter in letters),
            "a",
            "Word...",
        ]
        if any(set(token) <= {*letters, ".", ","} for token in added_tokens) or any(
            self.encode(word) != self._whole(word) for word in probes
        ):
            self._shape = re.compile("(?!)")

    def encode(self, word: str) -> list[int]:
        """Return the token ids of any word, falling back to the full tokenizer when needed."""
        if not (match := self._shape.fullmatch(word)):
            return self._whole(word)
        stem, suffix = match.groups()
        if suffix not in self._endings:
            self._endings[suffix] = self._whole(suffix)
        tokens = self._model.tokenize(stem.translate(self._spelling))
        return [token.id for token in tokens] + self._endings[suffix]

    def _whole(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _pieces(self, text: str) -> list[str]:
        normaliser = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = normaliser.normalize_str(text) if normaliser else text
        return (
            [piece for piece, _ in pre_tokenizer.pre_tokenize_str(text)]
            if pre_tokenizer
            else [text]
        )


class Encoder:
    """Encodes texts with a serialised `tokenizers` tokenizer, adding no special tokens.

    If the tokenizer drops whitespace, a text's ids are the concatenated ids of its words. Each word
    is then encoded once and cached, which is several times faster and produces the same ids.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = LatinWordFastPath(self._tokenizer)
        probe_ids = [
            token_id
            for word in _PROBE_TEXT.split()
            for token_id in self._words.encode(word)
        ]
        self._by_word = (
            probe_ids
            == self._tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        )
        self._known = pa.array([], pa.large_string())
        self._ids = np.zeros(0, np.uint32)
        self._lengths = np.zeros(0, np.int32)

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the token ids of each text. Null is treated as empty."""
        for block in iter_text_blocks(texts, BLOCK_BYTES):
            if self._by_word:
                ids, offsets = self._encode_words(block)
                yield from np.split(ids, offsets[1:-1])
            else:
                for text in block.to_pylist():
                    ids = self._tokenizer.encode(text, add_special_tokens=False).ids
                    yield np.array(ids, np.uint32)

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.values.dictionary_encode()
        distinct_words = words.dictionary.cast(pa.large_string())
        # Build the hash table on the smaller side and probe it with the large word cache.
        match_indices = pc.fill_null(
            pc.index_in(self._known, value_set=distinct_words), -1
        ).to_numpy()
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[match_indices[match_indices >= 0]] = np.flatnonzero(
            match_indices >= 0
        )
        is_new = cache_indices < 0
        cache_indices[is_new] = len(self._known) + np.arange(is_new.sum())
        new_words = distinct_words.filter(is_new)
        new_ids, new_lengths = array("I"), array("i")
        for token_ids in map(self._words.encode, new_words.to_pylist()):
            new_ids.extend(token_ids)
            new_lengths.append(len(token_ids))
        ids = np.concatenate([self._ids, np.asarray(new_ids)])
        lengths = np.concatenate([self._lengths, np.asarray(new_lengths)])
        if len(self._known) < MAX_CACHED_WORDS:
            self._known = pa.concat_arrays([self._known, new_words])
            self._ids, self._lengths = ids, lengths
        indices = words.indices.to_numpy()
        starts = lengths_to_offsets(lengths)[cache_indices][indices]
        counts = lengths[cache_indices][indices]
        return (
            ids[concat_ranges(starts, counts)],
            lengths_to_offsets(counts)[word_lists.offsets.to_numpy()],
        )


def broadcast_encoder(
    spark: SparkSession, tokenizer_file: str
) -> Callable[[pa.Array], Iterator[np.ndarray]]:
    """Broadcast the tokenizer and wrap `Encoder.encode` so executors need no access to the file."""
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    broadcast_state = spark.sparkContext.broadcast({"tokenizer": tokenizer_json})

    def encode(texts: pa.Array) -> Iterator[np.ndarray]:
        # Workers reuse broadcast values across tasks, so the encoder's word cache persists too.
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = Encoder(
                broadcast_state.value["tokenizer"]
            )
        return broadcast_state.value["encoder"].encode(texts)

    return encode
