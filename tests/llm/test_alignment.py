"""Test token alignment against a reference that encodes full texts and compares byte ranges."""

from __future__ import annotations

import hashlib
import os
import random
from bisect import bisect_left, bisect_right
from collections import Counter
from functools import cache
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cohortlens.llm.alignment import TokenAlignment
from cohortlens.llm.frames import BROADCAST_ROWS_SETTING, DEFAULT_BROADCAST_ROWS
from cohortlens.llm.jobs import ALIGNED_TOKENIZER_FILES, tokenizer_alignment
from cohortlens.llm.tokenizer_pair import TokenizerPair
from tests.llm.rows import (
    documents,
    generate_words,
    collect_sorted,
    with_conflicting_columns,
)


def files() -> list[str]:
    return [
        os.path.join(os.environ["TOKENIZER_DIR"], name)
        for name in ALIGNED_TOKENIZER_FILES
    ]


@cache
def tokenizers() -> tuple:
    a_tokenizer = Tokenizer.from_file(files()[0])
    b_tokenizer = SentencePieceProcessor(model_file=files()[1])
    a_tokenizer.encode_special_tokens = True
    return a_tokenizer, b_tokenizer


def encode_with_offsets(text: str | None) -> list[tuple[list[int], list[int]]]:
    """Return the token IDs and their end byte offsets for each tokenizer."""
    if not text or "▁" in text:
        return [([], []), ([], [])]
    a_tokenizer, b_tokenizer = tokenizers()
    a_encoding = a_tokenizer.encode(f" {text}", add_special_tokens=False)
    b_ids = b_tokenizer.encode(text)
    b_lengths = (
        (
            1
            if b_tokenizer.is_byte(i)
            else len(b_tokenizer.id_to_piece(i).replace("▁", " ").encode())
        )
        for i in b_ids
    )
    a_ends = list(accumulate(map(len, a_encoding.tokens)))
    b_ends = list(accumulate(b_lengths))
    assert a_ends[-1] == b_ends[-1] == len(text.encode()) + 1
    return [(a_encoding.ids, a_ends), (b_ids, b_ends)]


def align_tokens(text: str | None) -> tuple[list, list]:
    """Return the ID pairs of overlapping tokens, and groups as (start, end, a_ids, b_ids)."""
    encodings = (a_ids, a_ends), (b_ids, b_ends) = encode_with_offsets(text)
    links = [
        (a_id, b_id)
        for a_id, (start, end) in zip(a_ids, pairwise([0, *a_ends]))
        for b_id in b_ids[bisect_right(b_ends, start) : bisect_left(b_ends, end) + 1]
    ]
    groups = [
        (
            start,
            end,
            *(
                ids[bisect_right(ends, start) : bisect_right(ends, end)]
                for ids, ends in encodings
            ),
        )
        for start, end in pairwise([0, *sorted({*a_ends} & {*b_ends})])
    ]
    return links, groups


def brute_force_alignment(rows: list[tuple]) -> list[tuple]:
    alignments = [align_tokens(text) for _, text in rows]
    counts = Counter(link for links, _ in alignments for link in links)
    max_counts = Counter()
    for (_, b_id), count in counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    results = []
    for (doc_id, _), (links, groups) in zip(rows, alignments):
        serialised = ";".join(
            "|".join(",".join(map(str, ids)) for ids in g[2:]) for g in groups
        )
        results.append(
            (
                doc_id,
                *(sum(len(group[side]) for group in groups) for side in (2, 3)),
                len(groups),
                len(links),
                sum(counts[link] == max_counts[link[1]] for link in links),
                sum(counts[link] for link in links),
                serialised and hashlib.sha256(serialised.encode()).hexdigest(),
            )
        )
    return sorted(results, key=repr)


def test_cached_word_encoding_matches_full_text_encoding():
    pair = TokenizerPair(*(Path(file).read_bytes() for file in files()))
    rng = random.Random(8)
    assert pair.by_word
    alphabet = [
        *" " * 12,
        *"aest.'1\n\t\r\0\x1c\x7f",
        *"\x85\xa0\u1680\u2003\u3000\ufeff\u0301",
        *"éя漢😀",
        "'s",
        " the",
        "<|endoftext|>",
        "<s>",
        "<0x41>",
    ]
    for _ in range(3):
        texts = [
            "".join(rng.choices(alphabet, k=rng.randint(0, 14))) for _ in range(3000)
        ]
        texts += [None, "a ▁ b", " "]
        (encodings,) = pair.encode(pa.array(texts))
        for text, *packed_ids in zip(
            texts, *(encoding.to_pylist() for encoding in encodings)
        ):
            assert [np.frombuffer(ids, "<u2").tolist() for ids in packed_ids] == [
                ids for ids, _ in encode_with_offsets(text)
            ], text
    identical_pairs = [
        (a, b) for a, b in enumerate(pair.vocabularies.twin.tolist()) if b >= 0
    ]
    assert all(pair.a_bytes[a] == pair.b_bytes[b] for a, b in identical_pairs)
    assert len(identical_pairs) == len({*pair.a_bytes} & {*pair.b_bytes})


def test_corpus_alignment_matches_brute_force(spark, shared_tables):
    data_dir = shared_tables("sf0.001")
    rows = (
        spark.read.parquet(f"{data_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    assert collect_sorted(
        tokenizer_alignment(spark, data_dir)
    ) == brute_force_alignment(rows)


def test_links_groups_and_tied_best_links_match_reference(spark):
    rows = [
        (1, "The cat's 2024 naïveté 😀"),
        (2, None),
        (3, "the cat  sat\n\n"),
        (4, "7"),
    ]
    alignment = TokenAlignment(documents(spark, rows), *files())
    counts = Counter(link for _, text in rows for link in align_tokens(text)[0])
    links = alignment.links().collect()
    assert {(r.a_id, r.b_id): r["count"] for r in links} == counts and len(
        links
    ) == len(counts)
    assert {row.is_twin for row in links} == {True, False}
    max_counts = {b_id: count for (_, b_id), count in reversed(counts.most_common())}
    best_links = {
        link for link, count in counts.items() if count == max_counts[link[1]]
    }
    assert len(best_links) > len({b_id for _, b_id in best_links})
    assert {
        (row.a_id, row.b_id) for row in alignment.best_links().collect()
    } == best_links
    expected = [
        (doc_id, *group) for doc_id, text in rows for group in align_tokens(text)[1]
    ]
    assert collect_sorted(alignment.groups()) == sorted(expected, key=repr)


@pytest.mark.parametrize("broadcast_rows", [DEFAULT_BROADCAST_ROWS, 300, 0])
def test_handles_edge_case_rows_at_any_broadcast_threshold(
    spark, configure, broadcast_rows
):
    configure({BROADCAST_ROWS_SETTING: broadcast_rows})
    rows = [
        (1, None),
        (2, ""),
        (3, " "),
        (4, "mark ▁ inside"),
        (5, "a<|endoftext|></s>"),
        (6, "twice été"),
        (6, "twice été"),
        (None, "no id"),
        (7, " ".join(generate_words(1, 50_000))),
        (8, "a" * 5001 + "=" * 777),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    assert collect_sorted(
        TokenAlignment(docs_df, *files()).by_document()
    ) == brute_force_alignment(rows)


def test_empty_input_and_invalid_utf8_produce_no_tokens(spark):
    assert TokenAlignment(documents(spark, []), *files()).by_document().count() == 0
    # Synthetic byte sequence that is not valid UTF-8.
    alignment = TokenAlignment(
        spark.sql("SELECT 1L doc_id, CAST(X'61FF' AS string) text"), *files()
    )
    assert collect_sorted(alignment.by_document()) == [(1, 0, 0, 0, 0, 0, 0, "")]
    assert alignment.links().count() == alignment.groups().count() == 0
