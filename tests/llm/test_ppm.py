"""Tests for language model scores against reference PPM (explicit exclusion) and unigram models."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from cohortlens.llm.jobs import language_model_scores
from cohortlens.llm.ppm import LanguageModel
from tests.llm.rows import (
    documents,
    generate_words,
    with_conflicting_columns,
    split_words,
)


class ReferencePpm:
    def __init__(self, texts: list, order: int):
        self.order = order
        self.followers = defaultdict(Counter)
        for context, symbol in (step for text in texts for step in self.steps(text)):
            for start in range(order + 1):
                self.followers[context[start:]][symbol] += 1

    def steps(self, text: str | None) -> list[tuple[bytes, int]]:
        data = b"\xfe" * self.order + " ".join(split_words(text)).encode() + b"\xff"
        return [
            (data[i - self.order : i], data[i]) for i in range(self.order, len(data))
        ]

    def chance(self, context: bytes, symbol: int) -> float:
        escape_prob, excluded = 1.0, set()
        for start in range(self.order + 1):
            if symbol_counts := self.followers.get(context[start:]):
                total = sum(
                    n
                    for candidate, n in symbol_counts.items()
                    if candidate not in excluded
                ) + len(symbol_counts)
                if symbol in symbol_counts:
                    return escape_prob * symbol_counts[symbol] / total
                escape_prob *= len(symbol_counts) / total
                excluded |= set(symbol_counts)
        return escape_prob / (256 - len(excluded))

    def score(self, text: str | None) -> float:
        return sum(math.log10(self.chance(*step)) for step in self.steps(text))


def reference_word_scores(training_texts: list, text: str | None) -> tuple:
    counts = Counter(
        token
        for training_text in training_texts
        for token in [*split_words(training_text), None]
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    tokens = [*split_words(text), None]
    unigram_log_prob = sum(
        math.log10((counts[token] + 0.5) / smoothed_total) for token in tokens
    )
    return len(tokens), sum(token in counts for token in tokens), unigram_log_prob


TRAINING_TEXTS = [" ".join(generate_words(seed, 60)) for seed in range(5)] + [
    "Abc  ABC é",
    "abc",
    "abc",
    "",
    None,
]
TEXTS_TO_SCORE = [
    *TRAINING_TEXTS,
    " ".join(generate_words(9, 80)),
    "\n",
    "zzz 😀 É abc",
    "a\0b",
    "ab " * 200_000,
]


def test_reference_ppm_probabilities_sum_to_one():
    model = ReferencePpm(TRAINING_TEXTS, 3)
    for context in (b"abc", b"zzz", b"\xfe\xfe\xfe", b"j a"):
        assert sum(
            model.chance(context, symbol) for symbol in range(256)
        ) == pytest.approx(1)


@pytest.mark.parametrize("order, head_rows", [(5, 500), (4, 10**6), (2, 40), (0, 0)])
def test_scores_match_reference_models_for_any_broadcast_size(spark, order, head_rows):
    model = LanguageModel.train(
        with_conflicting_columns(documents(spark, list(enumerate(TRAINING_TEXTS)))),
        order,
    )
    rows = [*enumerate(TEXTS_TO_SCORE), (0, TEXTS_TO_SCORE[0]), (None, "abc")]
    scores = model.score(
        with_conflicting_columns(documents(spark, rows)), head_rows
    ).collect()
    reference = ReferencePpm(TRAINING_TEXTS, order)
    texts = dict(rows)
    assert len(scores) == len(rows)
    for row in scores:
        text = texts[row.doc_id]
        assert tuple(row[1:5]) == pytest.approx(
            (*reference_word_scores(TRAINING_TEXTS, text), reference.score(text))
        )


def test_untrained_model_assigns_uniform_byte_probabilities(spark):
    model = LanguageModel.train(documents(spark, []))
    row = model.score(documents(spark, {1: "ab c"})).first()
    assert tuple(row) == pytest.approx((1, 3, 0, 0, -5 * math.log10(256), 8))
    assert model.score(documents(spark, [])).count() == 0


def test_held_out_text_has_low_bits_per_byte(spark, corpus_dir, corpus_texts):
    scores = language_model_scores(spark, corpus_dir).collect()
    held_out = [row for row in scores if row.held_out]
    assert len(scores) == len(corpus_texts) and 100 < len(held_out) < 300
    assert {row.train_tokens for row in scores} == {
        sum(r.n_tokens for r in scores if not r.held_out)
    }
    assert sum(row.bits_per_byte for row in held_out) / len(held_out) < 3
