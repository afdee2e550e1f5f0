"""Test near-duplicate clustering against brute-force pairwise comparison."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa

from cohortlens.llm.frames import BROADCAST_ROWS_SETTING
from cohortlens.llm.jobs import near_duplicate_classes
from cohortlens.llm.near_duplicates import NearDuplicateDetector
from cohortlens.llm.sketching import MinHashSketcher, iter_shingle_sets
from cohortlens.llm.words import WordBlock, mix64
from cohortlens.operators.ordered import HOT_GROUP_ROWS_SETTING
from tests.llm.rows import (
    documents,
    generate_words,
    with_conflicting_columns,
    split_words,
)


def shingles(text: str | None) -> set:
    words = split_words(text)
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def brute_force_clusters(texts: dict) -> dict:
    shingle_sets = {i: shingles(text) for i, text in texts.items()}
    inverted_index = defaultdict(list)
    for i in sorted(shingle_sets):
        for shingle in shingle_sets[i]:
            inverted_index[shingle].append(i)
    overlaps = Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    )
    labels = {i: i for i in shingle_sets}
    for (a, b), overlap in overlaps.items():
        if 100 * overlap >= 75 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = {i: low if label == high else label for i, label in labels.items()}
    return {i: (len(shingle_sets[i]), labels[i], labels[i] == i) for i in shingle_sets}


def found(clusters_df) -> dict:
    return {
        row.doc_id: (row.n_shingles, row.component_id, row.kept)
        for row in clusters_df.collect()
    }


def test_corpus_clusters_match_brute_force(spark, corpus_dir, corpus_texts):
    assert found(near_duplicate_classes(spark, corpus_dir)) == brute_force_clusters(
        corpus_texts
    )


def test_chains_variants_and_shared_passages_match_brute_force(spark, configure):
    configure({BROADCAST_ROWS_SETTING: 0})
    rng, texts = random.Random(1), []
    chain = generate_words(1, 400)
    texts += [chain[start : start + 200] for start in range(0, 200, 20)]
    base = generate_words(2, 150)
    for variant in range(60):
        edit_positions = set(rng.sample(range(150), rng.randint(1, 6)))
        texts.append(
            [
                f"x{variant}" if i in edit_positions else word
                for i, word in enumerate(base)
            ]
        )
    passage = generate_words(3, 100)
    texts += [passage + generate_words(100 + n, n) for n in range(5, 65)]
    texts += [passage + generate_words(150, 50) + [suffix] for suffix in "abc"]
    texts += [
        generate_words(4, 34),
        generate_words(4, 44),
        generate_words(5, 34),
        generate_words(5, 45),
    ]
    texts += [generate_words(6, 30)] * 40
    rng.shuffle(texts)
    texts_by_id = {i - 20: " ".join(words) for i, words in enumerate(texts)}
    assert found(
        NearDuplicateDetector().classes(documents(spark, texts_by_id))
    ) == brute_force_clusters(texts_by_id)


def test_templated_pages_match_brute_force_with_few_candidate_pairs(
    spark, configure, monkeypatch
):
    configure({HOT_GROUP_ROWS_SETTING: 500})
    rng = random.Random(3)
    template = generate_words(8, 400)
    texts = {}
    for doc_id in range(200):
        fields = {
            position: f"field{rng.randrange(5)}" for position in range(10, 400, 20)
        }
        texts[doc_id] = " ".join(
            fields.get(position, word) for position, word in enumerate(template)
        )
    original_confirmed = NearDuplicateDetector._confirmed
    candidate_counts = []

    def spy_confirmed(detector, pairs_df, shingle_sets):
        candidate_counts.append(pairs_df.distinct().count())
        return original_confirmed(detector, pairs_df, shingle_sets)

    monkeypatch.setattr(NearDuplicateDetector, "_confirmed", spy_confirmed)
    clusters = found(NearDuplicateDetector().classes(documents(spark, texts)))
    assert clusters == brute_force_clusters(texts)
    assert 10 < sum(is_kept for *_, is_kept in clusters.values()) < 190
    assert candidate_counts[-1] < 0.15 * math.comb(len(texts), 2)


def test_handles_edge_case_rows(spark):
    long_text = " ".join(generate_words(7, 150_000))
    rows = [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, "One  two"),
        (5, "one\vTWO"),
        (6, "É a"),
        (7, "é a"),
        (8, long_text),
        (9, long_text + " more"),
        (10, "said twice"),
        (10, "said twice"),
        (None, "one two"),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    assert found(NearDuplicateDetector().classes(docs_df)) == brute_force_clusters(
        dict(rows[:-1])
    )
    deduplicated_df = NearDuplicateDetector().remove(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [1, 2, 3, 4, 6, 7, 8, 10, None]
    )


def test_empty_input_returns_no_rows(spark):
    assert NearDuplicateDetector().remove(documents(spark, [])).count() == 0


def test_sketches_fill_every_coordinate_and_estimate_jaccard_similarity():
    sketcher = MinHashSketcher(200)
    hashes = mix64(np.arange(1, 5000, dtype=np.uint64))
    assert len(set(sketcher.sketch(hashes[:1]).tolist())) == 200
    for size in (4, 40, 4000):
        full_sketch = sketcher.sketch(hashes[:size])
        subset_sketch = sketcher.sketch(hashes[: size * 3 // 4])
        assert abs((full_sketch == subset_sketch).mean() - 0.75) < 0.1


def test_union_sketch_equals_elementwise_minimum_of_sketches():
    sketcher = MinHashSketcher(64)
    hashes = mix64(np.arange(1, 900, dtype=np.uint64))
    merged_sketch = np.minimum(sketcher.sketch(hashes[:2]), sketcher.sketch(hashes[2:]))
    assert np.array_equal(merged_sketch, sketcher.sketch(hashes))


def test_distinct_words_have_distinct_hashes():
    stem = "abcdefghijklmnopqrstuvwxyz"
    words = [stem[:n] + suffix for n in range(26) for suffix in ("1", "2", "1\0", "é")]
    words += [stem[:8] + stem[16:24] + stem[8:16], stem[:24]]
    assert len(
        set(WordBlock.between_spaces(pa.array([" ".join(words)])).hashes())
    ) == len(words)
    assert [
        len(s)
        for s in iter_shingle_sets(pa.array([None, "a", "a " * 9, "a b c d e f"]), 5)
    ] == [0, 1, 1, 2]
