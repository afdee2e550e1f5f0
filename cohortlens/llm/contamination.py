"""Detect benchmark contamination in a corpus using approximate string matching.

If an item occurs with at most k word substitutions, insertions or deletions, then at least one of
any k + 1 disjoint segments of it occurs exactly. The corpus is therefore searched for exact segment
matches, and only the words around each hit are verified against the item, using the bit-parallel
edit distance of Myers (1999). There are no false negatives.

The corpus is scanned once. A small benchmark is broadcast. For a large one, only a Bloom filter of
its segments is broadcast, and texts that pass it are joined to the items whose segments they share.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_or,
    broadcast,
    col,
    collect_list,
    exists,
    explode,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sha2,
    size,
    struct,
    unhex,
    xxhash64,
)

from cohortlens.llm.frames import (
    join_with_auto_broadcast,
    get_quoted_columns,
    text_or_empty,
    use_small_batches,
)
from cohortlens.llm.words import (
    WordBlock,
    lengths_to_offsets,
    concat_ranges,
    hash_ngrams,
    iter_text_blocks,
)
from cohortlens.operators.joins import skew_join, unique_column_name
from cohortlens.workspace import materialise_as_parquet

SEED_WORDS = 6
_BLOOM_FILTER_MASK = np.uint64((1 << 20) - 1)
# Size of the Bloom filter for large benchmarks, in 64-bit words (16 MB in total).
_BLOOM_FILTER_WORDS = 1 << 21
_MATCH_ARROW_TYPE = pa.struct(
    [("item", pa.int32()), ("words", pa.int32()), ("distance", pa.int32())]
)
_MATCHES_SCHEMA = "array<struct<item int, words int, distance int>>"


def min_substring_edit_distance(pattern: Sequence[int], text: Sequence[int]) -> int:
    """Return the minimum edit distance between `pattern` and any substring of `text`.

    Bit i of `v_pos` or `v_neg` marks a vertical delta of +1 or -1 between rows i and i + 1 in the
    current column of the distance matrix. One addition advances the whole column by a symbol.
    """
    symbol_masks: dict[int, int] = {}
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << position
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << len(pattern) >> 1
    v_pos, v_neg = full_mask, 0
    distance = min_distance = len(pattern)
    for symbol in text:
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask | v_neg
        h_pos = v_neg | ~(diag_zero | v_pos) & full_mask
        h_neg = v_pos & diag_zero
        distance += bool(h_pos & high_bit) - bool(h_neg & high_bit)
        min_distance = min(min_distance, distance)
        v_pos = (h_neg << 1 | ~(diag_zero | h_pos << 1)) & full_mask
        v_neg = diag_zero & h_pos << 1 & full_mask
    return min_distance


class SegmentIndex:
    """Index of benchmark item segments, keyed by seed (the hash of a segment's first few words)."""

    def __init__(self, texts: pa.Array, error_percent: int):
        words = WordBlock.without_punctuation(texts)
        self.words = words.hashes()
        self.bounds = words.bounds
        self.budgets = words.counts() * error_percent // 100
        items = np.flatnonzero(words.counts())
        n_segments = self.budgets[items] + 1
        self.item = np.repeat(items, n_segments)
        ordinal = concat_ranges(np.zeros_like(items), n_segments)
        n_words = words.counts()[self.item]
        n_splits = self.budgets[self.item] + 1
        self.start = ordinal * n_words // n_splits
        self.end = (ordinal + 1) * n_words // n_splits
        self.seed_words = np.minimum(self.end - self.start, SEED_WORDS)
        self.seed = np.zeros(len(self.item), np.uint64)
        self._by_length = {}
        for length in np.unique(self.seed_words).tolist():
            segments = np.flatnonzero(self.seed_words == length)
            offsets = self.bounds[self.item[segments]] + self.start[segments]
            self.seed[segments] = seeds = hash_ngrams(self.words, length)[offsets]
            bloom = np.zeros(int(_BLOOM_FILTER_MASK) + 1, bool)
            bloom[seeds & _BLOOM_FILTER_MASK] = True
            self._by_length[length] = np.sort(seeds), segments[np.argsort(seeds)], bloom

    def matches(self, texts: pa.Array) -> list[list[tuple[int, int, int]]]:
        """Return (item index, word count, edit distance) for every item matched in each text."""
        words = WordBlock.without_punctuation(texts)
        hashes = words.hashes()
        candidate_starts: dict[tuple[int, int], set[int]] = {}
        for position, segment in self._seed_hits(hashes):
            text_idx = int(np.searchsorted(words.bounds, position, "right")) - 1
            item, start, end = (
                int(array[segment]) for array in (self.item, self.start, self.end)
            )
            candidate = hashes[
                position : min(position + end - start, words.bounds[text_idx + 1])
            ]
            if np.array_equal(candidate, self._words_of(item)[start:end]):
                candidate_starts.setdefault((text_idx, item), set()).add(
                    position - start
                )
        matches = [[] for _ in range(len(texts))]
        for (text_idx, item), positions in sorted(candidate_starts.items()):
            pattern = self._words_of(item).tolist()
            max_edits = int(self.budgets[item])
            text_start, end = words.bounds[text_idx : text_idx + 2]
            distance = len(pattern)
            for low, high in _merge_overlapping_windows(
                positions, max_edits, len(pattern) + max_edits
            ):
                window = hashes[max(low, text_start) : min(high, end)].tolist()
                distance = min(distance, min_substring_edit_distance(pattern, window))
                if distance == 0:
                    break
            if distance <= max_edits:
                matches[text_idx].append((item, len(pattern), distance))
        return matches

    def _words_of(self, item: int) -> np.ndarray:
        return self.words[self.bounds[item] : self.bounds[item + 1]]

    def _seed_hits(self, hashes: np.ndarray) -> Iterator[tuple[int, int]]:
        for length, (seeds, segments, bloom) in self._by_length.items():
            ngrams = hash_ngrams(hashes, length)
            positions = np.flatnonzero(bloom[ngrams & _BLOOM_FILTER_MASK])
            starts = np.searchsorted(seeds, ngrams[positions])
            counts = np.searchsorted(seeds, ngrams[positions], "right") - starts
            yield from zip(
                np.repeat(positions, counts).tolist(),
                segments[concat_ranges(starts, counts)],
            )


def _merge_overlapping_windows(
    positions: set[int], before: int, after: int
) -> list[list[int]]:
    """Build a window around each position and merge those that overlap."""
    windows: list[list[int]] = []
    for position in sorted(positions):
        if windows and position - before <= windows[-1][1]:
            windows[-1][1] = position + after
        else:
            windows.append([position - before, position + after])
    return windows


def _bloom_filter_positions(seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each seed's Bloom filter word index and the mask of its four bits in that word."""
    bit_masks = np.bitwise_or.reduce(
        [1 << (seeds >> shift & 63) for shift in (0, 6, 12, 18)]
    )
    return (seeds >> 24) % _BLOOM_FILTER_WORDS, bit_masks


def _to_list_array(
    row_indices: np.ndarray, n_rows: int, values: np.ndarray | pa.Array
) -> pa.ListArray:
    offsets = lengths_to_offsets(np.bincount(row_indices, minlength=n_rows))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def _find_candidate_seeds(
    texts: pa.Array, lengths: Sequence[int], bloom: np.ndarray
) -> pa.ListArray:
    """Return each text's n-gram hashes of the given lengths that pass the Bloom filter."""
    words = WordBlock.without_punctuation(texts)
    hashes = words.hashes()
    positions = [np.zeros(0, np.intp)]
    seeds = [np.zeros(0, np.uint64)]
    for length in lengths:
        ngrams = hash_ngrams(hashes, length)
        word_indices, bit_masks = _bloom_filter_positions(ngrams)
        positions.append(np.flatnonzero(bloom[word_indices] & bit_masks == bit_masks))
        seeds.append(ngrams[positions[-1]])
    row_indices = words.owners()[np.concatenate(positions)]
    return _to_list_array(
        row_indices,
        len(texts),
        np.concatenate(seeds)[np.argsort(row_indices)].view(np.int64),
    )


@dataclass(frozen=True)
class Decontaminator:
    """Checks documents for contamination against a benchmark with columns `item_id` and `text`.

    Texts are compared word by word, ignoring case, punctuation and whitespace; in scripts without
    spaces each character is a word. An item of m words matches with up to `error_percent` percent
    of m edits, rounded down. There is no minimum item length beyond one word, and documents are
    never truncated. A null document is treated as empty and uncontaminated. Rows are evaluated
    independently regardless of id, and benchmark items are deduplicated. If either table is empty,
    nothing matches. Other columns are ignored.

    A benchmark larger than `block_bytes` is never broadcast or collected; results are identical.
    """

    error_percent: int = 15
    block_bytes: int = 16 * 2**20

    def __post_init__(self):
        if not 0 <= self.error_percent < 100:
            raise ValueError("error_percent must be at least 0 and under 100")

    def matches(self, documents: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return `doc_id`, `item_id`, `item_words` and `edit_distance` per document-item match."""
        items_df, n_blocks = self._items(benchmark)
        if n_blocks > 1:
            matches_df = self._joined(documents, items_df, n_blocks)
        else:
            table = items_df.toArrow()
            id_type = benchmark.schema["item_id"].dataType.simpleString()
            id_table = pa.table(
                {"item": np.arange(len(table)), "item_id": table["item_id"]}
            )
            id_lookup_df = items_df.sparkSession.createDataFrame(
                id_table, f"item long, item_id {id_type}"
            )
            hits_df = documents.select("doc_id", inline(self._search(documents, table)))
            matches_df = hits_df.join(broadcast(id_lookup_df), "item")
        columns = "doc_id", "item_id", "item_words", "edit_distance"
        return matches_df.select("doc_id", "item_id", "words", "distance").toDF(
            *columns
        )

    def remove(
        self, documents: DataFrame, benchmark: DataFrame, min_words: int = 1
    ) -> DataFrame:
        """Filter out documents that contain a benchmark item, preserving all columns.

        Very short items can match by chance. Items with fewer than `min_words` words are ignored.
        """
        items_df, n_blocks = self._items(benchmark)
        temp_col = unique_column_name("found", documents)
        if n_blocks > 1:
            matches_df = self._joined(documents, items_df, n_blocks).filter(
                col("words") >= min_words
            )
            contaminated_df = materialise_as_parquet(
                matches_df.select(col("digest").alias(temp_col)).distinct()
            )
            clean_df = join_with_auto_broadcast(
                documents.withColumn(temp_col, _digest()),
                contaminated_df,
                temp_col,
                "left_anti",
            )
        else:
            annotated_df = documents.withColumn(
                temp_col, self._search(documents, items_df.toArrow())
            )
            clean_df = annotated_df.filter(
                ~exists(temp_col, lambda match: match.words >= min_words)
            )
        return clean_df.select(*get_quoted_columns(documents))

    def _items(self, benchmark: DataFrame) -> tuple[DataFrame, int]:
        """Return the deduplicated items and their size in blocks of `block_bytes`."""
        use_small_batches(benchmark.sparkSession)
        items_df = benchmark.select("item_id", text_or_empty().alias("text")).distinct()
        total_bytes = items_df.agg(F.sum(octet_length("text") + 32)).first()[0]
        return items_df, math.ceil((total_bytes or 0) / self.block_bytes)

    def _search(self, documents: DataFrame, items: pa.Table) -> Column:
        error_percent = self.error_percent
        texts = items["text"].cast(pa.string()).combine_chunks()
        items_bc = documents.sparkSession.sparkContext.broadcast({"texts": texts})

        def find_matches(batch: pa.Array) -> pa.Array:
            # Cache the index in the broadcast value, which workers reuse across tasks.
            if "index" not in items_bc.value:
                items_bc.value["index"] = SegmentIndex(
                    items_bc.value["texts"], error_percent
                )
            index = items_bc.value["index"]
            matches = [
                hits
                for block in iter_text_blocks(batch)
                for hits in index.matches(block)
            ]
            return pa.array(matches, pa.list_(_MATCH_ARROW_TYPE))

        # Mark the UDF nondeterministic so that filter pushdown does not evaluate it twice.
        return arrow_udf(find_matches, _MATCHES_SCHEMA).asNondeterministic()(
            text_or_empty()
        )

    def _joined(
        self, documents: DataFrame, items_df: DataFrame, n_blocks: int
    ) -> DataFrame:
        """Find matches using joins, verifying each distinct text's candidates block by block."""
        error_percent = self.error_percent
        items_df = materialise_as_parquet(
            items_df.withColumn("number", monotonically_increasing_id())
        )
        segments_df = materialise_as_parquet(
            items_df.select("number", inline(self._pieces()))
        )
        candidate_docs_df = materialise_as_parquet(
            _find_candidate_documents(documents, segments_df)
        )
        seeds_df = candidate_docs_df.select(
            "digest", explode("seeds").alias("seed")
        ).distinct()
        pairs_df = (
            skew_join(seeds_df, segments_df, "seed")
            .select("digest", "number")
            .distinct()
        )
        candidate_items_df = (
            skew_join(pairs_df, items_df, "number")
            .groupBy("digest", pmod(xxhash64("number"), lit(n_blocks)))
            .agg(collect_list(struct("item_id", "text")).alias("items"))
        )

        def verify_candidates(texts: pa.Array, item_lists: pa.Array) -> pa.Array:
            matches = [
                SegmentIndex(item_texts.values, error_percent).matches(
                    texts.slice(row, 1)
                )[0]
                for row, item_texts in enumerate(item_lists)
            ]
            return pa.array(matches, pa.list_(_MATCH_ARROW_TYPE))

        verified = arrow_udf(verify_candidates, _MATCHES_SCHEMA).asNondeterministic()(
            "text", "items.text"
        )
        matches_df = (
            skew_join(
                candidate_items_df,
                candidate_docs_df.select("digest", "text").distinct(),
                "digest",
            )
            .select("digest", "items.item_id", inline(verified))
            .withColumn("item_id", col("item_id")[col("item")])
        )
        return skew_join(
            candidate_docs_df.select("doc_id", "digest"), matches_df, "digest"
        )

    def _pieces(self) -> Column:
        """Return the `seed`, seed `length` and Bloom filter position of each segment of `text`."""
        error_percent = self.error_percent
        field_names = ["seed", "length", "word", "bits"]

        def extract_segments(texts: pa.Array) -> pa.Array:
            index = SegmentIndex(texts, error_percent)
            columns = index.seed, index.seed_words, *_bloom_filter_positions(index.seed)
            segments = pa.StructArray.from_arrays(
                [c.view(np.int64) for c in columns], field_names
            )
            return _to_list_array(index.item, len(texts), segments)

        fields_ddl = ", ".join(f"{name} long" for name in field_names)
        return arrow_udf(extract_segments, f"array<struct<{fields_ddl}>>")("text")


def _digest() -> Column:
    return unhex(sha2(text_or_empty(), 256))


def _find_candidate_documents(
    documents: DataFrame, segments_df: DataFrame
) -> DataFrame:
    """Return documents that pass the Bloom filter, with their candidate `seeds` and text `digest`."""
    word_indices, bit_masks = (
        segments_df.groupBy("word").agg(bit_or("bits")).toArrow().columns
    )
    bloom = np.zeros(_BLOOM_FILTER_WORDS, np.uint64)
    bloom[word_indices.to_numpy()] = bit_masks.to_numpy().view(np.uint64)
    lengths = [
        length for (length,) in segments_df.select("length").distinct().collect()
    ]
    bloom_bc = documents.sparkSession.sparkContext.broadcast(bloom)

    def extract_seeds(texts: pa.Array) -> pa.Array:
        blocks = iter_text_blocks(texts)
        return pa.concat_arrays(
            [_find_candidate_seeds(block, lengths, bloom_bc.value) for block in blocks]
        )

    seeds = arrow_udf(extract_seeds, "array<long>").asNondeterministic()(
        text_or_empty()
    )
    annotated_df = documents.select(
        "doc_id", text_or_empty().alias("text"), seeds.alias("seeds")
    )
    return annotated_df.filter(size("seeds") > 0).withColumn("digest", _digest())
