"""Score texts with prediction by partial matching (Cleary and Witten, 1984), escape method C.

Each byte is predicted from the longest context seen in training. If the byte never followed that
context, an escape is coded and the model backs off to the next shorter context, excluding the bytes
already ruled out. The trie is a table with one row per context and byte, counted over all training
texts.

Count tables grow with the corpus, so only a bounded number of their most frequent rows is
broadcast. These cover nearly all lookups and every hot key. The remaining keys are joined to the
full table, so the result does not depend on the broadcast limit.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    count_if,
    explode,
    first,
    floor,
    greatest,
    inline,
    lit,
    log10,
    log2,
    max_by,
    monotonically_increasing_id,
    shiftleft,
    shiftright,
    struct,
    when,
)

from cohortlens.llm.frames import text_or_empty, use_small_batches
from cohortlens.llm.words import (
    WordBlock,
    sliding_uint64_view,
    lengths_to_offsets,
    concat_ranges,
    iter_text_blocks,
)
from cohortlens.operators.joins import skew_join
from cohortlens.workspace import materialise_as_parquet

ALPHABET_SIZE = 256
# These two bytes never occur in UTF-8, so they are safe to use as start and end markers.
START, END = 0xFE, 0xFF
MAX_BROADCAST_ROWS = 1_000_000
_MAX_BUFFERED_KEYS = 2_000_000
_PARTIAL_SUMS_SCHEMA = (
    "struct<n_words long, n_known long, word_logs double, n_symbols long, symbol_logs double, "
    "rare_words array<long>, rare_grams array<long>>"
)


@dataclass(frozen=True)
class LanguageModel:
    """A byte-level PPM model, plus a unigram baseline with add-half smoothing on the same texts.

    Both models split text on ASCII whitespace, lowercase A to Z, and append an end marker. Null is
    treated as empty text, which consists of only the end marker. Every row is counted, including
    duplicates, and every row is scored regardless of its `doc_id`. With no training text, each byte
    has probability 1/256. Other columns are ignored, and scoring an empty DataFrame gives an empty
    result. A very long text is counted and scored in full by a single task, using memory
    proportional to its length.

    `trie` has `depth`, `context`, `symbol`, `count`, the symbol's `log_p` in that context and the
    context's `log_escape`. `words` has a `key` and `count` for each distinct word.
    """

    order: int
    trie: DataFrame
    words: DataFrame
    n_texts: int
    n_tokens: int
    n_distinct: int

    @classmethod
    def train(cls, documents_df: DataFrame, order: int = 4) -> LanguageModel:
        """Train on the `text` column with contexts of up to `order` bytes (0 to 6)."""
        if not 0 <= order <= 6:
            raise ValueError("order must be from 0 to 6")
        use_small_batches(documents_df.sparkSession)
        partial_counts_df = documents_df.select(
            text_or_empty().alias("text")
        ).mapInArrow(
            lambda batches: _count_words_and_ngrams(batches, order),
            "is_word boolean, key long, count long",
        )
        counts_df = materialise_as_parquet(
            partial_counts_df.groupBy("is_word", "key").agg(
                F.sum("count").alias("count")
            )
        )
        is_word, count = col("is_word"), col("count")
        n_texts, n_words, n_distinct = counts_df.agg(
            F.sum(when(~is_word & (shiftright("key", 8 * order) == END), count)),
            F.sum(when(is_word, count)),
            count_if(is_word),
        ).first()
        n_texts, n_words = n_texts or 0, n_words or 0
        trie_df = materialise_as_parquet(_build_trie(counts_df.where(~is_word), order))
        words_df = counts_df.where(is_word).drop("is_word")
        return cls(
            order,
            trie_df,
            words_df,
            n_texts,
            n_words + n_texts,
            n_distinct + bool(n_texts),
        )

    def score(
        self, documents_df: DataFrame, max_broadcast_rows: int = MAX_BROADCAST_ROWS
    ) -> DataFrame:
        """Score each document with both models.

        Returns `doc_id`, `n_tokens` (words plus the end marker), `n_known`, the unigram
        `base_score` and the PPM `score` (both log10 probabilities), and `bits_per_byte`.
        """
        partial_sums_df = materialise_as_parquet(
            documents_df.select(
                "doc_id",
                monotonically_increasing_id().alias("row"),
                self._sum_frequent(documents_df, max_broadcast_rows).alias("sums"),
            ).select("doc_id", "row", "sums.*")
        )
        rare_words_df = partial_sums_df.select(
            "row", explode("rare_words").alias("key")
        )
        word_scores_df = skew_join(rare_words_df, self.words, "key", "left").select(
            "row",
            col("count").isNotNull().cast("long").alias("n_known"),
            log10(coalesce("count", lit(0)) + 0.5).alias("word_logs"),
        )
        rare_ngrams_df = partial_sums_df.select(
            "row", explode("rare_grams").alias("key")
        )
        log_probs_df = self._log_probabilities(rare_ngrams_df.select("key").distinct())
        ngram_scores_df = skew_join(rare_ngrams_df, log_probs_df, "key").select(
            "row", col("log_p").alias("symbol_logs")
        )
        score_dfs = [
            partial_sums_df.drop("rare_words", "rare_grams"),
            word_scores_df,
            ngram_scores_df,
        ]
        totals_df = (
            reduce(
                lambda acc, df: acc.unionByName(df, allowMissingColumns=True), score_dfs
            )
            .groupBy("row")
            .agg(
                *(
                    F.max(name).alias(name)
                    for name in ("doc_id", "n_words", "n_symbols")
                ),
                *(
                    F.sum(name).alias(name)
                    for name in ("n_known", "word_logs", "symbol_logs")
                ),
            )
        )
        n_tokens = col("n_words") + 1
        score = col("symbol_logs")
        log_denominator = math.log10(self.n_tokens + 0.5 * (self.n_distinct + 1))
        base_score = (
            col("word_logs")
            + math.log10(self.n_texts + 0.5)
            - n_tokens * log_denominator
        )
        return totals_df.select(
            "doc_id",
            n_tokens.alias("n_tokens"),
            (col("n_known") + int(self.n_texts > 0)).alias("n_known"),
            base_score.alias("base_score"),
            score.alias("score"),
            (-score * math.log2(10) / col("n_symbols")).alias("bits_per_byte"),
        )

    def _sum_frequent(self, documents_df: DataFrame, max_broadcast_rows: int) -> Column:
        """Sum each text's log scores over frequent words and n-grams, and list its rare ones."""
        order = self.order
        key = col("context") + shiftleft("symbol", 8 * order)
        ngrams_df = self.trie.where(col("depth") == order).select(
            key.alias("key"), "log_p", "count"
        )
        words_df = self.words.select(
            "key", log10(col("count") + 0.5).alias("log_p"), "count"
        )
        lookups = [
            _collect_most_frequent(df, max_broadcast_rows)
            for df in (words_df, ngrams_df)
        ]
        broadcast_lookups = documents_df.sparkSession.sparkContext.broadcast(lookups)

        def sum_log_probs(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            word_lookup, ngram_lookup = (
                (pd.Index(keys), log_probs)
                for keys, log_probs in broadcast_lookups.value
            )
            for batch in batches:
                blocks = map(WordBlock.between_spaces, iter_text_blocks(batch))
                yield pa.concat_arrays(
                    [
                        _compute_partial_sums(block, order, word_lookup, ngram_lookup)
                        for block in blocks
                    ]
                )

        return arrow_udf(sum_log_probs, _PARTIAL_SUMS_SCHEMA)(text_or_empty())

    def _log_probabilities(self, ngrams_df: DataFrame) -> DataFrame:
        """Compute `log_p` per `key`, backing off to the longest context that has seen its byte.

        The result is the byte's log probability in that context plus those of the escapes taken.
        """
        backoff_df = _explode_suffixes(ngrams_df, self.order)
        contexts_df = self.trie.groupBy("depth", "context").agg(
            first("log_escape").alias("log_escape")
        )
        symbols_df = self.trie.select("depth", "context", "symbol", "log_p")
        backoff_df = skew_join(backoff_df, contexts_df, ["depth", "context"], "left")
        backoff_df = skew_join(
            backoff_df, symbols_df, ["depth", "context", "symbol"], "left"
        )
        # A byte seen after a context is also seen after its suffixes, so misses are always deeper than hits.
        is_hit = col("log_p").isNotNull()
        escape_log_p = coalesce(F.sum(when(~is_hit, col("log_escape"))), lit(0.0))
        symbol_log_p = coalesce(
            max_by("log_p", when(is_hit, col("depth"))), lit(-math.log10(ALPHABET_SIZE))
        )
        return backoff_df.groupBy("key").agg(
            (escape_log_p + symbol_log_p).alias("log_p")
        )


def _explode_suffixes(ngrams_df: DataFrame, order: int) -> DataFrame:
    """Explode each n-gram into one row per `depth`. Later bytes are more significant in the key."""
    context = col("key").bitwiseAND((1 << 8 * order) - 1)
    suffixes = [
        struct(
            lit(depth).alias("depth"),
            shiftright(context, 8 * (order - depth)).alias("context"),
        )
        for depth in range(order + 1)
    ]
    return ngrams_df.select(
        "*", shiftright("key", 8 * order).alias("symbol"), inline(array(*suffixes))
    )


def _build_trie(ngrams_df: DataFrame, order: int) -> DataFrame:
    """Aggregate counts at every depth and compute the symbol and escape log probabilities.

    Method C weights an escape by the number of distinct symbols in the context. Excluding those
    symbols from the next shorter context rescales all its probabilities equally, so that factor is
    folded into the escape. A context has at most 256 rows, which bounds the window partition size.
    """
    edges_df = (
        _explode_suffixes(ngrams_df, order)
        .groupBy("depth", "context", "symbol")
        .agg(F.sum("count").alias("count"))
    )
    context_window = Window.partitionBy("depth", "context")
    n_distinct = F.count("*").over(context_window)
    weighted_df = materialise_as_parquet(
        edges_df.withColumn("weight", F.sum("count").over(context_window) + n_distinct)
    )
    probability = col("count") / col("weight")
    lower_order_df = weighted_df.select(
        (col("depth") + 1).alias("depth"),
        col("context").alias("suffix"),
        "symbol",
        col("count").alias("count_below"),
        col("weight").alias("weight_below"),
    )
    joined_df = weighted_df.withColumn("suffix", shiftright("context", 8)).join(
        lower_order_df, ["depth", "suffix", "symbol"], "left"
    )
    # The empty context backs off to a uniform distribution over all bytes.
    backoff_weight = coalesce("weight_below", lit(ALPHABET_SIZE))
    remaining_weight = greatest(
        backoff_weight - F.sum(coalesce("count_below", lit(1))).over(context_window),
        lit(1),
    )
    return joined_df.select(
        *("depth", "context", "symbol", "count"),
        log10(probability).alias("log_p"),
        log10(n_distinct / col("weight") * backoff_weight / remaining_weight).alias(
            "log_escape"
        ),
    )


def _collect_most_frequent(df: DataFrame, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Collect `key` and `log_p` for up to `limit` of the most frequent rows.

    The cutoff comes from a histogram of the counts, which avoids sorting the table.
    """
    count_bucket = floor(4 * log2("count"))
    min_bucket, total_rows = math.inf, 0
    for bucket, n_rows in sorted(
        df.groupBy(count_bucket).count().collect(), reverse=True
    ):
        if (total_rows := total_rows + n_rows) > limit:
            break
        min_bucket = bucket
    most_frequent = (
        df.where(count_bucket >= min_bucket).select("key", "log_p").toArrow()
    )
    return most_frequent["key"].to_numpy(), most_frequent["log_p"].to_numpy()


def _extract_ngrams(words: WordBlock, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram keys (each byte with its `order` preceding bytes) and per-text offsets."""
    pad_length = max(order, 1)
    keep_mask = words.data != ord(" ")
    keep_mask[words.starts + words.lengths] = True
    text_bytes = words.data[keep_mask]
    offsets = lengths_to_offsets(words.lengths + 1)[words.bounds]
    # Replace the space after each text's last word with END; insert END for texts with no words.
    is_blank = words.counts() == 0
    text_bytes = np.insert(text_bytes, offsets[:-1][is_blank], END)
    offsets = offsets + lengths_to_offsets(is_blank)
    text_bytes[offsets[1:] - 1] = END
    padded = np.insert(
        np.append(text_bytes, np.zeros(8, np.uint8)),
        np.repeat(offsets[:-1], pad_length),
        START,
    )
    is_target = np.ones(len(text_bytes) + pad_length * len(is_blank), bool)
    is_target[
        concat_ranges(
            offsets[:-1] + pad_length * np.arange(len(is_blank)),
            np.full(len(is_blank), pad_length),
        )
    ] = False
    windows = sliding_uint64_view(padded)[: len(is_target) - order] & np.uint64(
        (1 << 8 * order + 8) - 1
    )
    return windows.view(np.int64)[is_target[order:]], offsets


def _count_words_and_ngrams(
    batches: Iterable[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    """Yield partial word and n-gram counts, pre-aggregated within the task in bounded memory."""
    buffers: dict[bool, list] = {True: [], False: []}

    def merge_counts(is_word: bool) -> int:
        keys, counts = map(np.concatenate, zip(*buffers[is_word]))
        sort_indices = np.argsort(keys, kind="stable")
        keys = keys[sort_indices]
        group_starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        buffers[is_word] = [
            (keys[group_starts], np.add.reduceat(counts[sort_indices], group_starts))
        ]
        return len(group_starts)

    def flush(is_word: bool) -> pa.RecordBatch:
        keys, counts = buffers[is_word].pop()
        return pa.record_batch(
            {"is_word": np.full(len(keys), is_word), "key": keys, "count": counts}
        )

    for block in (
        block for batch in batches for block in iter_text_blocks(batch["text"], 2**20)
    ):
        words = WordBlock.between_spaces(block)
        block_keys = {
            True: words.hashes().view(np.int64),
            False: _extract_ngrams(words, order)[0],
        }
        for is_word, keys in block_keys.items():
            if len(keys):
                buffers[is_word].append(np.unique(keys, return_counts=True))
            is_full = (
                sum(len(buffered_keys) for buffered_keys, _ in buffers[is_word])
                > _MAX_BUFFERED_KEYS
            )
            if is_full and merge_counts(is_word) > _MAX_BUFFERED_KEYS // 2:
                yield flush(is_word)
    for is_word in buffers:
        if buffers[is_word] and merge_counts(is_word):
            yield flush(is_word)


def _lookup_log_probs(
    keys: np.ndarray, offsets: np.ndarray, lookup: tuple
) -> tuple[np.ndarray, pa.ListArray]:
    """Return, per text, the summed `log_p` of the keys in `lookup` and a list of the missing keys."""
    index, log_probs = lookup
    positions = index.get_indexer(keys)
    missing = np.flatnonzero(positions < 0)
    values = log_probs[positions] if len(log_probs) else np.zeros(len(keys))
    values[missing] = 0
    sums = np.add.reduceat(np.append(values, 0), offsets[:-1]) * (np.diff(offsets) > 0)
    rare_offsets = np.searchsorted(missing, offsets).astype(np.int32)
    return sums, pa.ListArray.from_arrays(rare_offsets, keys[missing])


def _compute_partial_sums(
    words: WordBlock, order: int, word_lookup: tuple, ngram_lookup: tuple
) -> pa.StructArray:
    word_log_sums, rare_words = _lookup_log_probs(
        words.hashes().view(np.int64), words.bounds, word_lookup
    )
    ngrams, offsets = _extract_ngrams(words, order)
    symbol_log_sums, rare_ngrams = _lookup_log_probs(ngrams, offsets, ngram_lookup)
    fields = {
        "n_words": words.counts(),
        "n_known": words.counts() - pc.list_value_length(rare_words).to_numpy(),
        "word_logs": word_log_sums,
        "n_symbols": np.diff(offsets),
        "symbol_logs": symbol_log_sums,
        "rare_words": rare_words,
        "rare_grams": rare_ngrams,
    }
    return pa.record_batch(fields).to_struct_array()
