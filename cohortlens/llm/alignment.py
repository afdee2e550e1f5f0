"""Align the tokens of two tokenizers and count the alignments across a corpus.

Both tokenizers encode the same bytes. Two tokens are *linked* if their byte spans overlap, and
shared token boundaries split a text into *groups*. Link counts are used to transfer embeddings to
a new vocabulary, and groups are used for cross-tokenizer distillation.

Many groups are exact matches: one token on each side, with identical bytes. A precomputed lookup
array maps each id in A to its exact match (`twin`) in B, and each task counts these links in one
vocabulary-sized vector. Only the remaining *irregular* links are counted by pair and shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    col,
    count_if,
    desc,
    explode,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    shiftright,
    try_validate_utf8,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortlens.llm.frames import (
    broadcast_rows,
    share,
    text_or_empty,
    use_small_batches,
    sum_vectors,
)
from cohortlens.llm.token_links import PAIR_BITS, GroupSerializer, TokenLinks
from cohortlens.llm.tokenizer_pair import TokenizerPair
from cohortlens.operators.joins import skew_join
from cohortlens.session import defaults_set
from cohortlens.workspace import materialise_as_parquet

_LINK_COUNTS_SCHEMA = "twins array<long>, pairs array<long>, counts array<long>"
_SCORES_SCHEMA = (
    "row long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
    "groups_sha256 string, rare array<long>"
)
_GROUP_SCHEMA = "start long, end long, a_ids array<int>, b_ids array<int>"
_MAX_BUFFERED_LINKS = 4_000_000
# Token ids do not repeat in runs, so only a codec with entropy coding compresses them.
_COMPRESSION_CONF = {"spark.sql.parquet.compression.codec": "zstd"}


class TokenAlignment:
    """Aligns each `text` between a byte-level `tokenizers` file A and a SentencePiece model B.

    Texts are encoded once, on construction, and their token ids are materialised. No text or id
    list is shuffled, and executors do not need access to the model files. Each text is prefixed
    with a space, and special token strings are treated as plain text. A text has no tokens if it
    is null, empty or invalid UTF-8, or if either tokenization fails to round-trip, for example
    when it contains B's whitespace marker. Texts are never truncated and have no length limit.

    Each row is processed independently, even if its `doc_id` is null or duplicated. Other columns
    are ignored, and empty input gives empty results.
    """

    def __init__(self, documents: DataFrame, file_a: str, file_b: str):
        self._spark = documents.sparkSession
        use_small_batches(self._spark)
        models = Path(file_a).read_bytes(), Path(file_b).read_bytes()
        self.vocabularies = TokenizerPair(*models).vocabularies
        self._id = documents.schema["doc_id"]
        models_bc = self._spark.sparkContext.broadcast({"models": models})

        def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                # Workers reuse broadcast values across tasks, which preserves the word cache too.
                if "pair" not in models_bc.value:
                    models_bc.value["pair"] = TokenizerPair(*models_bc.value["models"])
                offset = 0
                for a_ids, b_ids in models_bc.value["pair"].encode(batch["text"]):
                    doc_ids = batch["doc_id"].slice(offset, len(a_ids))
                    yield pa.record_batch({"doc_id": doc_ids, "a": a_ids, "b": b_ids})
                    offset += len(a_ids)

        texts = documents.select(
            "doc_id", try_validate_utf8(text_or_empty()).alias("text")
        )
        encoded = texts.mapInArrow(encode, self._with_id("a binary, b binary"))
        with defaults_set(self._spark, _COMPRESSION_CONF):
            self._encoded = materialise_as_parquet(
                encoded.withColumn("row", monotonically_increasing_id())
            )
        models_bc.unpersist()

    def links(self) -> DataFrame:
        """Return each linked `a_id` and `b_id` pair with its link `count` and `is_twin` flag."""
        exact_counts, irregular = self._counts
        observed_ids = np.flatnonzero(exact_counts)
        columns = {
            "a_id": observed_ids,
            "b_id": self.vocabularies.twin[observed_ids],
            "count": exact_counts[observed_ids],
        }
        exact_links = self._spark.createDataFrame(
            pa.table(columns), "a_id int, b_id int, count long"
        )
        irregular_links = irregular.select(*exact_links.columns).withColumn(
            "is_twin", lit(False)
        )
        return exact_links.withColumn("is_twin", lit(True)).unionByName(irregular_links)

    def best_links(self) -> DataFrame:
        """Return the `links` with the highest count for each `b_id`, including ties."""
        rank = F.rank().over(Window.partitionBy("b_id").orderBy(desc("count")))
        return (
            self.links().withColumn("rank", rank).where(col("rank") == 1).drop("rank")
        )

    def groups(self) -> DataFrame:
        """Return one row per group, with `doc_id`, `start`, `end`, `a_ids` and `b_ids`.

        `start` and `end` are byte offsets into the space-prefixed text.
        """
        vocabularies = self.vocabularies
        schema = self._with_id(_GROUP_SCHEMA)
        arrow_schema = to_arrow_schema(schema)

        def extract_groups(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for links in (
                block
                for batch in batches
                for block in TokenLinks.in_blocks(batch, vocabularies)
            ):
                a_offsets, b_offsets, byte_offsets = links.group_offsets()
                row_indices = np.repeat(
                    np.arange(links.rows.num_rows), links.per_text(links.ends_group)
                )
                text_starts = links.text_starts[row_indices]
                spans = (
                    links.rows["doc_id"].take(row_indices),
                    byte_offsets[:-1] - text_starts,
                    byte_offsets[1:] - text_starts,
                )
                token_ids = _to_list_array(a_offsets, links.a), _to_list_array(
                    b_offsets, links.b
                )
                yield pa.record_batch([*spans, *token_ids], schema=arrow_schema)

        return self._encoded.mapInArrow(extract_groups, schema)

    def by_document(self) -> DataFrame:
        """Return `doc_id`, `n_a`, `n_b`, `n_groups`, `n_links` and link frequency metrics per row.

        `n_a` and `n_b` are token counts. `count_sum` sums the corpus-wide count of each link's id
        pair, and `n_best` counts the links that are in `best_links`. `groups_sha256` is the digest
        of the groups serialized as `a1,a2|b1;a3|b2,b3`. A text without tokens has zero counts and
        an empty digest.

        The most frequent pairs, up to `spark.cohortlens.broadcastRows`, are broadcast. Rarer pairs
        are looked up with a join.
        """
        exact_counts, irregular = self._counts
        max_counts = self._best_counts()
        min_broadcast_count = self._least_broadcast_count()
        frequent_pairs = (
            irregular.where(col("count") >= min_broadcast_count)
            .select("pair", "count")
            .toArrow()
        )
        scored = self._scored(
            exact_counts,
            max_counts,
            *(column.to_numpy() for column in frequent_pairs.columns),
        )
        if min_broadcast_count == 1:
            return scored.drop("row", "rare")

        scored = materialise_as_parquet(scored)
        max_counts_df = self._spark.createDataFrame(
            pa.table({"b_id": range(len(max_counts)), "best": max_counts})
        )
        rare_pairs = irregular.where(col("count") < min_broadcast_count).join(
            broadcast(max_counts_df), "b_id"
        )
        unresolved_links = scored.select("row", explode("rare").alias("pair"))
        agg_exprs = count_if(col("count") == col("best")).alias("n"), F.sum(
            "count"
        ).alias("sum")
        rare_totals = (
            skew_join(unresolved_links, rare_pairs, "pair")
            .groupBy("row")
            .agg(*agg_exprs)
        )
        return (
            scored.drop("rare")
            .join(rare_totals, "row", "left")
            .fillna(0, ["n", "sum"])
            .withColumn("n_best", col("n_best") + col("n"))
            .withColumn("count_sum", col("count_sum") + col("sum"))
            .drop("row", "n", "sum")
        )

    @cached_property
    def _counts(self) -> tuple[np.ndarray, DataFrame]:
        """Exact-match link counts by `a_id`, and the materialised `count` per irregular `pair`."""
        vocabularies = self.vocabularies
        schema = to_arrow_schema(StructType.fromDDL(_LINK_COUNTS_SCHEMA))

        def build_counts_batch(
            exact_counts: np.ndarray, pairs: list[np.ndarray]
        ) -> pa.RecordBatch:
            pair_counts = pc.value_counts(pa.chunked_array(pairs, pa.int64())).flatten()
            columns = [
                _to_list_array([0, len(values)], values)
                for values in (exact_counts, *pair_counts)
            ]
            return pa.record_batch(columns, schema=schema)

        def count_links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            exact_counts = np.zeros(len(vocabularies.twin), np.int64)
            pairs = []
            for links in (
                block
                for batch in batches
                for block in TokenLinks.in_blocks(batch, vocabularies)
            ):
                exact_counts += links.twin_counts()
                pairs.append(links.irregular_pairs())
                if sum(map(len, pairs)) >= _MAX_BUFFERED_LINKS:
                    yield build_counts_batch(exact_counts[:0], pairs)
                    pairs = []
            yield build_counts_batch(exact_counts, pairs)

        partial_counts = materialise_as_parquet(
            self._encoded.select("a", "b").mapInArrow(count_links, _LINK_COUNTS_SCHEMA)
        )
        pair = col("pair")
        irregular = (
            partial_counts.select(inline(arrays_zip("pairs", "counts")))
            .groupBy(col("pairs").alias("pair"))
            .agg(F.sum("counts").alias("count"))
            .withColumn("a_id", shiftright(pair, PAIR_BITS).cast("int"))
            .withColumn("b_id", pair.bitwiseAND(2**PAIR_BITS - 1).cast("int"))
        )
        return sum_vectors(
            partial_counts, "twins", len(vocabularies.twin)
        ), materialise_as_parquet(irregular)

    def _best_counts(self) -> np.ndarray:
        """Return the maximum link count for each `b_id` across all ids in A."""
        exact_counts, irregular = self._counts
        max_counts = np.zeros(len(self.vocabularies.b_lengths), np.int64)
        b_ids, counts = irregular.groupBy("b_id").agg(F.max("count")).toArrow().columns
        max_counts[b_ids.to_numpy()] = counts.to_numpy()
        observed_ids = np.flatnonzero(exact_counts)
        np.maximum.at(
            max_counts, self.vocabularies.twin[observed_ids], exact_counts[observed_ids]
        )
        return max_counts

    def _least_broadcast_count(self) -> int:
        """Return the lowest power-of-two count threshold whose pairs fit the broadcast limit."""
        bit_length_histogram = self._counts[1].groupBy(length(F.bin("count"))).count()
        remaining_rows = broadcast_rows(self._spark)
        for bit_length, n_pairs in sorted(bit_length_histogram.collect(), reverse=True):
            if (remaining_rows := remaining_rows - n_pairs) < 0:
                return 2**bit_length
        return 1

    def _scored(
        self,
        exact_counts: np.ndarray,
        max_counts: np.ndarray,
        pairs: np.ndarray,
        counts: np.ndarray,
    ) -> DataFrame:
        """Compute per-row metrics from exact matches and `pairs`, listing other links in `rare`."""
        vocabularies = self.vocabularies
        schema = self._with_id(_SCORES_SCHEMA)
        arrow_schema = to_arrow_schema(schema)
        # A missing pair gets index -1, which selects the appended sentinel 0, never a best count.
        lookups = exact_counts, max_counts, pd.Index(pairs), np.append(counts, 0)
        lookups_bc = share(self._spark, (*lookups, GroupSerializer(vocabularies)))

        def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            exact_count_by_id, max_count_by_id, pair_index, pair_counts, serializer = (
                lookups_bc.value
            )
            for links in (
                block
                for batch in batches
                for block in TokenLinks.in_blocks(batch, vocabularies)
            ):
                irregular_pairs = links.irregular_pairs()
                positions = pair_index.get_indexer(irregular_pairs)
                link_counts = exact_count_by_id[links.a_ids]
                link_counts[links.irregular] = pair_counts[positions]
                is_best = link_counts == max_count_by_id[links.b_ids]
                is_rare = positions < 0
                columns = [
                    links.rows["doc_id"],
                    links.rows["row"],
                    np.diff(links.a_bounds),
                    np.diff(links.b_bounds),
                    links.per_text(links.ends_group),
                    np.diff(links.bounds),
                    links.per_text(is_best),
                    links.per_text(link_counts),
                    serializer.digests(links),
                    _to_list_array(
                        np.searchsorted(links.irregular[is_rare], links.bounds),
                        irregular_pairs[is_rare],
                    ),
                ]
                yield pa.record_batch(columns, schema=arrow_schema)

        return self._encoded.mapInArrow(score, schema)

    def _with_id(self, schema_ddl: str) -> StructType:
        return StructType(
            [self._id, *StructType.fromDDL(schema_ddl).fields]
        ).toNullable()


def _to_list_array(
    offsets: Iterable[int], values: np.ndarray | pa.Array
) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.asarray(offsets, np.int32), values)
