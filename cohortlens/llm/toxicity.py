"""Train a toxicity classifier on labelled documents and use it to score a corpus."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, octet_length, xxhash64

from cohortlens.llm.factorization import SparseRows, FactorizationMachine, term_bags
from cohortlens.llm.frames import share, text_or_empty, use_small_batches
from cohortlens.llm.words import lengths_to_offsets, iter_text_blocks
from cohortlens.operators.joins import unique_column_name
from cohortlens.workspace import materialise_as_parquet

THRESHOLD = 0.7
_FEATURES_ARROW_TYPE = pa.struct(
    [("terms", pa.list_(pa.int32())), ("values", pa.list_(pa.float32()))]
)


@dataclass(frozen=True)
class ToxicityModel:
    """A factorization machine whose only input is a document's full `text`.

    Null text is treated as empty and scored by the bias alone. Rows are scored independently of
    their ids, so identical texts get identical scores. Empty input produces an empty result.
    """

    machine: Broadcast[FactorizationMachine]

    @classmethod
    def train(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        max_rows_per_class: int = 10_000,
        max_bytes_per_class: int = 64 * 2**20,
        rank: int = 8,
    ) -> ToxicityModel:
        """Train on `labels.toxic` (0 or 1), using at most `max_rows_per_class` documents per class.

        Each class is sampled by `doc_id` hash, stopping early once its texts reach
        `max_bytes_per_class`, and is reweighted to its true proportion. Training uses every term of
        every sampled text. The model size is fixed at 4 MB * (`rank` + 1).

        Null or invalid labels and rows without an id are ignored. An id with both labels is toxic,
        and an id with several texts uses the lexicographic maximum. With no labelled documents every
        score is 0.5; with only one class, scores are biased towards that class.
        """
        use_small_batches(documents.sparkSession)
        valid_labels = labels.filter(col("toxic").isin(0, 1)).groupBy("doc_id")
        valid_labels = valid_labels.agg(F.max(col("toxic").cast("int")).alias("toxic"))
        valid_labels = materialise_as_parquet(
            valid_labels.join(documents.select("doc_id"), "doc_id", "left_semi")
        )
        class_counts = dict(valid_labels.groupBy("toxic").count().collect())
        negatives, positives = (
            valid_labels.filter(col("toxic") == label)
            .orderBy(xxhash64("doc_id"))
            .limit(max_rows_per_class)
            for label in (0, 1)
        )
        sample = materialise_as_parquet(
            documents.select("doc_id", text_or_empty().alias("text"))
            .join(broadcast(negatives.unionByName(positives)), "doc_id")
            .groupBy("doc_id", "toxic")
            .agg(F.max("text").alias("text"))
        )
        features, targets = _extract_features(
            _limit_bytes_per_class(sample, max_bytes_per_class)
        )
        sample_counts = np.bincount(targets, minlength=2)
        class_weights = np.array(
            [
                class_counts.get(label, 0) / max(sample_counts[label], 1)
                for label in (0, 1)
            ]
        )
        model = FactorizationMachine.fit(
            features, targets, class_weights[targets], rank
        )
        return cls(share(documents.sparkSession, model))

    def score(self) -> Column:
        """Return the probability, from 0 to 1, that a row's `text` is toxic."""
        broadcast_model = self.machine

        def predict_proba(texts: pa.Array) -> pa.Array:
            chunks = [
                broadcast_model.value.probabilities(block)
                for block in iter_text_blocks(texts)
            ]
            return pa.array(np.concatenate(chunks))

        # Mark the UDF nondeterministic so filter pushdown does not evaluate it twice.
        return arrow_udf(predict_proba, "double").asNondeterministic()(text_or_empty())

    def remove(self, documents: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows that score below `threshold`, preserving all columns."""
        score_col = unique_column_name("score", documents)
        return (
            documents.withColumn(score_col, self.score())
            .filter(col(score_col) < threshold)
            .drop(score_col)
        )


def _limit_bytes_per_class(sample: DataFrame, max_bytes: int) -> DataFrame:
    """Take whole rows of each class in `doc_id` hash order until their texts reach `max_bytes`."""
    sort_key = xxhash64("doc_id")
    class_bytes = [0, 0]
    cutoffs = [None, None]
    for doc_hash, label, size in sorted(
        sample.select(sort_key, "toxic", octet_length("text")).collect()
    ):
        if class_bytes[label] < max_bytes:
            class_bytes[label], cutoffs[label] = class_bytes[label] + size, doc_hash
    return sample.filter(sort_key <= lit(cutoffs).cast("array<long>")[col("toxic")])


def _extract_features(sample: DataFrame) -> tuple[SparseRows, np.ndarray]:
    """Return the sample's hashed term features and labels, sorted by `doc_id`."""

    def hash_terms(texts: pa.Array) -> pa.Array:
        chunks = []
        for features in map(term_bags, iter_text_blocks(texts)):
            offsets = features.offsets.astype(np.int32)
            list_arrays = [
                pa.ListArray.from_arrays(offsets, c)
                for c in (features.terms, features.values)
            ]
            chunks.append(
                pa.StructArray.from_arrays(
                    list_arrays, fields=list(_FEATURES_ARROW_TYPE)
                )
            )
        return pa.concat_arrays(chunks)

    hash_terms_udf = arrow_udf(
        hash_terms, "struct<terms array<int>, values array<float>>"
    )
    features_df = sample.select("doc_id", "toxic", hash_terms_udf("text").alias("of"))
    table = features_df.select("doc_id", "toxic", "of.*").toArrow().sort_by("doc_id")
    pa.default_memory_pool().release_unused()
    terms, values = (
        pc.list_flatten(table[name]).to_numpy() for name in ("terms", "values")
    )
    offsets = lengths_to_offsets(pc.list_value_length(table["terms"]).to_numpy())
    return SparseRows(offsets, terms, values), table["toxic"].to_numpy()
