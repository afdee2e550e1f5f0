"""Cluster near-duplicate documents using sketches, LSH banding and verification on full shingle sets.

Only the clusters are needed, so pairs that are already connected need not be compared. This keeps
the cost near linear even when a single bucket holds a third of the corpus:

1. Documents with identical shingle sets are deduplicated to one representative.
2. Each bucket member is compared only with the bucket's most central member.
3. Documents in buckets that still span several clusters go through an exact similarity join with
   prefix filtering (Chaudhuri et al., 2006). Two of them can match only through shingles that occur
   in several clusters, and their rarest shared shingle must be followed by enough more frequent
   ones. This prunes the typical document that only quotes a common passage. Within the join, a
   bitmap filter prunes most pages that only share a template. All remaining pairs are verified.

The clusters therefore reflect every match that an all-pairs comparison within each bucket would
find, with no cap on bucket size or candidate count.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    arrow_udf,
    bit_count,
    bit_xor,
    coalesce,
    col,
    count,
    desc,
    desc_nulls_last,
    explode,
    first,
    get,
    greatest,
    least,
    row_number,
    struct,
    xxhash64,
)

from cohortlens.llm.frames import (
    join_with_auto_broadcast,
    get_quoted_columns,
    text_or_empty,
    use_small_batches,
)
from cohortlens.llm.sketching import (
    PARITY_WORDS,
    parities,
    compute_shingle_lists,
    compute_signatures,
)
from cohortlens.operators.components import find_connected_components
from cohortlens.operators.joins import skew_join
from cohortlens.operators.pairs import fan_out_join
from cohortlens.workspace import materialise_as_parquet

_SIGNATURE_SCHEMA = "struct<size long, fingerprint binary, buckets array<long>>"


@dataclass(frozen=True)
class NearDuplicateDetector:
    """Matches documents whose shingle sets have a Jaccard similarity of at least `threshold_percent`.

    Text is split on ASCII whitespace and only A to Z are lowercased. A text with fewer than
    `shingle_words` words forms a single shingle. There are no false positives. With the default 40
    bands of 5 rows, the probability that a pair shares no bucket is about 1 in 50,000 at exactly
    75% similarity and 1 in 10^10 at 85%.

    Null or blank texts have no shingles and match nothing, and long texts are not truncated. Rows
    that share a `doc_id` are treated as one document, which can match through any of their texts
    and takes the largest shingle count. Rows with a null ID are not clustered. Other columns are
    ignored, and empty input produces an empty result.
    """

    threshold_percent: int = 75
    shingle_words: int = 5
    bands: int = 40
    rows_per_band: int = 5

    def classes(self, documents: DataFrame) -> DataFrame:
        """Return `n_shingles`, `component_id` (the cluster's minimum ID), `kept` and `n_rows` per document."""
        use_small_batches(documents.sparkSession)
        texts = documents.filter(col("doc_id").isNotNull()).select(
            "doc_id", text_or_empty().alias("text")
        )
        signatures = materialise_as_parquet(
            texts.select("doc_id", self._signature().alias("of")).select(
                "doc_id", "of.*"
            )
        )
        roots = self._roots(texts, signatures.filter(col("size") > 0))
        doc_stats = signatures.groupBy("doc_id").agg(
            F.max("size").alias("n_shingles"), count("*").alias("n_rows")
        )
        return _add_cluster_labels(doc_stats, roots).select(
            "doc_id",
            "n_shingles",
            col("label").alias("component_id"),
            (col("label") == col("doc_id")).alias("kept"),
            "n_rows",
        )

    def remove(self, documents: DataFrame) -> DataFrame:
        """Deduplicate to one row per cluster, keeping the minimum ID. Rows with a null ID are retained."""
        duplicates = materialise_as_parquet(
            self.classes(documents).filter(~col("kept") | (col("n_rows") > 1))
        )
        deduplicated_df = join_with_auto_broadcast(
            documents, duplicates.select("doc_id"), "doc_id", "left_anti"
        )
        repeated_ids = duplicates.filter("kept").select("doc_id")
        if not repeated_ids.isEmpty():
            repeated_rows = join_with_auto_broadcast(
                documents, repeated_ids, "doc_id", "left_semi"
            )
            text_desc_window = Window.partitionBy("doc_id").orderBy(
                desc_nulls_last("text")
            )
            deduplicated_df = deduplicated_df.unionByName(
                _first_row_per_group(repeated_rows, text_desc_window)
            )
        return deduplicated_df.select(*get_quoted_columns(documents))

    def _roots(self, texts: DataFrame, signatures: DataFrame) -> DataFrame:
        """Map each `node` connected to a smaller ID to its component's minimum ID, the `root`."""
        representatives = materialise_as_parquet(
            signatures.groupBy("fingerprint").agg(
                F.min("doc_id").alias("doc_id"),
                count("*").alias("copies"),
                first("size").alias("size"),
                first("buckets").alias("buckets"),
            )
        )
        duplicate_groups = representatives.filter(col("copies") > 1).selectExpr(
            "fingerprint", "doc_id AS b"
        )
        duplicate_edges = skew_join(
            signatures.selectExpr("fingerprint", "doc_id AS a"),
            duplicate_groups,
            "fingerprint",
        )

        members = materialise_as_parquet(_get_shared_bucket_members(representatives))
        candidate_ids = materialise_as_parquet(members.select("doc_id").distinct())
        shingle_sets = materialise_as_parquet(
            join_with_auto_broadcast(
                texts, candidate_ids, "doc_id", "left_semi"
            ).select("doc_id", self._shingles().alias("shingles"))
        )
        edges = self._confirmed(self._pairs_with_centre(members), shingle_sets)
        roots = find_connected_components(
            edges.unionByName(duplicate_edges.select("a", "b")), "a", "b"
        )

        unresolved_docs = materialise_as_parquet(
            _get_multi_cluster_members(_add_cluster_labels(members, roots))
        )
        if unresolved_docs.isEmpty():
            return roots
        cross_cluster_edges = materialise_as_parquet(
            self._confirmed(
                self._pairs_across_classes(unresolved_docs, shingle_sets), shingle_sets
            )
        )
        if cross_cluster_edges.isEmpty():
            return roots
        return find_connected_components(
            cross_cluster_edges.unionByName(roots.toDF("a", "b")), "a", "b"
        )

    def _signature(self) -> Column:
        settings = self.shingle_words, self.bands, self.rows_per_band

        def compute_batch_signatures(texts: pa.Array) -> pa.Array:
            return compute_signatures(texts, *settings)

        return arrow_udf(compute_batch_signatures, _SIGNATURE_SCHEMA)("text")

    def _shingles(self) -> Column:
        shingle_words = self.shingle_words

        def compute_batch_shingles(texts: pa.Array) -> pa.Array:
            return compute_shingle_lists(texts, shingle_words)

        return arrow_udf(compute_batch_shingles, "array<long>")("text")

    def _enough(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Check whether sets of these sizes sharing `overlap` shingles meet the Jaccard threshold."""
        return 100 * overlap >= self.threshold_percent * (size + other_size - overlap)

    def _pairs_with_centre(self, members: DataFrame) -> DataFrame:
        most_central = F.max(struct("centrality", "doc_id", "size"))
        centres = members.groupBy("bucket").agg(most_central.alias("centre"))
        size, centre = col("size"), col("centre")
        return (
            skew_join(members, centres, "bucket")
            .filter(col("doc_id") != centre.doc_id)
            .filter(self._enough(least(size, centre.size), size, centre.size))
            .select(col("doc_id").alias("a"), centre.doc_id.alias("b"))
        )

    def _pairs_across_classes(
        self, unresolved_docs: DataFrame, shingle_sets: DataFrame
    ) -> DataFrame:
        """Generate cross-cluster candidate pairs by prefix filtering on the rarest shared shingle.

        At a pair's rarest shared shingle, the smaller `rest` (suffix length) is an upper bound on
        the overlap. Documents in a shingle's dominant cluster (`main`) are paired only with those
        in other clusters, never with each other. Shingles that occur in the same set of documents
        share a single join key, `passage`.
        """
        suffix_length, size = col("rest"), col("size")
        prefixes = materialise_as_parquet(
            _find_cross_cluster_shingles(unresolved_docs, shingle_sets).filter(
                self._enough(suffix_length, size, suffix_length)
            )
        )
        per_cluster_stats = prefixes.groupBy("shingle", "label").agg(
            count("*").alias("holders"),
            F.min("size").alias("smallest"),
            bit_xor(xxhash64("doc_id")).alias("passage"),
        )
        multi_cluster_shingles = (
            per_cluster_stats.groupBy("shingle")
            .agg(
                count("*").alias("classes"),
                F.max(struct("holders", "label")).label.alias("main"),
                F.min("smallest").alias("smallest"),
                bit_xor("passage").alias("passage"),
            )
            .filter(col("classes") > 1)
        )
        minority_prefixes = materialise_as_parquet(
            skew_join(prefixes, multi_cluster_shingles, "shingle")
            .filter(col("label") != col("main"))
            .filter(
                self._enough(suffix_length, size, greatest("smallest", suffix_length))
            )
        )
        passages = minority_prefixes.select("shingle", "passage").distinct()
        postings = materialise_as_parquet(
            _group_by_passage(skew_join(prefixes, passages, "shingle"))
        )
        bitmaps = materialise_as_parquet(
            _build_shingle_bitmaps(
                shingle_sets,
                materialise_as_parquet(postings.select("doc_id").distinct()),
            )
        )
        other_struct = struct("doc_id", "label", "size", "rest", "bits").alias("other")
        left = skew_join(postings, bitmaps, "doc_id")
        right = skew_join(
            _group_by_passage(minority_prefixes, "main"), bitmaps, "doc_id"
        )
        right = right.select("passage", "main", other_struct)
        other = col("other")
        threshold = self.threshold_percent
        hamming_distance = sum(
            bit_count(get("bits", word).bitwiseXOR(get(other.bits, word)))
            for word in range(PARITY_WORDS)
        )
        return (
            fan_out_join(left, right, ["passage"], "doc_id", sized_by=postings)
            .filter((col("label") == col("main")) | (col("label") < other.label))
            .filter(self._enough(least(suffix_length, other.rest), size, other.size))
            .filter(
                (100 + threshold) * hamming_distance
                <= (100 - threshold) * (size + other.size)
            )
            .select(col("doc_id").alias("a"), other.doc_id.alias("b"))
        )

    def _confirmed(self, pairs: DataFrame, shingle_sets: DataFrame) -> DataFrame:
        """Return the pairs (`a`, `b`) whose full shingle sets meet the Jaccard threshold."""
        sets_a = shingle_sets.toDF("a", "first")
        sets_b = shingle_sets.toDF("b", "second")
        joined_df = skew_join(skew_join(pairs.distinct(), sets_b, "b"), sets_a, "a")
        sizes = (F.size(name).cast("long") for name in ("first", "second"))
        # Same predicate as `_enough`, solved for the overlap so the sets are intersected only once.
        min_scaled_overlap = self.threshold_percent * sum(sizes)
        overlap = F.size(array_intersect("first", "second")).cast("long")
        return joined_df.filter(
            (100 + self.threshold_percent) * overlap >= min_scaled_overlap
        ).select("a", "b")


def _first_row_per_group(df: DataFrame, window: Window) -> DataFrame:
    ranked_df = df.select(
        struct(*get_quoted_columns(df)).alias("row"), row_number().over(window)
    )
    return ranked_df.toDF("row", "number").filter(col("number") == 1).select("row.*")


def _add_cluster_labels(df: DataFrame, roots: DataFrame) -> DataFrame:
    """Add each document's cluster `label`, defaulting to its own `doc_id`."""
    joined_df = skew_join(df, roots.toDF("doc_id", "label"), "doc_id", "left")
    return joined_df.withColumn("label", coalesce("label", "doc_id"))


def _get_shared_bucket_members(representatives: DataFrame) -> DataFrame:
    """Return members of multi-document buckets, with the total size of those buckets as `centrality`."""
    memberships = representatives.select(
        "doc_id", "size", explode("buckets").alias("bucket")
    )
    shared_buckets = memberships.groupBy("bucket").count().filter(col("count") > 1)
    centrality = F.sum("count").over(Window.partitionBy("doc_id"))
    return (
        skew_join(memberships, shared_buckets, "bucket")
        .withColumn("centrality", centrality)
        .drop("count")
    )


def _get_multi_cluster_members(members: DataFrame) -> DataFrame:
    """Return the `doc_id` and `label` of each member of a bucket that spans multiple clusters."""
    multi_cluster_buckets = (
        members.groupBy("bucket")
        .agg(_has_multiple_clusters().alias("mixed"))
        .filter("mixed")
    )
    return (
        skew_join(members, multi_cluster_buckets, "bucket", "left_semi")
        .select("doc_id", "label")
        .distinct()
    )


def _group_by_passage(postings: DataFrame, *extra_cols: str) -> DataFrame:
    key_cols = "passage", "doc_id", "label", "size"
    return postings.groupBy(*key_cols, *extra_cols).agg(F.max("rest").alias("rest"))


def _build_shingle_bitmaps(shingle_sets: DataFrame, doc_ids: DataFrame) -> DataFrame:
    bitmap = arrow_udf(parities, "array<long>")("shingles")
    return join_with_auto_broadcast(
        shingle_sets, doc_ids, "doc_id", "left_semi"
    ).select("doc_id", bitmap.alias("bits"))


def _has_multiple_clusters() -> Column:
    return F.min("label") != F.max("label")


def _find_cross_cluster_shingles(
    unresolved_docs: DataFrame, shingle_sets: DataFrame
) -> DataFrame:
    """Return each document's cross-cluster shingles, with their rarest-first suffix length as `rest`."""
    shingles = shingle_sets.join(unresolved_docs, "doc_id").select(
        "doc_id",
        "label",
        F.size("shingles").cast("long").alias("size"),
        explode("shingles").alias("shingle"),
    )
    cross_cluster_shingles = (
        shingles.groupBy("shingle")
        .agg(count("*").alias("holders"), _has_multiple_clusters().alias("crosses"))
        .filter("crosses")
    )
    frequency_desc_window = Window.partitionBy("doc_id").orderBy(
        desc("holders"), "shingle"
    )
    return skew_join(shingles, cross_cluster_shingles, "shingle").select(
        "doc_id",
        "label",
        "size",
        "shingle",
        count("*").over(frequency_desc_window).alias("rest"),
    )
