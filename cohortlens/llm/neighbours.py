"""Approximate nearest neighbour search by cosine similarity, using multiple shifted Hilbert curves.

Nearby vectors tend to be close on a space-filling curve, unless a cell boundary separates them;
curves with different projections and shifts have different boundaries. Rows are range-partitioned
and sorted by their key on each curve, and each query is compared with a window of rows on either
side of it, including across range boundaries. Candidates from all curves are merged and ranked by
exact cosine similarity.

The number of curves and the window width depend on the data, so they are tuned empirically: brute
force finds the true neighbours of a few probe queries, and one pass counts the rows between each
probe and its neighbours on every curve. Each curve shuffles all vectors once, so extra curves are
used only when they save many comparisons.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    exists,
    forall,
    lit,
    row_number,
    xxhash64,
)

from cohortlens.llm.cosines import (
    MATCH_SCHEMA,
    ArrowRows,
    find_top_k_in_windows,
    group_by_dimension,
    normalize_rows,
)
from cohortlens.llm.frames import (
    join_with_auto_broadcast,
    share,
    use_small_batches,
    sum_vectors,
)
from cohortlens.llm.hilbert import KEY_TYPE, HilbertCurve
from cohortlens.llm.words import concat_ranges
from cohortlens.session import get_shuffle_partitions
from cohortlens.workspace import materialise_as_parquet

RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"
MIN_WINDOW_WIDTH = 32
_RANGE_ASSIGNMENT_SCHEMA = "curve int, range long, key binary, low long, high long, vec_id long, embedding {vector}"
_BLOCK_ROWS = 4096
_RANGE_ROWS = (1024, 16_384)
_ROWS_PER_SPLIT_POINT = 256
# Minimum number of vectors of a given dimension needed to estimate their distribution.
_MIN_SAMPLE_SIZE = 32
# Prefer fewer curves as long as the number of comparisons stays within this factor of the minimum.
_MAX_WORK_FACTOR = 2


class CurveSet:
    """Hilbert curves for each vector dimension, fitted to the sample where it has enough vectors."""

    def __init__(self, sample: ArrowRows, count: int):
        self.count = count
        self._curves = {
            dimension: self._fitted(matrix)
            for dimension, (_, matrix) in group_by_dimension(sample).items()
            if len(matrix) >= _MIN_SAMPLE_SIZE
        }

    def keys(self, rows: ArrowRows) -> np.ndarray:
        """Return the Hilbert keys as an array of shape (curves, rows)."""
        ids = np.asarray(rows["vec_id"])
        keys = np.empty((self.count, rows.num_rows), KEY_TYPE)
        for dimension, (indices, matrix) in group_by_dimension(rows).items():
            curves, unit_vectors = self._curves.get(dimension), normalize_rows(matrix)
            if curves is None:
                curves = self._fitted(
                    np.random.default_rng(0).normal(size=(_MIN_SAMPLE_SIZE, dimension))
                )
            keys[:, indices] = [
                curve.keys(unit_vectors, ids[indices]) for curve in curves[: self.count]
            ]
        return keys

    def _fitted(self, matrix: np.ndarray) -> list[HilbertCurve]:
        unit_vectors = normalize_rows(matrix)
        return [HilbertCurve.fit(unit_vectors, seed) for seed in range(self.count)]


@dataclass(frozen=True)
class SearchLayout:
    """The curves to search and the window `width`, in rows on either side of a query.

    `marks` holds the sorted split points that divide each curve into buckets, and `before` holds
    the bucket offsets: the total number of rows preceding each bucket.
    """

    orderings: CurveSet
    width: int
    marks: np.ndarray
    before: np.ndarray


@dataclass(frozen=True)
class HilbertKnnSearch:
    """Finds each query's `k` nearest neighbours in a DataFrame of `vec_id` and `embedding`.

    Uses between `min_curves` and `curves` curves. They are fitted on at most `sample_rows` rows and
    recall is measured on at most `probes` queries; every row is indexed. Results have `query_id`, a
    1-based `rank`, `vec_id` and the cosine similarity as `score`, ranked nearest first with ties
    broken by the smaller id. A query never matches its own id, and is only compared with vectors of
    the same dimension.

    Rows are dropped if their id or vector is null, or the vector is zero or has a null or
    non-finite component. Duplicate rows count once, and an id with multiple vectors is scored by
    its nearest one. Other columns are ignored. If there are no vectors or no queries, the result is
    empty.
    """

    k: int = 5
    curves: int = 24
    target_recall: float = 0.97
    sample_rows: int = 16_384
    probes: int = 256
    min_curves: int = 4

    def __post_init__(self):
        if self.k < 1 or not 1 <= self.min_curves <= self.curves:
            raise ValueError("k must be positive, and min_curves from 1 to curves")

    def nearest(self, vectors_df: DataFrame, queries_df: DataFrame) -> DataFrame:
        """Return the approximate nearest neighbours of each query."""
        return self.search(vectors_df, queries_df)[0]

    def search(
        self, vectors_df: DataFrame, queries_df: DataFrame
    ) -> tuple[DataFrame, SearchLayout | None]:
        """Return the nearest neighbours and the chosen layout, which indicates the search cost."""
        spark = vectors_df.sparkSession
        use_small_batches(spark)
        index_df = materialise_as_parquet(
            self._first_copies(_filter_valid_vectors(vectors_df))
        )
        valid_queries_df = materialise_as_parquet(
            _filter_valid_vectors(queries_df).distinct()
        )
        sample = _collect_sample(index_df, self.sample_rows)
        probes = _collect_sample(valid_queries_df, self.probes)
        if not (sample.num_rows and probes.num_rows):
            return spark.createDataFrame([], RESULT_SCHEMA), None
        layout = self._measure(index_df, sample, probes)
        k = self.k
        width = layout.width
        broadcast_layout = share(spark, layout)
        rows_per_task = layout.before[:, -1].sum() // get_shuffle_partitions(spark)
        range_rows = int(np.clip(max(rows_per_task // 4, width // 2), *_RANGE_ROWS))

        def assign_ranges(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in _iter_blocks(batches):
                yield from _assign_to_ranges(block, broadcast_layout.value, range_rows)

        combined_df = index_df.withColumn("is_query", lit(False)).unionByName(
            valid_queries_df.withColumn("is_query", lit(True))
        )
        schema = _RANGE_ASSIGNMENT_SCHEMA.format(
            vector=combined_df.schema["embedding"].dataType.simpleString()
        )
        candidates_df = (
            combined_df.mapInArrow(assign_ranges, schema)
            .repartitionByRange("curve", "range")
            .sortWithinPartitions("curve", "range", "key", "low")
            .drop("key")
            .mapInArrow(lambda batches: _search_ranges(batches, k, width), MATCH_SCHEMA)
        )
        return self._ranked(candidates_df), layout

    def choose(self, distances: np.ndarray) -> tuple[int, int]:
        """Choose the number of curves and the window width.

        `distances` has one row per curve and one column per (probe, true neighbour) pair. Each
        value is the number of positions between the two on that curve.
        """
        widths = np.full(len(distances), max(MIN_WINDOW_WIDTH, self.k))
        if distances.size:
            min_distances = np.minimum.accumulate(distances)
            required_widths = np.quantile(
                min_distances, self.target_recall, axis=1, method="higher"
            )
            widths = np.maximum(widths, required_widths)
        options = list(enumerate(widths.tolist(), 1))[self.min_curves - 1 :]
        min_cost = min(map(math.prod, options))
        return next(
            option
            for option in options
            if math.prod(option) <= _MAX_WORK_FACTOR * min_cost
        )

    def _measure(
        self, index_df: DataFrame, sample: pa.Table, probes: pa.Table
    ) -> SearchLayout:
        curve_set = CurveSet(sample, self.curves)
        pair_keys = [
            curve_set.keys(side) for side in self._true_pairs(index_df, probes)
        ]
        sample_keys = curve_set.keys(
            sample.slice(0, index_df.count() // _ROWS_PER_SPLIT_POINT)
        )
        split_points = np.sort(np.hstack([sample_keys, *pair_keys]), axis=1)
        offsets = _compute_bucket_offsets(index_df, curve_set, split_points)
        probe_pos, neighbour_pos = (
            np.take_along_axis(offsets, _find_bucket_indices(split_points, keys), 1)
            for keys in pair_keys
        )
        curve_set.count, width = self.choose(np.abs(probe_pos - neighbour_pos))
        return SearchLayout(
            curve_set,
            width,
            split_points[: curve_set.count],
            offsets[: curve_set.count],
        )

    def _first_copies(self, df: DataFrame) -> DataFrame:
        """Keep the `k` + 1 smallest ids per duplicated vector, as no others can appear in a result.

        Duplicates are detected with a 96-bit hash, which avoids shuffling the unique vectors.
        """
        hash_cols = ["long_hash", "short_hash"]
        hashed_df = df.withColumns(
            dict(zip(hash_cols, (xxhash64("embedding"), F.hash("embedding"))))
        )
        id_rank = row_number().over(Window.partitionBy(*hash_cols).orderBy("vec_id"))
        duplicates_df = materialise_as_parquet(
            hashed_df.groupBy(*hash_cols, "vec_id")
            .count()
            .withColumn("place", id_rank)
            .filter(col("place") <= self.k + 1)
            .groupBy(*hash_cols)
            .agg(F.max("vec_id").alias("last_id"), F.sum("count").alias("copies"))
            .filter(col("copies") > 1)
        )
        n_duplicates = duplicates_df.count()
        unique_df = join_with_auto_broadcast(
            hashed_df, duplicates_df, hash_cols, "left_anti", n_duplicates
        )
        capped_df = join_with_auto_broadcast(
            hashed_df, duplicates_df, hash_cols, "inner", n_duplicates
        ).filter("vec_id <= last_id")
        return unique_df.select(*df.columns).unionByName(
            capped_df.select(*df.columns).distinct()
        )

    def _ranked(self, candidates_df: DataFrame) -> DataFrame:
        max_scores_df = candidates_df.groupBy("query_id", "vec_id").agg(
            F.max("score").alias("score")
        )
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        ranked_df = max_scores_df.withColumn(
            "rank", row_number().over(rank_window)
        ).filter(col("rank") <= self.k)
        return ranked_df.select("query_id", "rank", "vec_id", "score")

    def _true_pairs(
        self, index_df: DataFrame, probes: pa.Table
    ) -> tuple[pa.Table, pa.Table]:
        """Return row-aligned tables of probes and their exact nearest neighbours.

        Runs a brute-force search by placing every row in a single window.
        """
        k = self.k
        probe_queries = _with_columns(probes, low=0, high=1)

        def brute_force_search(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from find_top_k_in_windows(
                    probe_queries, _with_columns(pa.table(batch), place=0), k
                )

        ground_truth_df = self._ranked(
            index_df.mapInArrow(brute_force_search, MATCH_SCHEMA)
        )
        neighbours = index_df.join(broadcast(ground_truth_df), "vec_id").toArrow()
        probe_indices = pc.index_in(
            neighbours["query_id"], value_set=probes["vec_id"].combine_chunks()
        )
        return probes.take(probe_indices), neighbours


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    vector = col("embedding")
    if df.schema["embedding"].dataType.simpleString() != "array<float>":
        vector = vector.cast("array<double>")
    is_finite = forall(vector, lambda x: F.abs(x) < math.inf)
    return df.select(col("vec_id").cast("long"), vector.alias("embedding")).filter(
        col("vec_id").isNotNull() & is_finite & exists(vector, lambda x: x != 0)
    )


def _collect_sample(df: DataFrame, size: int) -> pa.Table:
    return df.orderBy(xxhash64("vec_id")).limit(size).toArrow()


def _with_columns(table: pa.Table, **columns: np.ndarray | int) -> pa.Table:
    """Select `vec_id` and `embedding`, and append the given columns."""
    extra_columns = {
        name: np.full(table.num_rows, values) for name, values in columns.items()
    }
    return pa.table(
        {"vec_id": table["vec_id"], "embedding": table["embedding"], **extra_columns}
    )


def _iter_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, _BLOCK_ROWS):
            yield batch.slice(start, _BLOCK_ROWS)


def _find_bucket_indices(split_points: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return each key's bucket index on each curve. Split points are inclusive lower bounds."""
    return np.array(
        [
            np.searchsorted(curve_splits, curve_keys, "right")
            for curve_splits, curve_keys in zip(split_points, keys)
        ]
    )


def _compute_bucket_offsets(
    df: DataFrame, curve_set: CurveSet, split_points: np.ndarray
) -> np.ndarray:
    """Return, per curve, the number of rows before each bucket, followed by the total row count."""
    shape = len(split_points), split_points.shape[1] + 2
    broadcast_state = share(df.sparkSession, (curve_set, split_points))

    def count_bucket_rows(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        (curves, splits), counts = broadcast_state.value, np.zeros(shape, np.int64)
        for block in _iter_blocks(batches):
            np.add.at(
                counts,
                (
                    np.c_[: shape[0]],
                    _find_bucket_indices(splits, curves.keys(block)) + 1,
                ),
                1,
            )
        yield pa.record_batch({"counts": [counts.ravel()]})

    counts_df = df.mapInArrow(count_bucket_rows, "counts array<long>")
    return (
        sum_vectors(counts_df, "counts", math.prod(shape)).reshape(shape).cumsum(axis=1)
    )


def _assign_to_ranges(
    batch: pa.RecordBatch, layout: SearchLayout, range_rows: int
) -> Iterator[pa.RecordBatch]:
    """Assign each row to one range per curve, and each query to all ranges its window may overlap.

    A range is a run of consecutive buckets, identified by its starting row offset. `low` and `high`
    are set only for queries, and bound the window at bucket granularity.
    """
    keys = layout.orderings.keys(batch)
    is_query = np.asarray(batch["is_query"])
    for curve_index, (buckets, offsets) in enumerate(
        zip(_find_bucket_indices(layout.marks, keys), layout.before)
    ):
        range_starts = offsets[
            np.flatnonzero(np.diff(offsets // range_rows, prepend=-1))
        ]
        low = np.maximum(offsets[buckets] - is_query * (layout.width + 1), 0)
        high = np.where(is_query, offsets[buckets + 1] + layout.width, low + 1)
        first_range = np.searchsorted(range_starts, low, "right") - 1
        range_counts = np.searchsorted(range_starts, high) - first_range
        row_indices = np.repeat(np.arange(batch.num_rows), range_counts)
        yield pa.record_batch(
            {
                "curve": np.full(len(row_indices), curve_index, np.int32),
                "range": range_starts[concat_ranges(first_range, range_counts)],
                "key": pa.array(
                    keys[curve_index, row_indices], pa.binary(keys.itemsize)
                ).cast(pa.binary()),
                "low": pa.array(low[row_indices], mask=~is_query[row_indices]),
                "high": pa.array(high[row_indices], mask=~is_query[row_indices]),
                **{
                    name: batch[name].take(row_indices)
                    for name in ("vec_id", "embedding")
                },
            }
        )


def _search_ranges(
    batches: Iterable[pa.RecordBatch], k: int, width: int
) -> Iterator[pa.RecordBatch]:
    """Run a sliding-window search over each range.

    Only one window width of rows, plus the queries with open windows, is buffered between batches.
    """

    def iter_range_chunks() -> Iterator[tuple[list[int], pa.Table]]:
        for batch in batches:
            keys = np.column_stack(
                [np.asarray(batch[name]) for name in ("curve", "range")]
            )
            starts = np.flatnonzero(np.diff(keys, axis=0, prepend=-1).any(axis=1))
            for start, end in pairwise([*starts, batch.num_rows]):
                yield keys[start].tolist(), pa.table(batch.slice(start, end - start))

    for (_, row_offset), chunks in groupby(iter_range_chunks(), lambda item: item[0]):
        buffered_rows, pending_queries = [], []
        for _, chunk in chunks:
            is_query = np.asarray(chunk["low"].is_valid())
            positions = row_offset + np.cumsum(~is_query)
            row_offset = positions[-1]
            query_rows = chunk.filter(is_query)
            rows = _with_columns(
                chunk.filter(~is_query), place=positions[~is_query] - 1
            )
            queries = _with_columns(
                query_rows,
                low=np.maximum(query_rows["low"], positions[is_query] - width - 1),
                high=np.minimum(query_rows["high"], positions[is_query] + width),
            )
            candidate_rows = pa.concat_tables([*buffered_rows, rows])
            yield from find_top_k_in_windows(queries, candidate_rows, k)
            for earlier_queries in pending_queries:
                yield from find_top_k_in_windows(earlier_queries, rows, k)
            active_queries = pa.concat_tables([*pending_queries, queries])
            pending_queries = [
                active_queries.filter(np.asarray(active_queries["high"]) > row_offset)
            ]
            buffered_rows = [candidate_rows[-width - 1 :]]
