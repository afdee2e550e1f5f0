"""Tests for approximate nearest neighbour search against a brute-force reference."""

from __future__ import annotations

import math
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cohortlens.llm.frames import BATCH_BYTES_SETTING, BROADCAST_ROWS_SETTING
from cohortlens.llm.hilbert import compute_hilbert_keys
from cohortlens.llm.jobs import nearest_embeddings
from cohortlens.llm.neighbours import MIN_WINDOW_WIDTH, HilbertKnnSearch
from tests.llm.rows import with_conflicting_columns

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def verify_and_compute_recall(
    results: list, matrix: np.ndarray, query_stride: int
) -> float:
    """Verify each query's scores and ranks, then return recall@5."""
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    hits = 0
    query_ids = range(0, len(matrix), query_stride)
    for query_id in query_ids:
        neighbours = sorted(
            (row for row in results if row.query_id == query_id),
            key=lambda row: row.rank,
        )
        cosines = unit_vectors @ unit_vectors[query_id]
        assert [row.rank for row in neighbours] == [1, 2, 3, 4, 5]
        assert neighbours == sorted(
            neighbours, key=lambda row: (-row.score, row.vec_id)
        )
        assert [row.score for row in neighbours] == pytest.approx(
            cosines[[r.vec_id for r in neighbours]], abs=1e-12
        )
        cosines[query_id] = -2
        hits += len(
            {r.vec_id for r in neighbours}
            & {*np.argsort(-cosines.round(13), kind="stable")[:5]}
        )
    return hits / 5 / len(query_ids)


@pytest.mark.parametrize("axes, bits", [(2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(2**bits), repeat=axes)))
    keys = [key.tobytes() for key in compute_hilbert_keys(cells.T, bits)]
    assert len(set(keys)) == len(cells)
    path = cells[sorted(range(len(cells)), key=keys.__getitem__)]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_recall_on_corpus_embeddings(spark, shared_tables):
    data_dir = shared_tables("sf0.1")
    matrix = np.array(
        pq.read_table(f"{data_dir}/embeddings.parquet")
        .sort_by("vec_id")["embedding"]
        .to_pylist()
    )
    assert (
        verify_and_compute_recall(
            nearest_embeddings(spark, data_dir).collect(), matrix, 50
        )
        >= 0.9
    )


def test_recall_generalises_beyond_probes_with_clusters_and_duplicates(spark):
    rng = np.random.default_rng(6)
    matrix = rng.normal(size=(6000, 24))
    matrix[:2000] = matrix[0]
    matrix[2000:3000] = matrix[2000] + rng.normal(size=(1000, 24)) / 200
    matrix = rng.permutation(matrix)
    df = spark.createDataFrame(
        pa.table({"vec_id": range(6000), "embedding": matrix.tolist()})
    )
    search = HilbertKnnSearch(curves=8, sample_rows=1000, probes=100)
    assert (
        verify_and_compute_recall(
            search.nearest(df, df.filter("vec_id % 20 = 0")).collect(), matrix, 20
        )
        >= 0.9
    )


def test_uses_more_curves_only_when_they_reduce_comparisons():
    assert HilbertKnnSearch(curves=8).choose(np.full((8, 100), 50)) == (4, 50)
    # Each neighbour is close on one curve only, and far away on all the others.
    distances = np.where(np.arange(8)[:, None] == np.arange(100) % 8, 3, 900)
    assert HilbertKnnSearch(curves=8).choose(distances) == (8, MIN_WINDOW_WIDTH)


def test_window_width_is_measured_in_full_table_rows_with_small_sample(spark):
    rng, n_rows = np.random.default_rng(1), 20_000
    matrix = rng.normal(size=(n_rows // 20, 24)).repeat(20, axis=0)
    matrix = rng.permutation(matrix + rng.normal(size=matrix.shape) / 20)
    df = spark.createDataFrame(
        pa.table({"vec_id": range(n_rows), "embedding": list(matrix)})
    )
    neighbours_df, layout = HilbertKnnSearch(sample_rows=40).search(
        df, df.filter("vec_id % 50 = 0")
    )
    assert verify_and_compute_recall(neighbours_df.collect(), matrix, 50) >= 0.9
    assert 2 * layout.width * layout.orderings.count < n_rows / 40


def test_vectors_match_only_neighbours_of_same_dimension(spark):
    matrix = np.random.default_rng(4).normal(size=(500, 4))
    rare_dim_rows = [
        (-1, [1.0, 0.0]),
        (-2, [1.0, 1.0]),
        (-3, [-1.0, 0.0]),
        (-4, [2.0]),
        (-5, [1.0] * 9),
    ]
    df = spark.createDataFrame(
        [*enumerate(matrix.tolist()), *rare_dim_rows, (-6, [3.0])], VECTORS_SCHEMA
    )
    results = HilbertKnnSearch(sample_rows=100).nearest(df, df).collect()
    assert verify_and_compute_recall(results, matrix, 1) >= 0.9
    assert sorted(row[:3] for row in results if row.query_id in (-1, -4, -5)) == [
        (-4, 1, -6),
        (-1, 1, -2),
        (-1, 2, -3),
    ]


def test_results_do_not_depend_on_batch_size_or_broadcast_threshold(spark, configure):
    matrix = np.random.default_rng(2).normal(size=(300, 8))
    matrix[:100] = matrix[0]
    df = spark.createDataFrame(
        pa.table({"vec_id": range(300), "embedding": matrix.tolist()})
    )
    df = df.union(df.filter("vec_id % 7 = 0"))
    baseline = sorted(HilbertKnnSearch().nearest(df, df).collect())
    assert verify_and_compute_recall(baseline, matrix, 1) >= 0.9
    configure({BATCH_BYTES_SETTING: 2000, BROADCAST_ROWS_SETTING: 0})
    assert sorted(HilbertKnnSearch().nearest(df, df).collect()) == baseline


def test_top_k_neighbours_are_deduplicated_by_id(spark):
    rows = [(0, [1.0, 0.0]), *((1, [1.0, step / 100]) for step in range(1, 9))]
    df = spark.createDataFrame(
        [*rows, (2, [1.0, 1.0]), (3, [0.0, 1.0])], VECTORS_SCHEMA
    )
    neighbours_df = (
        HilbertKnnSearch(k=3).nearest(df, df.filter("vec_id = 0")).orderBy("rank")
    )
    assert [row.vec_id for row in neighbours_df.collect()] == [1, 2, 3]


def test_handles_edge_case_rows(spark):
    rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (7, [2.0, 0.0]),
        (-3, [1e300, 0.0]),
        (4, [0.0, 1.0]),
        (5, [-1.0, 0.0]),
        (10, None),
        (11, [0.0, 0.0]),
        (12, [1.0, None]),
        (13, [math.nan, 1.0]),
        (14, [math.inf, 1.0]),
        (15, []),
        (16, [1.0, 0.0, 0.0]),
        (None, [1.0, 0.0]),
    ]
    df = with_conflicting_columns(spark.createDataFrame(rows, VECTORS_SCHEMA))
    neighbours_df = (
        HilbertKnnSearch()
        .nearest(df, df.filter("vec_id = 0 or vec_id > 9"))
        .orderBy("rank")
    )
    assert [tuple(row) for row in neighbours_df.collect()] == [
        (0, 1, -3, 1),
        (0, 2, 7, 1),
        (0, 3, 4, 0),
        (0, 4, 5, -1),
    ]
    single_row_df = df.filter("vec_id = 4")
    assert (
        HilbertKnnSearch().nearest(single_row_df, single_row_df).count()
        == HilbertKnnSearch().nearest(df.limit(0), df).count()
        == 0
    )
