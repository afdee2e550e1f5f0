"""Tests for PCA whitening against an eigendecomposition of the full covariance matrix."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from cohortlens.llm.grid import ExactMean, whiten_quantized_embeddings
from cohortlens.llm.jobs import whitened_embeddings
from cohortlens.llm.lanczos import compute_truncated_svd
from cohortlens.llm.whitening import WhiteningModel
from tests.llm.rows import with_conflicting_columns

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def make_matrix_with_singular_values(values: list[float], n_dims: int) -> np.ndarray:
    rng = np.random.default_rng(len(values))
    left, right = (
        np.linalg.qr(rng.normal(size=(n, len(values))))[0] for n in (400, n_dims)
    )
    return left * values @ right.T


def decompose_and_count_passes(
    matrix: np.ndarray, n_components: int, n_oversamples: int = 0
):
    passes, sum_of_squares = [], (matrix**2).sum()

    def compute_products(block):
        passes.append(u := matrix @ block)
        return matrix.T @ u, u.T @ u

    svd = compute_truncated_svd(
        compute_products, matrix.shape[1], n_components, sum_of_squares, n_oversamples
    )
    return svd, len(passes)


def assert_equals_brute_force(result_df, vectors: list[tuple]) -> None:
    n_dims = max(len(vector) for _, vector in vectors)
    quantized = [
        (i, [math.floor(256 * c) for c in v] + [0] * (n_dims - len(v)))
        for i, v in vectors
    ]
    distinct_points = np.array(sorted({tuple(x) for _, x in quantized}), object)
    n = len(distinct_points)
    sums = distinct_points.sum(axis=0)
    centred = ((n * distinct_points - sums) / n).astype(float)
    variances, eigenvectors = np.linalg.eigh(centred.T @ centred / n)
    variances = variances[::-1]
    eigenvectors = eigenvectors[:, ::-1]
    rows = result_df.collect()
    n_components = min(4, np.linalg.matrix_rank(centred))
    assert len(rows) == n_components * len(quantized)
    quantized.sort(key=lambda row: str(row[0]))
    scaled = np.array([n * np.array(x, object) - sums for _, x in quantized])
    for component_idx in range(n_components):
        component_rows = sorted(
            (r for r in rows if r.component == component_idx + 1),
            key=lambda r: str(r.vec_id),
        )
        assert [(r.vec_id, r.n, r.deviation) for r in component_rows] == [
            (i, n, sum(differences**2))
            for (i, _), differences in zip(quantized, scaled)
        ]
        expected = (
            (scaled / n).astype(float)
            @ eigenvectors[:, component_idx]
            / math.sqrt(variances[component_idx])
        )
        actual = np.array([row.whitened for row in component_rows])
        assert np.abs(actual * np.sign(actual @ expected) - expected).max() < 1e-10
        assert component_rows[0].explained == pytest.approx(
            variances[component_idx] / variances.sum(), rel=1e-12
        )
    assert (
        len({row.identity_error for row in rows}) == 1
        and rows[0].identity_error < 1e-10
    )


@pytest.mark.parametrize("count, spare", [(1, 0), (4, 0), (4, 4)])
@pytest.mark.parametrize(
    "values",
    [
        [1 + step / 1000 for step in range(50)],
        [1 + step / 1000 for step in range(49)],
        [5, 5, 5, 3, 3, *[1] * 40],
        [1] * 50,
        [1e3, 30, 2, 1, 0.9, 0.5],
        [7, 2],
    ],
    ids=[
        "crowded",
        "one_short_of_full_rank",
        "repeated",
        "all_equal",
        "graded",
        "rank_two",
    ],
)
def test_truncated_svd_returns_leading_singular_vectors(values, count, spare):
    matrix = make_matrix_with_singular_values(values, 50)
    svd, _ = decompose_and_count_passes(matrix, count, spare)
    assert svd.values == pytest.approx(sorted(values, reverse=True)[:count], rel=1e-9)
    assert np.allclose(svd.vectors.T @ svd.vectors, np.eye(len(svd.values)), atol=1e-13)
    residuals = matrix.T @ (matrix @ svd.vectors) - svd.vectors * svd.values**2
    assert np.abs(residuals).max() < 1e-12 * max(values) ** 2


def test_block_size_one_yields_bidiagonal_and_decaying_spectrum_converges_early():
    matrix = make_matrix_with_singular_values([1 / rank for rank in range(1, 301)], 300)
    bidiagonal = decompose_and_count_passes(matrix, 1)[0].bidiagonal
    assert (
        np.array_equal(bidiagonal, np.triu(np.tril(bidiagonal, 1)))
        and len(bidiagonal) < 15
    )
    assert decompose_and_count_passes(matrix, 4)[1] < 15


def test_whitened_corpus_embeddings_match_brute_force(spark, corpus_dir):
    embeddings = pq.read_table(f"{corpus_dir}/embeddings.parquet").to_pydict()
    result_df = whitened_embeddings(spark, corpus_dir)
    assert_equals_brute_force(
        result_df, list(zip(embeddings["vec_id"], embeddings["embedding"]))
    )
    dtypes = [dtype for _, dtype in result_df.dtypes]
    assert dtypes == ["bigint", "int", "bigint", "bigint", "double", "double", "double"]


def test_model_preserves_precision_with_large_offset_and_transforms_unseen_rows(spark):
    matrix = (
        np.random.default_rng(3).integers(-50, 50, size=(600, 7)) * np.arange(1, 8)
        + 1e9
    )
    df = spark.createDataFrame(pa.table({"embedding": matrix.tolist()})).repartition(5)
    model = WhiteningModel.fit(df, n_components=7)
    variances = np.linalg.eigvalsh(np.cov((matrix - 1e9).T, bias=True))[::-1]
    assert model.deviations**2 == pytest.approx(variances, rel=1e-11)
    whitened = np.array([row[0] for row in df.select(model.whiten()).collect()])
    assert np.allclose(np.cov(whitened.T, bias=True), np.eye(7), atol=1e-9)
    unseen_rows = [(1, None), (2, [math.nan]), (3, [*model.mean.tolist(), 5.0])]
    transformed_rows = (
        spark.createDataFrame(unseen_rows, VECTORS_SCHEMA)
        .select(model.whiten())
        .collect()
    )
    assert [row[0] for row in transformed_rows] == [None, None, [0] * 7]


def test_handles_edge_case_rows(spark):
    valid_rows = [
        (1, [1.0, -0.001, 0.5]),
        (1, [1.0, -0.001, 0.5]),
        (2, [1.001, -0.002, 0.5]),
        (3, []),
        (None, [0.25, 2.0, -3.0]),
        (5, [0.0, 0.0, 0.0]),
        (6, [0.75]),
        (7, [0.75, 0.001, 0.0]),
    ]
    invalid_rows = [
        (10, None),
        (11, [1.0, None]),
        (12, [math.nan] * 9),
        (13, [-math.inf, 0.0]),
    ]
    df = with_conflicting_columns(
        spark.createDataFrame(valid_rows + invalid_rows, VECTORS_SCHEMA)
    )
    assert_equals_brute_force(whiten_quantized_embeddings(df), valid_rows)
    for degenerate_df in (
        df.limit(0),
        df.filter("vec_id in (1, 2)"),
        df.filter("vec_id = 3"),
    ):
        assert whiten_quantized_embeddings(degenerate_df).count() == 0


def test_deviation_is_null_on_int64_overflow(spark):
    df = spark.createDataFrame([(1, [1e300]), (2, [-1e300])], VECTORS_SCHEMA)
    rows = sorted(whiten_quantized_embeddings(df).collect())
    assert [(row.deviation, round(row.whitened, 9)) for row in rows] == [
        (None, 1),
        (None, -1),
    ]


def test_entries_exceeding_16_bits_are_summed_exactly(spark):
    matrix = np.random.default_rng(5).normal(size=(40, 6)) * [900, 500, 300, 90, 9, 1]
    vectors = list(enumerate((matrix + [0, -3e5, 0, 2e4, 0, -7]).tolist()))
    assert_equals_brute_force(
        whiten_quantized_embeddings(spark.createDataFrame(vectors, VECTORS_SCHEMA)),
        vectors,
    )


MATRIX_ENTRY_STRATEGY = st.integers(-(2**32), 2**32) | st.integers(-(2**63), 2**63 - 1)


@given(
    st.lists(
        st.tuples(MATRIX_ENTRY_STRATEGY, MATRIX_ENTRY_STRATEGY, st.integers(0)),
        max_size=3,
    ),
    st.integers(1, 2**33),
)
@example([(3_037_000_499, 0, 0)], 1)
@example([(3_037_000_500, 0, 0)], 1)
@example([(2**32, 0, 0)], 1)
@example([(2**63 - 1, 2**63 - 2, 5)], 10**9)
def test_deviation_is_exact_up_to_int64_max(dimensions, n):
    columns = [(x, quotient, remainder % n) for x, quotient, remainder in dimensions]
    expected = sum(
        (n * (x - quotient) - remainder) ** 2 for x, quotient, remainder in columns
    )
    point, quotients, remainders = np.array(columns, np.int64).reshape(-1, 3).T
    actual = ExactMean(n, quotients, remainders).scaled_deviations(point[None])
    assert actual.to_pylist() == [expected if expected < 2**63 else None]
