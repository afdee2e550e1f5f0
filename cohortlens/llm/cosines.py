"""Executor-side top-k cosine similarity search within each query's window."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MATCH_SCHEMA = "query_id long, vec_id long, score double"
_QUERY_BATCH_SIZE = 64
_PAIR_BATCH_SIZE = 4096

ArrowRows = pa.Table | pa.RecordBatch


def group_by_dimension(rows: ArrowRows) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Map each `embedding` dimension to its row indices and a matrix of their vectors.

    Vectors are scaled by powers of two, which prevents overflow and preserves cosine similarity.
    """
    dims = np.asarray(pc.list_value_length(rows["embedding"]))
    groups = {}
    for dim in np.unique(dims).tolist():
        embeddings = rows["embedding"].filter(dims == dim)
        matrix = np.asarray(pc.list_flatten(embeddings), np.float64).reshape(
            len(embeddings), dim
        )
        exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1]
        groups[dim] = np.flatnonzero(dims == dim), np.ldexp(matrix, -exponents)
    return groups


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm."""
    return matrix / _row_norms(matrix)[:, None]


def find_top_k_in_windows(
    queries: ArrowRows, rows: ArrowRows, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield each query's `k` nearest rows of the same dimension, plus one per duplicate id.

    `rows` must be sorted by ascending `place`; each query searches the range [`low`, `high`).
    Matrix multiplication rounds differently across blocks, so it is only used to select candidates.
    These are then rescored pairwise, making each pair's score bit-identical in any block.
    """
    query_groups = group_by_dimension(queries)
    row_groups = group_by_dimension(rows) if query_groups else {}
    for dim in query_groups.keys() & row_groups.keys():
        (query_indices, query_matrix), (row_indices, row_matrix) = (
            query_groups[dim],
            row_groups[dim],
        )
        ids, positions = (
            np.asarray(rows[name])[row_indices] for name in ("vec_id", "place")
        )
        query_columns = [
            np.asarray(queries[name])[query_indices]
            for name in ("vec_id", "low", "high")
        ]
        unit_vectors, limit, results = (
            normalize_rows(row_matrix),
            k + len(ids) - len(np.unique(ids)),
            [],
        )
        for start in range(0, len(query_matrix), _QUERY_BATCH_SIZE):
            batch = slice(start, start + _QUERY_BATCH_SIZE)
            query_ids, low, high = (column[batch, None] for column in query_columns)
            window = slice(*np.searchsorted(positions, [low.min(), high.max()]))
            approx_scores = normalize_rows(query_matrix[batch]) @ unit_vectors[window].T
            approx_scores[
                (query_ids == ids[window])
                | (positions[window] < low)
                | (positions[window] >= high)
            ] = -np.inf
            query, row = _select_top_candidates(approx_scores, limit)
            row += window.start
            scores = _compute_cosine_similarities(
                query_matrix[batch], query, row_matrix, row
            )
            order = np.lexsort((ids[row], -scores, query))
            top = order[np.arange(len(order)) - np.searchsorted(query, query) < limit]
            results.append((query_ids[query[top], 0], ids[row[top]], scores[top]))
        columns = [np.concatenate(column) for column in zip(*results)]
        yield pa.record_batch(columns, ["query_id", "vec_id", "score"])


def _select_top_candidates(
    approx_scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each row's top `k` scores, including ties within rounding error."""
    threshold = np.full((len(approx_scores), 1), -2.0)
    if approx_scores.shape[1] > k:
        threshold = np.maximum(
            np.partition(approx_scores, -k, axis=1)[:, [-k]] - 1e-12, threshold
        )
    return np.nonzero(approx_scores >= threshold)


def _row_norms(matrix: np.ndarray) -> np.ndarray:
    return np.sqrt((matrix * matrix).sum(axis=1))


def _compute_cosine_similarities(
    left: np.ndarray, i: np.ndarray, right: np.ndarray, j: np.ndarray
) -> np.ndarray:
    """Compute the cosine similarity of each `left[i]`, `right[j]` pair, in bounded batches."""
    scores = np.empty(len(i))
    for start in range(0, len(i), _PAIR_BATCH_SIZE):
        batch = slice(start, start + _PAIR_BATCH_SIZE)
        a, b = left[i[batch]], right[j[batch]]
        scores[batch] = (a * b).sum(axis=1) / (_row_norms(a) * _row_norms(b))
    return scores
