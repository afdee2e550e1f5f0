"""A NumPy factorization machine (Rendle, 2010) over hashed terms.

Each term has a linear weight and a vector of latent factors, and each pair of terms in a text adds
the dot product of their factors. This captures interactions that a linear model cannot, such as an
insult scoring higher alongside the mention of a group. Feature hashing replaces a vocabulary: terms
map to a fixed number of rows, and each training step updates only the rows for terms in its batch.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from cohortlens.llm.words import WordBlock, mix64, lengths_to_offsets, concat_ranges

TERM_BITS = 20
N_TERMS = 1 << TERM_BITS
# Word prefixes of these byte lengths are also terms, so that related word forms share features.
STEM_BYTES = (4, 6)
# A term independent of the label reaches this G statistic with probability of about 1e-5.
_MAX_G_STATISTIC = 20
# Relevance of a term that is uninformative on its own. It can still contribute to interactions.
_MIN_RELEVANCE = 0.08
_L2_PENALTY = 0.04
_LEARNING_RATE = 0.5
_INITIAL_ACCUMULATOR = 0.2
# Minimum number of steps between convergence checks, which only run at epoch boundaries.
_EVAL_INTERVAL_STEPS = 30


@dataclass(frozen=True)
class SparseRows:
    """A CSR matrix: row i has `values` for the `terms` in `offsets[i]:offsets[i + 1]`."""

    offsets: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    def per_entry(self, row_values: np.ndarray) -> np.ndarray:
        """Repeat each row's value once per entry in that row, along the last axis."""
        return np.repeat(row_values, np.diff(self.offsets), axis=-1)

    def per_row(self, entry_values: np.ndarray) -> np.ndarray:
        """Sum `entry_values` by row, along the last axis."""
        non_empty = np.diff(self.offsets) > 0
        sums = np.zeros((*entry_values.shape[:-1], len(non_empty)), entry_values.dtype)
        sums[..., non_empty] = np.add.reduceat(
            entry_values, self.offsets[:-1][non_empty], axis=-1
        )
        return sums

    def take(self, indices: np.ndarray) -> SparseRows:
        """Return the rows at the given indices."""
        sizes = self.offsets[indices + 1] - self.offsets[indices]
        entries = concat_ranges(self.offsets[indices], sizes)
        return SparseRows(
            lengths_to_offsets(sizes), self.terms[entries], self.values[entries]
        )


def term_bags(texts: pa.Array) -> SparseRows:
    """Build bag-of-words features from the hashed words and stems of untruncated texts.

    A term's value is the square root of its count divided by the fourth root of the text length,
    capped at 1. This downweights isolated words in long texts, while repeated terms remain strong.
    """
    words = WordBlock.without_punctuation(texts)
    word_row_indices = words.owners()
    hashes = [words.hashes()]
    row_indices = [word_row_indices]
    for size in STEM_BYTES:
        has_stem = words.lengths > size
        hashes.append(mix64(words.heads(size)[has_stem]))
        row_indices.append(word_row_indices[has_stem])
    terms = (np.concatenate(hashes) >> np.uint64(64 - TERM_BITS)).view(np.int64)
    pairs, counts = np.unique(
        np.concatenate(row_indices) << TERM_BITS | terms, return_counts=True
    )
    row_indices = pairs >> TERM_BITS
    values = np.minimum(np.sqrt(counts / np.sqrt(words.counts())[row_indices]), 1)
    offsets = lengths_to_offsets(np.bincount(row_indices, minlength=len(texts)))
    return SparseRows(
        offsets, (pairs & N_TERMS - 1).astype(np.int32), values.astype(np.float32)
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _compute_interactions(
    features: SparseRows, weighted: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each row's linear-plus-pairwise score and its factor sums, in linear time.

    `weighted` has one column per entry: the term's weight and factors, scaled by the entry's value.
    """
    sums = features.per_row(weighted)
    self_interactions = features.per_row(
        np.einsum("ij,ij->j", weighted[1:], weighted[1:])
    )
    return sums[0] + ((sums[1:] ** 2).sum(axis=0) - self_interactions) / 2, sums[1:]


@dataclass(frozen=True)
class FactorizationMachine:
    """A model with a `bias` and one row of `parameters` per hashed term (weight, then factors)."""

    bias: float
    parameters: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Predict the positive-class probability of each text."""
        features = term_bags(texts)
        weighted = np.multiply(
            self.parameters.take(features.terms, 0).T, features.values, order="C"
        )
        return _sigmoid(
            self.bias + _compute_interactions(features, weighted)[0].astype(float)
        )

    @classmethod
    def fit(
        cls,
        features: SparseRows,
        labels: np.ndarray,
        sample_weights: np.ndarray,
        rank: int,
        batch_rows: int = 128,
        tolerance: float = 0.003,
    ) -> FactorizationMachine:
        """Minimise the weighted log loss until it improves by less than `tolerance`.

        Uses a fixed random seed. With no training rows, the model predicts 0.5 for every text.
        """
        if not (n_samples := len(labels)):
            return cls(0.0, np.zeros((N_TERMS, 1), np.float32))
        rng, sample_weights = (
            np.random.default_rng(0),
            sample_weights / sample_weights.mean(),
        )
        prior_odds = (sample_weights @ labels + 0.5) / (
            sample_weights @ (1 - labels) + 0.5
        )
        optimizer = _AdaGradOptimizer(
            features, _relevance(features, labels, rng), np.log(prior_odds), rank, rng
        )
        n_batches = -(-n_samples // batch_rows)
        epochs_per_eval = -(-_EVAL_INTERVAL_STEPS // n_batches)
        loss_history = []
        while len(loss_history) < 2 or loss_history[-1] < loss_history[-2] - tolerance:
            permutations = (rng.permutation(n_samples) for _ in range(epochs_per_eval))
            batches = (
                indices
                for order in permutations
                for indices in np.array_split(order, n_batches)
            )
            losses = (
                optimizer.step(features.take(b), labels[b], sample_weights[b])
                for b in batches
            )
            loss_history.append(sum(losses) / (epochs_per_eval * n_samples))
        return cls(optimizer.bias, optimizer.unscaled())


def compute_loss_and_gradient(
    bias: float,
    params: np.ndarray,
    features: SparseRows,
    labels: np.ndarray,
    sample_weights: np.ndarray,
) -> tuple[float, float, np.ndarray]:
    """Compute the weighted log loss and its gradients with respect to `bias` and `params`.

    `params` has one column (weight, then factors) per term, indexed by `features.terms`.
    """
    weighted = params.take(features.terms, 1) * features.values
    margins, factor_sums = _compute_interactions(features, weighted)
    margins = margins + bias
    errors = (sample_weights * (_sigmoid(margins) - labels)).astype(params.dtype)
    linear_grads = features.per_entry(errors) * features.values
    entry_grads = [
        linear_grads,
        *(features.per_entry(factor_sums) - weighted[1:]) * linear_grads,
    ]
    gradient = np.array(
        [np.bincount(features.terms, g, params.shape[1]) for g in entry_grads],
        params.dtype,
    )
    loss = sample_weights @ (np.logaddexp(0, margins) - margins * labels)
    return float(loss), float(errors.sum()), gradient


class _AdaGradOptimizer:
    """Sparse AdaGrad optimizer that reads and updates only the rows for terms in each batch.

    Feature values are scaled by term relevance, so L2 regularization is strongest for terms that
    are least informative on their own. A term's penalty is split evenly across its occurrences.
    """

    def __init__(
        self,
        features: SparseRows,
        relevance: np.ndarray,
        bias: float,
        rank: int,
        rng: np.random.Generator,
    ):
        self.bias = float(bias)
        self._relevance = relevance
        self._holders = _holders(features.terms)
        self._model = np.zeros((N_TERMS, rank + 1), np.float32)
        for factor in self._model.T[1:]:
            factor[self._holders > 0] = rng.normal(
                0, 0.05, np.count_nonzero(self._holders)
            )
        # Squared-gradient accumulators for the bias, each weight and each term's factors.
        self._bias_squares = 1.0
        self._squares = np.full((2, N_TERMS), _INITIAL_ACCUMULATOR, np.float32)

    def step(
        self, batch: SparseRows, labels: np.ndarray, sample_weights: np.ndarray
    ) -> float:
        """Apply one mini-batch update and return the batch loss before the update."""
        terms, columns, counts = np.unique(
            batch.terms, return_inverse=True, return_counts=True
        )
        scaled_batch = SparseRows(
            batch.offsets, columns, batch.values * self._relevance[batch.terms]
        )
        params = self._model.take(terms, 0).T.copy()
        loss, bias_grad, gradient = compute_loss_and_gradient(
            self.bias, params, scaled_batch, labels, sample_weights
        )
        gradient += params * (_L2_PENALTY * counts / self._holders[terms])
        for accumulator, grads in zip(self._squares, (gradient[:1], gradient[1:])):
            accumulator[terms] += (grads**2).sum(axis=0) / max(len(grads), 1)
            grads /= np.sqrt(accumulator[terms])
        self._model[terms] = (params - _LEARNING_RATE * gradient).T
        self._bias_squares += bias_grad**2
        self.bias -= _LEARNING_RATE * bias_grad / self._bias_squares**0.5
        return loss

    def unscaled(self) -> np.ndarray:
        """Return parameters for unscaled features. Works in place, so training cannot continue."""
        return np.multiply(self._model, self._relevance[:, None], out=self._model)


def _holders(terms: np.ndarray) -> np.ndarray:
    return np.bincount(terms, minlength=N_TERMS).astype(np.float32)


def _relevance(
    features: SparseRows, labels: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Score each term's univariate relevance as its absolute log odds, weighted by confidence.

    Confidence is high if the association is significant, or if far fewer terms reach the same G
    statistic with permuted labels. The latter detects a large vocabulary of rare insults.
    """
    log_odds, g_stats = _compute_term_association(features, labels)
    permuted_g_stats = _compute_term_association(features, rng.permutation(labels))[1]
    tail_counts, permuted_tail_counts = (
        np.bincount(stats, minlength=_MAX_G_STATISTIC + 1)[::-1].cumsum()[::-1] + 1
        for stats in (g_stats, permuted_g_stats)
    )
    significance = np.arange(_MAX_G_STATISTIC + 1) / _MAX_G_STATISTIC
    confidence = np.maximum(significance, 1 - permuted_tail_counts / tail_counts) ** 4
    return _MIN_RELEVANCE + np.abs(log_odds) * confidence.astype(np.float32)[g_stats]


def _compute_term_association(
    features: SparseRows, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each term's log odds and its G statistic, rounded and capped at `_MAX_G_STATISTIC`."""
    doc_freqs = [
        _holders(features.terms[features.per_entry(labels == label)])
        for label in (0, 1)
    ]
    class_sizes = [int((labels == label).sum()) for label in (0, 1)]
    term_rate = sum(doc_freqs) / len(labels)

    def compute_g_component(observed: np.ndarray, expected: np.ndarray) -> np.ndarray:
        return (
            2 * observed * np.log(np.maximum(observed, 1) / np.maximum(expected, 1e-9))
        )

    g_statistic = sum(
        compute_g_component(observed, size * term_rate)
        + compute_g_component(size - observed, size * (1 - term_rate))
        for observed, size in zip(doc_freqs, class_sizes)
    )
    negative_rate, positive_rate = (
        (observed + 0.5) / (size + 1) for observed, size in zip(doc_freqs, class_sizes)
    )
    clipped_g_statistic = np.clip(g_statistic.round(), 0, _MAX_G_STATISTIC).astype(
        np.int8
    )
    return np.log(positive_rate / negative_rate), clipped_g_statistic
