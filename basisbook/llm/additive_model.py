"""A generalised additive classifier with pairwise interactions.

The log-odds are a sum of table lookups: one table per feature and one per selected feature pair
(Lou et al., "Accurate Intelligible Models with Pairwise Interactions", 2013). Cyclic gradient
boosting updates each table in turn by fitting a shallow tree to that table's bins only. Pairs are
ranked by the gain of their best tree on the residuals of the main effects.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

_NUM_BINS = 256
_NUM_PAIR_BINS = 32
_LEARNING_RATE = 0.05
# Added to each leaf's Hessian sum to shrink leaves with few samples towards 0.
_L2_PENALTY = 5.0

# The indices of the features that key a lookup table.
Term = tuple[int, ...]


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model with per-feature bin `edges` and lookup `tables` of log-odds contributions."""

    edges: list[np.ndarray]
    intercept: float
    tables: dict[Term, np.ndarray]

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        *,
        cycles: int = 40,
        pairs: int = 8
    ) -> "AdditiveModel":
        """Fit to a feature matrix and 0/1 labels. With no training rows, every score is 0.5."""
        edges = [_compute_bin_edges(column) for column in features.T]
        intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        booster = _GradientBooster(
            _bin_features(features, edges), labels, np.full(len(labels), intercept)
        )
        tables = booster.cycle([(feature,) for feature in range(len(edges))], cycles)
        tables |= booster.cycle(booster.strongest_pairs(pairs), cycles)
        return cls(edges, intercept, tables)

    def score(self, features: np.ndarray) -> np.ndarray:
        """Return the predicted probability of label 1 for each row of features."""
        bins = _bin_features(features, self.edges)
        effects = (
            table.ravel()[_cell_indices(bins, term)]
            for term, table in self.tables.items()
        )
        return _sigmoid(sum(effects, self.intercept))


@dataclass
class _GradientBooster:
    """Boosting state: the binned training samples, their labels and their current log-odds."""

    bins: np.ndarray
    labels: np.ndarray
    log_odds: np.ndarray

    def cycle(self, terms: Sequence[Term], cycles: int) -> dict[Term, np.ndarray]:
        cells = {term: _cell_indices(self.bins, term) for term in terms}
        tables = {term: np.zeros(_term_shape(term)) for term in terms}
        for term in [*terms] * cycles:
            sums = _build_gradient_histogram(self._derivatives(), cells[term], term)
            step = _LEARNING_RATE * (
                _fit_single_feature_tree(sums)
                if len(term) == 1
                else _fit_pair_tree(sums)[1]
            )
            tables[term] += step
            self.log_odds += step.ravel()[cells[term]]
        return tables

    def strongest_pairs(self, num_pairs: int) -> list[Term]:
        derivatives = self._derivatives()

        def compute_gain(pair: Term) -> float:
            return _fit_pair_tree(
                _build_gradient_histogram(
                    derivatives, _cell_indices(self.bins, pair), pair
                )
            )[0]

        return sorted(
            combinations(range(len(self.bins)), 2), key=compute_gain, reverse=True
        )[:num_pairs]

    def _derivatives(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the negative gradient and the Hessian of the log loss for each sample."""
        probability = _sigmoid(self.log_odds)
        return self.labels - probability, probability * (1 - probability)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Compute bin edges: half at quantiles, and half evenly spaced to separate extreme values."""
    if not len(values):
        return values
    fractions = np.linspace(0, 1, _NUM_BINS // 2 + 1)[1:-1]
    return np.union1d(
        np.quantile(values, fractions), values.min() + fractions * np.ptp(values)
    )


def _bin_features(features: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    return np.array(
        [
            np.searchsorted(*edges_and_values)
            for edges_and_values in zip(edges, features.T)
        ]
    )


def _term_shape(term: Term) -> tuple[int, ...]:
    return (_NUM_BINS,) if len(term) == 1 else (_NUM_PAIR_BINS, _NUM_PAIR_BINS)


def _cell_indices(bins: np.ndarray, term: Term) -> np.ndarray:
    return np.ravel_multi_index(
        bins[[*term]] * _term_shape(term)[0] // _NUM_BINS, _term_shape(term)
    )


def _build_gradient_histogram(
    derivatives: tuple[np.ndarray, ...], cells: np.ndarray, term: Term
) -> np.ndarray:
    """Sum the gradients and Hessians per cell of the term's table, stacked on the first axis."""
    sums = [
        np.bincount(cells, values, np.prod(_term_shape(term))) for values in derivatives
    ]
    return np.reshape(sums, (2, *_term_shape(term)))


def _leaf_value(sums: np.ndarray) -> np.ndarray:
    return sums[0] / (sums[1] + _L2_PENALTY)


def _split_histogram(sums: np.ndarray, axis: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the left and right sums for a split after each bin along `axis`."""
    left_sums = np.cumsum(sums, axis)
    return left_sums, left_sums.take([-1], axis) - left_sums


def _fit_stumps(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Find the best split along the last axis and return its gain and per-bin leaf values."""
    left_sums, right_sums = _split_histogram(sums, -1)
    gains = left_sums[0] * _leaf_value(left_sums) + right_sums[0] * _leaf_value(
        right_sums
    )
    split = gains.argmax(axis=-1, keepdims=True)
    left, right = (
        np.take_along_axis(_leaf_value(side), split, -1)
        for side in (left_sums, right_sums)
    )
    return gains.max(axis=-1), np.where(
        np.arange(gains.shape[-1]) <= split, left, right
    )


def _fit_single_feature_tree(sums: np.ndarray) -> np.ndarray:
    """Fit a greedy tree of depth two to one feature's bins."""
    _, stump_values = _fit_stumps(sums)
    is_left = stump_values == stump_values[0]
    return np.where(
        is_left, _fit_stumps(sums * is_left)[1], _fit_stumps(sums * ~is_left)[1]
    )


def _fit_pair_tree(sums: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the gain and table of the best tree that splits on one feature, then on the other."""

    def fit_rows_first(sums: np.ndarray) -> tuple[float, np.ndarray]:
        (left_gain, left), (right_gain, right) = map(
            _fit_stumps, _split_histogram(sums, 1)
        )
        split = np.argmax(left_gain + right_gain)
        is_left = np.arange(_NUM_PAIR_BINS)[:, None] <= split
        return left_gain[split] + right_gain[split], np.where(
            is_left, left[split], right[split]
        )

    (gain, table), (swapped_gain, swapped_table) = fit_rows_first(sums), fit_rows_first(
        sums.swapaxes(1, 2)
    )
    return (gain, table) if gain >= swapped_gain else (swapped_gain, swapped_table.T)
