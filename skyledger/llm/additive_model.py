"""A generalised additive model with pairwise interactions, fitted by cyclic boosting.

Based on Lou et al., "Accurate intelligible models with pairwise interactions" (2013). The log-odds
are a sum of lookup tables over binned features. Each cycle fits one shallow tree per term to the
residuals and adds it to that term's table. Feature pairs are ranked by the gain of one such tree
on the main-effect residuals, and the top pairs are then boosted in the same way.
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np

Term = tuple[int, ...]


@dataclass(frozen=True)
class BoostingParams:
    """Boosting hyperparameters. `ridge` shrinks leaves with few rows towards zero."""

    bins: int = 32
    cycles: int = 60
    pairs: int = 8
    learning_rate: float = 0.05
    ridge: float = 2.0


@dataclass(frozen=True)
class AdditiveModel:
    """Bin edges per feature, and a table of log-odds for each term of one or two features."""

    edges: list[np.ndarray]
    intercept: float
    tables: dict[Term, np.ndarray]

    def bins(self, features: np.ndarray) -> np.ndarray:
        """Return the bin index of each value, with one row per feature."""
        return np.array(
            [np.searchsorted(*pair) for pair in zip(self.edges, features.T)]
        )

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the predicted probability of label 1 for each row of features."""
        bins = self.bins(features)
        log_odds = np.full(len(features), self.intercept)
        for term, table in self.tables.items():
            log_odds += table[tuple(bins[list(term)])]
        return _sigmoid(log_odds)


def fit(
    features: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> AdditiveModel:
    """Fit the model to 0/1 labels. With no training rows, it always predicts 0.5."""
    n_pos = labels.sum()
    edges = [_compute_bin_edges(column, params.bins) for column in features.T]
    model = AdditiveModel(
        edges, float(np.log((n_pos + 1) / (len(labels) - n_pos + 1))), {}
    )
    bins = model.bins(features)
    log_odds = np.full(len(labels), model.intercept)

    def grow_tree(term: Term) -> tuple[float, np.ndarray, np.ndarray]:
        shape = tuple(len(edges[feature]) + 1 for feature in term)
        cell_ids = np.ravel_multi_index(tuple(bins[list(term)]), shape)
        probs = _sigmoid(log_odds)
        gradients, hessians = (
            np.bincount(cell_ids, weights, np.prod(shape)).reshape(shape)
            for weights in (labels - probs, probs * (1 - probs))
        )
        return *_fit_shallow_tree(gradients, hessians, params.ridge), cell_ids

    def boost(terms: list[Term]) -> None:
        for term in terms * params.cycles:
            _, leaf_values, cell_ids = grow_tree(term)
            model.tables[term] = (
                model.tables.get(term, 0) + params.learning_rate * leaf_values
            )
            log_odds[:] += params.learning_rate * leaf_values.ravel()[cell_ids]

    nonconstant = [
        feature for feature, feature_edges in enumerate(edges) if len(feature_edges)
    ]
    boost([(feature,) for feature in nonconstant])
    boost(
        sorted(combinations(nonconstant, 2), key=lambda pair: -grow_tree(pair)[0])[
            : params.pairs
        ]
    )
    return model


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _compute_bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return bin edges midway between distinct values: half quantile-based, half equal-width."""
    distinct = np.unique(values)
    if len(distinct) < 2:
        return np.zeros(0)
    fractions = np.linspace(0, 1, n_bins // 2 + 1)[1:-1]
    cutoffs = np.append(
        np.quantile(values, fractions), distinct[0] + fractions * np.ptp(distinct)
    )
    upper_idx = np.unique(
        np.searchsorted(distinct, cutoffs, "right").clip(1, len(distinct) - 1)
    )
    return (distinct[upper_idx - 1] + distinct[upper_idx]) / 2


def _fit_shallow_tree(
    gradients: np.ndarray, hessians: np.ndarray, ridge: float
) -> tuple[float, np.ndarray]:
    """Return the gain and per-cell Newton step of the best tree with one split per axis."""

    def sum_by_leaf(histogram: np.ndarray) -> np.ndarray:
        """Return leaf sums indexed by the side of each split, then the last bin before each."""
        for axis in range(-1, -gradients.ndim - 1, -1):
            left_sums = histogram.cumsum(axis)
            histogram = np.stack(
                [left_sums, histogram.sum(axis, keepdims=True) - left_sums]
            )
        return histogram

    gradient_sums = sum_by_leaf(gradients)
    newton_steps = gradient_sums / (sum_by_leaf(hessians) + ridge)
    gains = (gradient_sums * newton_steps).sum(axis=tuple(range(gradients.ndim)))
    splits = np.unravel_index(gains.argmax(), gains.shape)
    sides = [
        (bins > split).astype(int)
        for bins, split in zip(np.indices(gains.shape), splits)
    ]
    return gains[splits], newton_steps[(*sides, *splits)]
