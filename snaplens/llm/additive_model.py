"""A generalised additive model with pairwise interactions, fitted by cyclic boosting (Lou et al., 2012 and 2013).

Each term is a lookup table over the bins of one or two features. Boosting cycles through the terms, fits a shallow tree
on each term's bins and adds its leaf values, scaled by the learning rate, to the table, so no trees need to be stored.
"""

import itertools
from dataclasses import dataclass

import numpy as np

from snaplens.llm.arrays import sigmoid


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for fitting the model.

    Each cell of a pairwise table spans `pair_coarsening` bins per feature. `ridge` regularises leaves with few rows.
    To limit overfitting, a split must reduce the deviance (twice the log loss) by at least `min_gain`.
    """

    bins: int = 64
    pair_coarsening: int = 4
    pairs: int = 8
    rounds: int = 100
    learning_rate: float = 0.1
    ridge: float = 1.0
    min_gain: float = 2.0


@dataclass(frozen=True)
class Term:
    """A lookup table of log-odds contributions for one feature or a feature pair. Each cell spans `step` bins."""

    features: tuple[int, ...]
    step: int
    table: np.ndarray

    def cells(self, bins: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened table."""
        return np.ravel_multi_index(
            tuple(bins[list(self.features)] // self.step), self.table.shape
        )

    def histogram(self, cells: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Sum the weights in each cell."""
        return np.bincount(cells, weights, self.table.size).reshape(self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model: per-feature bin edges, a log-odds intercept and the additive terms."""

    edges: list[np.ndarray]
    intercept: float
    terms: list[Term]

    def bins(self, features: np.ndarray) -> np.ndarray:
        """Convert an (n_samples, n_features) matrix to bin indices of shape (n_features, n_samples)."""
        return np.array(
            [
                np.searchsorted(edges, values)
                for edges, values in zip(self.edges, features.T, strict=True)
            ]
        )

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Predict each row's log odds as the intercept plus the contribution of every term."""
        bins = self.bins(features)
        total = np.full(len(features), self.intercept)
        for term in self.terms:
            total += term.table.ravel()[term.cells(bins)]
        return total


def fit_additive_model(
    features: np.ndarray,
    targets: np.ndarray,
    prior: float = 0.5,
    settings: BoostingSettings = BoostingSettings(),
) -> AdditiveModel:
    """Fit the main effects, then the pairwise interactions that best explain the residuals.

    Targets must be in [0, 1]. `prior` acts as one pseudo-observation and is the prediction if there is no training data.
    """
    base_rate = (targets.sum() + prior) / (len(targets) + 1)
    model = AdditiveModel(
        [_bin_edges(values, settings.bins) for values in features.T],
        np.log(base_rate / (1 - base_rate)),
        [],
    )
    bins = model.bins(features)
    log_odds = model.log_odds(features)

    def create_term(feature_indices: tuple[int, ...], step: int) -> Term:
        return Term(
            feature_indices,
            step,
            np.zeros(
                [len(model.edges[feature]) // step + 1 for feature in feature_indices]
            ),
        )

    nonconstant_features = [
        feature for feature, edges in enumerate(model.edges) if len(edges)
    ]
    main_effects = [create_term((feature,), 1) for feature in nonconstant_features]
    _boost(main_effects, bins, targets, log_odds, settings)

    interactions = [
        create_term(pair, settings.pair_coarsening)
        for pair in itertools.combinations(nonconstant_features, 2)
    ]
    interactions.sort(
        key=lambda term: -_grow_tree(
            term, term.cells(bins), targets, log_odds, settings
        )[1]
    )
    _boost(interactions[: settings.pairs], bins, targets, log_odds, settings)
    return AdditiveModel(
        model.edges, model.intercept, main_effects + interactions[: settings.pairs]
    )


def _bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Compute bin edges at the quantiles and in the widest gaps, each midway between adjacent distinct values."""
    distinct = np.unique(values)
    if len(distinct) < 2:
        return np.empty(0)
    quantiles = np.quantile(values, np.arange(1, num_bins) / num_bins, method="lower")
    widest_gaps = np.argsort(-np.diff(distinct), kind="stable")[: num_bins // 8]
    lower_indices = np.union1d(
        np.searchsorted(distinct, quantiles).clip(max=len(distinct) - 2), widest_gaps
    )
    return (distinct[lower_indices] + distinct[lower_indices + 1]) / 2


def _boost(
    terms: list[Term],
    bins: np.ndarray,
    targets: np.ndarray,
    log_odds: np.ndarray,
    settings: BoostingSettings,
) -> None:
    """Run cyclic boosting, updating `terms` and `log_odds` in place. Stop early if no term finds a split."""
    cells = [term.cells(bins) for term in terms]
    for _ in range(settings.rounds):
        round_gain = 0.0
        for term, term_cells in zip(terms, cells, strict=True):
            leaves, gain = _grow_tree(term, term_cells, targets, log_odds, settings)
            term.table[...] += settings.learning_rate * leaves
            log_odds += settings.learning_rate * leaves.ravel()[term_cells]
            round_gain += gain
        if not round_gain:
            return


def _grow_tree(
    term: Term,
    cells: np.ndarray,
    targets: np.ndarray,
    log_odds: np.ndarray,
    settings: BoostingSettings,
) -> tuple[np.ndarray, float]:
    """Fit a depth-two tree over the term's cells and return the Newton step per cell and the total split gain."""
    predicted = sigmoid(log_odds)
    gradient = term.histogram(cells, targets - predicted)
    hessian = term.histogram(cells, predicted * (1 - predicted))
    return _find_best_split(gradient, hessian, 2 // gradient.ndim, settings)


def _find_best_split(
    gradient: np.ndarray,
    hessian: np.ndarray,
    max_depth: int,
    settings: BoostingSettings,
) -> tuple[np.ndarray, float]:
    """Split recursively at the highest gain. All axes are split at once, as only a joint split detects interactions."""
    ridge = settings.ridge
    gradient_sum = gradient.sum()
    hessian_sum = hessian.sum()
    leaves = np.full(gradient.shape, gradient_sum / (hessian_sum + ridge))
    if not max_depth or min(gradient.shape) < 2:
        return leaves, 0.0
    gains = (_split_sums(gradient) ** 2 / (_split_sums(hessian) + ridge)).sum(
        axis=0
    ) - gradient_sum**2 / (hessian_sum + ridge)
    gain = gains.max()
    if gain < settings.min_gain * (2**gradient.ndim - 1):
        return leaves, 0.0
    split_indices = np.unravel_index(gains.argmax(), gains.shape)
    for child in itertools.product(
        *[(slice(index + 1), slice(index + 1, None)) for index in split_indices]
    ):
        leaves[child], child_gain = _find_best_split(
            gradient[child], hessian[child], max_depth - 1, settings
        )
        gain += child_gain
    return leaves, gain


def _split_sums(values: np.ndarray) -> np.ndarray:
    """Sum the values on both sides (1D) or in all four quadrants (2D) of every candidate split."""
    sums = values[None]
    for axis in range(1, sums.ndim):
        prefix_sums, total = np.split(sums.cumsum(axis), [-1], axis)
        sums = np.concatenate([prefix_sums, total - prefix_sums])
    return sums
