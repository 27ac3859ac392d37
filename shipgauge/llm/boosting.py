"""Gradient-boosted trees that are fitted on a bounded sample and applied as a SQL expression."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from shipgauge.llm.calibration import logistic

_L2_PENALTY = 1.0
_MIN_SPLIT_GAIN = 0.05


@dataclass(frozen=True)
class Split:
    feature: int
    at_most: int
    low: Split | float
    high: Split | float


def _grow_tree(
    features: np.ndarray,
    gradient: np.ndarray,
    hessian: np.ndarray,
    max_depth: int,
    learning_rate: float,
) -> Split | float:
    """Greedily grow a tree whose leaf values are Newton steps on the logistic loss."""
    grad_sum = gradient.sum()
    hess_sum = hessian.sum() + _L2_PENALTY
    best_gain = grad_sum**2 / hess_sum + _MIN_SPLIT_GAIN
    best_split = None
    for feature in range(features.shape[1] if max_depth else 0):
        values, codes = np.unique(features[:, feature], return_inverse=True)
        left_grad, left_hess = (
            np.bincount(codes, stat).cumsum() for stat in (gradient, hessian)
        )
        gains = left_grad**2 / (left_hess + _L2_PENALTY) + (
            grad_sum - left_grad
        ) ** 2 / (hess_sum - left_hess)
        if gains.max() > best_gain:
            best_gain = gains.max()
            best_split = (feature, int(values[gains.argmax()]))
    if best_split is None:
        return float(-learning_rate * grad_sum / hess_sum)
    is_left = features[:, best_split[0]] <= best_split[1]
    children = (
        _grow_tree(
            features[mask], gradient[mask], hessian[mask], max_depth - 1, learning_rate
        )
        for mask in (is_left, ~is_left)
    )
    return Split(*best_split, *children)


def _predict_tree(tree: Split | float, features: np.ndarray) -> np.ndarray:
    if not isinstance(tree, Split):
        return np.full(len(features), tree)
    is_left = features[:, tree.feature] <= tree.at_most
    return np.where(
        is_left, _predict_tree(tree.low, features), _predict_tree(tree.high, features)
    )


def _as_sql(tree: Split | float, features_expr: str) -> str:
    if not isinstance(tree, Split):
        return f"{tree!r}D"
    left = _as_sql(tree.low, features_expr)
    right = _as_sql(tree.high, features_expr)
    return f"IF({features_expr}[{tree.feature}] <= {tree.at_most}, {left}, {right})"


@dataclass(frozen=True)
class BoostedTrees:
    trees: tuple[Split | float, ...]

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        num_trees: int = 50,
        max_depth: int = 4,
        learning_rate: float = 0.3,
    ) -> BoostedTrees:
        """Fit ``num_trees`` trees to 0/1 ``labels``, given one row of integer features per label."""
        trees, margins = [], np.zeros(len(labels))
        for _ in range(num_trees):
            probs = logistic(margins)
            trees.append(
                _grow_tree(
                    features,
                    probs - labels,
                    probs * (1 - probs),
                    max_depth,
                    learning_rate,
                )
            )
            margins += _predict_tree(trees[-1], features)
        return cls(tuple(trees))

    def margins(self, features: np.ndarray) -> np.ndarray:
        return sum(_predict_tree(tree, features) for tree in self.trees)

    def sql(self, features_expr: str) -> str:
        """Return SQL for the margin, given a SQL expression for the integer feature array."""
        return " + ".join(_as_sql(tree, features_expr) for tree in self.trees)
