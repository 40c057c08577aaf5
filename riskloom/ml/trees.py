"""Tree ensembles stored as lists of leaves, with class margins and exact Shapley values computed per Arrow batch."""

from dataclasses import dataclass
from math import prod
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column

from riskloom.domain import LABELS
from riskloom.ml.arrays import InputMatrix, map_inputs

# Leaves with at most this many features use a precomputed lookup table covering every combination of split outcomes.
MAX_TABULATED_FEATURES = 8


class Split(NamedTuple):
    """A condition on the path to a leaf. `share` is the fraction of the node's training weight on this branch."""

    input: int
    threshold: float
    goes_left: bool
    share: float

    def holds(self, matrix: InputMatrix) -> np.ndarray:
        is_left = matrix[self.input] < self.threshold
        return is_left if self.goes_left else ~is_left


class Leaf(NamedTuple):
    """A leaf that adds `value` to its class's margin for users who satisfy all of its `splits`."""

    class_id: int
    value: float
    splits: list[Split]
    tree: int = 0


@dataclass(frozen=True)
class TreeEnsemble:
    """The leaves of all trees in an ensemble. Splits refer to inputs by position."""

    leaves: list[Leaf]

    @property
    def inputs(self) -> list[int]:
        """The sorted positions of the inputs used by any split."""
        return sorted({split.input for leaf in self.leaves for split in leaf.splits})

    def margins(self) -> Column:
        """Return an array column of per-class margins, each the sum of the leaf values that the user reaches."""
        return map_inputs(self.margins_of)

    def margins_of(self, matrix: InputMatrix) -> np.ndarray:
        margins = np.zeros((len(LABELS), matrix.users))
        for leaf in self.leaves:
            in_leaf = True
            for split in leaf.splits:
                in_leaf = in_leaf & split.holds(matrix)
            margins[leaf.class_id] += leaf.value * in_leaf
        return margins

    def of_class(self, class_id: int) -> "TreeEnsemble":
        return TreeEnsemble([leaf for leaf in self.leaves if leaf.class_id == class_id])

    def base_value(self, class_id: int) -> float:
        """Return the class's expected margin when no feature values are known."""
        return sum(
            (
                leaf.value * prod(s.share for s in leaf.splits)
                for leaf in self.of_class(class_id).leaves
            ),
            0.0,
        )

    def contributions(self, class_id: int) -> Column:
        """Return the path-dependent Shapley value (Lundberg et al. 2020) of each input used by the class's trees.

        The values sum to the margin minus the base value.
        """
        class_trees = self.of_class(class_id)
        explainers = [_LeafShapley(leaf) for leaf in class_trees.leaves if leaf.splits]
        row_by_feature = {
            feature: row for row, feature in enumerate(class_trees.inputs)
        }

        def compute_contributions(matrix: InputMatrix) -> np.ndarray:
            contributions = np.zeros((len(row_by_feature), matrix.users))
            for explainer in explainers:
                for feature, shap_values in zip(
                    explainer.players, explainer.payoffs(matrix)
                ):
                    contributions[row_by_feature[feature]] += shap_values
            # Zero out floating-point residue from terms that cancel, so it is not reported as a contribution.
            return np.where(np.abs(contributions) <= 1e-12, 0.0, contributions)

        return map_inputs(compute_contributions)


class _LeafShapley:
    """Computes one leaf's contribution to the Shapley values. `players` are the distinct inputs on its path."""

    def __init__(self, leaf: Leaf):
        self.value = leaf.value
        self.players = sorted({split.input for split in leaf.splits})
        self.splits = [
            [split for split in leaf.splits if split.input == feature]
            for feature in self.players
        ]
        self.shares = np.array(
            [[prod(split.share for split in splits)] for splits in self.splits]
        )
        self.table = None
        if len(self.players) <= MAX_TABULATED_FEATURES:
            self.table = self._solve(
                np.arange(2 ** len(self.players))
                >> np.arange(len(self.players))[:, None]
                & 1
            )

    def payoffs(self, matrix: InputMatrix) -> np.ndarray:
        satisfied = [
            np.logical_and.reduce([split.holds(matrix) for split in splits])
            for splits in self.splits
        ]
        if self.table is None:
            return self._solve(np.array(satisfied))
        return self.table.take(
            sum(mask * np.uint8(2**bit) for bit, mask in enumerate(satisfied)), axis=1
        )

    def _solve(self, satisfied: np.ndarray) -> np.ndarray:
        """Evaluate Owen's multilinear extension integral. Gauss-Legendre quadrature is exact at this low degree."""
        points, weights = np.polynomial.legendre.leggauss((len(satisfied) + 1) // 2)
        inclusion_probs = (points[:, None, None] + 1) / 2
        factors = inclusion_probs * satisfied + (1 - inclusion_probs) * self.shares
        leave_one_out = np.array(
            [np.delete(factors, i, axis=1).prod(axis=1) for i in range(len(satisfied))]
        )
        return (
            self.value
            * (satisfied - self.shares)
            * (leave_one_out * weights[:, None] / 2).sum(axis=1)
        )
