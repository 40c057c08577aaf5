"""Multinomial logistic regression using the Newton-CG method, scalable to any number of features.

The Hessian is never materialised. Each Hessian-vector product is one pass over the data that reads only a user's
numeric features and active categories. Tasks and the driver hold a few values per feature plus one fixed-size block.
"""

import math
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.literals import typed_literal
from riskloom.ml.arrays import UNSEEN_CATEGORY
from riskloom.ml.newton import NewtonSearch, conjugate_gradients
from riskloom.ml.passes import (
    Block,
    balanced_weights,
    cached_blocks,
    class_counts,
    spread,
    summed,
)

MAX_ITERATIONS = 2_000

# Overlapping windows make the numeric features nearly collinear, so plain conjugate gradients or L-BFGS would need
# hundreds of passes. The preconditioner therefore solves this many leading terms jointly and the rest independently.
PRECONDITIONER_BLOCK_SIZE = 160

# Margin assigned to a class that is absent from the training data, so that its probability is exactly 0.
UNSEEN_CLASS_MARGIN = -1e9


@dataclass(frozen=True)
class LinearModel:
    """Fitted linear model with one intercept and one row of feature coefficients per class."""

    intercepts: np.ndarray
    coefficients: np.ndarray


def fit_logistic(
    training_df: DataFrame, num_features: int, classes: int, balanced: bool = True
) -> LinearModel:
    """Fit a logistic regression by minimising the weighted sum of log losses plus half the squared coefficients (L2).

    `training_df` needs `user_id`, `class_id`, and `inputs` and `categories` arrays spanning `num_features` features.
    """
    counts = class_counts(training_df, classes)
    seen_classes = np.flatnonzero(counts)
    parameters = np.zeros((classes, 1 + num_features))
    parameters[counts == 0, 0] = UNSEEN_CLASS_MARGIN
    if len(seen_classes) > 1:
        class_index = (
            F.array_position(
                typed_literal(seen_classes.tolist(), "array<int>"), F.col("class_id")
            )
            - 1
        )
        weights = (
            balanced_weights(counts)[seen_classes]
            if balanced
            else np.ones(len(seen_classes))
        )
        with cached_blocks(
            spread(training_df.withColumn("class_id", class_index), counts.sum())
        ) as blocks:
            parameters[seen_classes] = _fit_newton(blocks, weights, 1 + num_features)
    return LinearModel(parameters[:, 0], parameters[:, 1:])


def _fit_newton(blocks: RDD, class_weights: np.ndarray, num_terms: int) -> np.ndarray:
    shape = len(class_weights), num_terms
    search = NewtonSearch(np.zeros(shape).ravel())
    result_size = search.trial.size + math.comb(len(class_weights), 2) * (
        min(num_terms, PRECONDITIONER_BLOCK_SIZE) ** 2 + num_terms
    )
    for _ in range(MAX_ITERATIONS):
        point = _Loss(search.trial.reshape(shape), class_weights)
        loss, gradient, *curvature = summed(blocks, point.derivatives, result_size)
        penalised_params = point.parameters * (np.arange(num_terms) > 0)
        loss = loss + np.vdot(penalised_params, penalised_params) / 2
        gradient = gradient + penalised_params
        search.advance(
            loss,
            gradient.ravel(),
            partial(_newton_step, blocks, point, curvature, loss),
        )
        if search.converged:
            break
    return search.trial.reshape(shape)


def _newton_step(
    blocks: RDD, point: "_Loss", curvature: list, loss: float, gradient: np.ndarray
) -> np.ndarray:
    """Solve `Hessian @ step = gradient` approximately, tightening the tolerance near the optimum."""

    def hessian_vector_product(direction: np.ndarray) -> np.ndarray:
        (product,) = summed(
            blocks, partial(point.times_hessian, direction), direction.size
        )
        # The loss is invariant to shifting all intercepts equally. Adding curvature there keeps the system nonsingular.
        return product + np.column_stack(
            [np.full(len(direction), direction[:, 0].sum()), direction[:, 1:]]
        )

    rhs = gradient.reshape(point.parameters.shape)
    preconditioner = _Preconditioner(len(point.parameters), *curvature)
    tolerance = min(0.1, (np.vdot(rhs, preconditioner(rhs)) / max(loss, 1)) ** 0.25)
    return conjugate_gradients(
        hessian_vector_product, preconditioner, rhs, tolerance
    ).ravel()


class _Preconditioner:
    """Block-diagonal approximation of the inverse Hessian: one block for the leading terms and one per other term."""

    def __init__(self, classes: int, joint: np.ndarray, single: np.ndarray):
        identity = np.eye(classes)
        self.size = joint.shape[1]
        contrasts = np.array(
            [np.outer(e_i - e_j, e_i - e_j) for e_i, e_j in combinations(identity, 2)]
        )
        is_penalised = np.tile(np.arange(self.size) > 0, classes)
        penalty = np.diag(is_penalised * 1.0) + np.outer(~is_penalised, ~is_penalised)
        # Applying the inverse Cholesky factor twice keeps the result positive definite for ill-conditioned blocks.
        self.factor = np.linalg.inv(
            np.linalg.cholesky(sum(map(np.kron, contrasts, joint)) + penalty)
        )
        self.inverses = np.linalg.inv(
            np.einsum("pt,pab->tab", single[:, self.size :], contrasts) + identity
        )

    def __call__(self, residual: np.ndarray) -> np.ndarray:
        leading = self.factor.T @ (self.factor @ residual[:, : self.size].ravel())
        remaining = np.einsum("tab,bt->at", self.inverses, residual[:, self.size :])
        return np.hstack([leading.reshape(-1, self.size), remaining])


class _Loss:
    """Weighted log loss of a block of users, evaluated at `parameters` (one row per class)."""

    def __init__(self, parameters: np.ndarray, class_weights: np.ndarray):
        self.parameters = parameters
        self.class_weights = class_weights

    def derivatives(self, block: Block) -> tuple:
        """Return the loss, its gradient and, per class pair, the leading Hessian block and the Hessian diagonal."""
        design, weights, log_probs = self._scored(block)
        probs = np.exp(log_probs)
        one_hot_labels = block.class_ids == np.arange(len(log_probs))[:, None]
        pair_weights = np.array(
            [weights * p_i * p_j for p_i, p_j in combinations(probs, 2)]
        )
        leading_terms = design.first_rows(PRECONDITIONER_BLOCK_SIZE)
        joint = np.array(
            [
                (scaled := leading_terms * np.sqrt(pair_weight)) @ scaled.T
                for pair_weight in pair_weights
            ]
        )
        gradient = design.by_term(weights * (probs - one_hot_labels))
        return (
            -(weights * one_hot_labels * log_probs).sum(),
            gradient,
            joint,
            design.by_term(pair_weights, power=2),
        )

    def times_hessian(self, direction: np.ndarray, block: Block) -> tuple:
        design, weights, log_probs = self._scored(block)
        probs = np.exp(log_probs)
        margin_deltas = design.by_user(direction)
        return (
            design.by_term(
                weights * probs * (margin_deltas - (probs * margin_deltas).sum(axis=0))
            ),
        )

    def _scored(self, block: Block) -> tuple["_Design", np.ndarray, np.ndarray]:
        design = _Design(block, self.parameters.shape[1])
        margins = design.by_user(self.parameters)
        return (
            design,
            self.class_weights[block.class_ids],
            margins - np.logaddexp.reduce(margins),
        )


class _Design:
    """Design matrix of a block (terms by users): dense intercept and numeric rows, then sparse one-hot indices."""

    def __init__(self, block: Block, num_terms: int):
        self.terms = num_terms
        self.users = len(block.class_ids)
        self.dense = np.vstack([np.ones(self.users), block.numbers])
        is_known = block.categories != UNSEEN_CATEGORY
        self.held = 1 + block.categories[is_known]
        self.holders = np.nonzero(is_known)[1]

    def by_user(self, term_values: np.ndarray) -> np.ndarray:
        category_sums = [
            np.bincount(self.holders, row[self.held], self.users) for row in term_values
        ]
        return term_values[:, : len(self.dense)] @ self.dense + category_sums

    def by_term(self, user_values: np.ndarray, power: int = 1) -> np.ndarray:
        sums = np.array(
            [
                np.bincount(self.held, row[self.holders], self.terms)
                for row in user_values
            ],
            float,
        )
        sums[:, : len(self.dense)] = (
            user_values @ (self.dense if power == 1 else self.dense**power).T
        )
        return sums

    def first_rows(self, num_rows: int) -> np.ndarray:
        rows = np.zeros((min(num_rows, self.terms), self.users))
        in_range = self.held < num_rows
        rows[: len(self.dense)] = self.dense[:num_rows]
        rows[self.held[in_range], self.holders[in_range]] = 1
        return rows
