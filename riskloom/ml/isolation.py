"""Isolation forest (Liu, Ting and Zhou 2008). Each tree is built in its own task from a small subsample."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.domain import SEED, InputError
from riskloom.ml.arrays import (
    UNSEEN_CATEGORY,
    InputMatrix,
    to_feature_major,
    map_inputs,
)
from riskloom.operators.ordering import add_row_numbers

NUM_TREES = 250
USERS_PER_TREE = 256


@dataclass(frozen=True)
class IsolationForest:
    """Each tree is a list of `[node, input, value]`, where node n has children 2n and 2n + 1.

    For a split, `value` is the threshold. For a leaf, `input` is -1 and `value` is the estimated path length.
    """

    trees: list[list[list[float]]]
    sample_size: int

    def isolation_score(self) -> Column:
        """Return the anomaly score, between 0 and 1. Users with shorter average paths score higher."""
        max_depth = _depth_limit(self.sample_size)
        trees = [_pad_tree(np.array(tree), max_depth) for tree in self.trees]
        expected_length = _average_path_length(self.sample_size)

        def compute_relative_path_length(matrix: InputMatrix) -> np.ndarray:
            total_lengths = np.zeros(matrix.users)
            for split_inputs, thresholds, path_lengths in trees:
                nodes = np.ones(matrix.users, np.intp)
                for _ in range(max_depth):
                    nodes = 2 * nodes + (
                        matrix.pick(split_inputs.take(nodes)) > thresholds.take(nodes)
                    )
                total_lengths += path_lengths.take(nodes)
            return np.atleast_2d(
                total_lengths / (len(trees) * expected_length)
                if expected_length
                else np.ones(matrix.users)
            )

        return F.pow(2.0, -map_inputs(compute_relative_path_length)[0])


def fit_isolation_forest(
    training: DataFrame, trees: int = NUM_TREES, seed: int = SEED
) -> IsolationForest:
    """Fit a forest on `user_id`, `inputs` and `categories`. Each tree samples from all users; only ids are sorted."""
    num_users = training.count()
    if not num_users:
        raise InputError("There are no users to train on")
    indexed_ids = add_row_numbers(training.select("user_id"), ["user_id"])
    sample_size = min(USERS_PER_TREE, num_users)

    rng = np.random.default_rng(seed)
    positions = np.concatenate(
        [rng.choice(num_users, sample_size, replace=False) + 1 for _ in range(trees)]
    )
    sample_positions = pa.table(
        {"tree": np.repeat(np.arange(trees), sample_size), "position": positions}
    )

    def fit_tree(sample: pa.Table) -> pa.Table:
        tree_id = sample["tree"][0].as_py()
        matrix = InputMatrix(
            *(
                to_feature_major(sample[name].combine_chunks())
                for name in ("inputs", "categories")
            )
        )
        nodes = _grow_tree(matrix, np.random.default_rng([seed, tree_id]))
        return pa.table(
            {
                "tree": [tree_id],
                "nodes": pa.array([nodes], pa.list_(pa.list_(pa.float64()))),
            }
        )

    # Both broadcast tables have only one row per tree and sampled user.
    sampled_ids = indexed_ids.join(
        F.broadcast(training.sparkSession.createDataFrame(sample_positions)), "position"
    )
    samples = training.join(
        F.broadcast(sampled_ids.select("user_id", "tree")), "user_id"
    )
    by_tree = samples.select("tree", "inputs", "categories").groupBy("tree")
    fitted_trees = by_tree.applyInArrow(
        fit_tree, "tree bigint, nodes array<array<double>>"
    ).collect()
    return IsolationForest([nodes for _, nodes in sorted(fitted_trees)], sample_size)


def _grow_tree(matrix: InputMatrix, rng: np.random.Generator) -> list[list[float]]:
    """Build one tree. Only categories present in the sample are one-hot encoded, since no others can split it."""
    candidate_inputs = [
        *range(len(matrix.numbers)),
        *np.setdiff1d(matrix.categories, UNSEEN_CATEGORY),
    ]
    max_depth = _depth_limit(matrix.users)
    nodes = []
    stack = [
        (1, 0, np.array([matrix[position] for position in candidate_inputs], float))
    ]
    while stack:
        node, depth, samples = stack.pop()
        low = samples.min(axis=1)
        high = samples.max(axis=1)
        splittable = np.flatnonzero(low < high)
        if depth == max_depth or not len(splittable):
            nodes.append([node, -1, depth + _average_path_length(samples.shape[1])])
            continue
        index = splittable[rng.integers(len(splittable))]
        threshold = min(
            rng.uniform(low[index], high[index]), np.nextafter(high[index], -np.inf)
        )
        right_mask = samples[index] > threshold
        nodes.append([node, int(candidate_inputs[index]), float(threshold)])
        stack += [
            (2 * node, depth + 1, samples[:, ~right_mask]),
            (2 * node + 1, depth + 1, samples[:, right_mask]),
        ]
    return nodes


def _pad_tree(
    tree: np.ndarray, max_depth: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert a tree to arrays indexed by node, extending each leaf through left children to `max_depth`."""
    size = 2 ** (max_depth + 1)
    split_inputs = np.zeros(size, np.intp)
    thresholds = np.full(size, np.inf)
    path_lengths = np.zeros(size)
    nodes = tree[:, 0].astype(np.intp)
    is_leaf = tree[:, 1] < 0
    split_inputs[nodes[~is_leaf]], thresholds[nodes[~is_leaf]] = (
        tree[~is_leaf, 1],
        tree[~is_leaf, 2],
    )
    path_lengths[
        nodes[is_leaf] << max_depth - np.log2(nodes[is_leaf]).astype(np.intp)
    ] = tree[is_leaf, 2]
    return split_inputs, thresholds, path_lengths


def _depth_limit(num_users: int) -> int:
    return math.ceil(math.log2(max(num_users, 2)))


def _average_path_length(num_users: int) -> float:
    """Return the expected number of additional splits needed to isolate one of `num_users` users."""
    if num_users <= 2:
        return num_users - 1.0
    return (
        2 * (math.log(num_users - 1) + np.euler_gamma) - 2 * (num_users - 1) / num_users
    )
