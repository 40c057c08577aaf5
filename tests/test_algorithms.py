"""Tests that compare distributed model fitting and explanations with single-machine brute-force references."""

import dataclasses
import pickle
import tracemalloc
from itertools import combinations
from math import factorial, prod

import numpy as np
import pyarrow as pa
import pytest
from pyspark import RDD

from riskloom.domain import HIGH_CLASS_ID, InputError
from riskloom.ml.arrays import UNSEEN_CATEGORY
from riskloom.ml.isolation import fit_isolation_forest
from riskloom.ml.linear import fit_logistic
from riskloom.ml.trees import Leaf, Split, TreeEnsemble


@pytest.fixture(scope="module")
def problem() -> tuple[np.ndarray, np.ndarray]:
    """Return an imbalanced dataset with a duplicate column, a constant column, a rare flag and one outlier."""
    rng = np.random.default_rng(0)
    features = rng.integers(0, 20, (400, 3)) / 4
    class_ids = np.digitize(
        features[:, 0]
        + features[:, 1] * (features[:, 2] > 2)
        + rng.normal(0, 0.5, 400),
        [4.5, 7],
    )
    features[0] = 300
    return (
        np.column_stack([features, features[:, 0], np.zeros(400), np.arange(400) == 7]),
        class_ids,
    )


def make_training_df(spark, features: np.ndarray, class_ids=None, categories=None):
    category_indices = pa.array(
        [[]] * len(features) if categories is None else categories.tolist(),
        pa.list_(pa.int32()),
    )
    class_ids = np.zeros(len(features)) if class_ids is None else class_ids
    user_ids = [f"{i:04d}" for i in range(len(features))]
    columns = {
        "user_id": user_ids,
        "class_id": class_ids.astype("int32"),
        "inputs": list(features),
        "categories": category_indices,
    }
    return spark.createDataFrame(pa.table(columns))


def add_categorical_features(
    problem, num_categories: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return two index-encoded categorical columns and the full one-hot matrix. The last category predicts high risk."""
    (features, class_ids), rng = problem, np.random.default_rng(2)
    high_cardinality = np.where(
        (class_ids == HIGH_CLASS_ID) & (rng.random(400) < 0.8),
        num_categories,
        rng.integers(0, num_categories, 400),
    )
    categories = np.column_stack(
        [rng.choice([UNSEEN_CATEGORY, 6, 7, 8], 400), 9 + high_cardinality]
    )
    one_hot = (categories[:, :, None] == np.arange(6, 10 + num_categories)).any(axis=1)
    return categories, np.column_stack([features, one_hot])


def collect_column(df, column) -> np.ndarray:
    return np.array(
        [value for _, value in sorted(df.select("user_id", column).collect())]
    )


def softmax(margins: np.ndarray) -> np.ndarray:
    exp_margins = np.exp(margins - margins.max(axis=1, keepdims=True))
    return exp_margins / exp_margins.sum(axis=1, keepdims=True)


def assert_logistic_optimum(model, features: np.ndarray, class_ids: np.ndarray) -> None:
    sample_weights = (len(features) / 3 / np.bincount(class_ids))[class_ids]
    residuals = (
        softmax(features @ model.coefficients.T + model.intercepts)
        - np.eye(3)[class_ids]
    ) * sample_weights[:, None]
    assert residuals.sum(axis=0) == pytest.approx(0, abs=1e-6)
    assert np.abs(residuals.T @ features + model.coefficients).max() <= 1e-6


@pytest.mark.parametrize("rare_flags", [0, 700])
def test_logistic_fit_minimises_loss_for_narrow_and_wide_inputs(
    spark, problem, rare_flags
):
    features = np.column_stack([problem[0], np.eye(400, rare_flags)])
    class_ids = problem[1]
    model = fit_logistic(
        make_training_df(spark, features, class_ids), features.shape[1], 3
    )
    assert_logistic_optimum(model, features, class_ids)


def test_logistic_fit_handles_high_cardinality_categories_in_linear_memory(
    spark, problem
):
    categories, dense_features = add_categorical_features(problem, 50_000)
    df = make_training_df(spark, *problem, categories)
    tracemalloc.start()
    try:
        model = fit_logistic(df, dense_features.shape[1], 3)
        # The Hessian alone would take 180 GB.
        assert tracemalloc.get_traced_memory()[1] < 100e6
    finally:
        tracemalloc.stop()
    assert_logistic_optimum(model, dense_features, problem[1])
    assert model.coefficients[HIGH_CLASS_ID].argmax() == dense_features.shape[1] - 1


def test_logistic_fit_rejects_empty_input(spark, problem):
    with pytest.raises(InputError, match="no users"):
        fit_logistic(make_training_df(spark, *problem).limit(0), 6, 3)


@pytest.fixture
def received(monkeypatch) -> list[int]:
    """Record the pickled size in bytes of each RDD result collected to the driver."""
    original_collect, result_sizes = RDD.collect, []

    def collect_spy(rdd):
        result_sizes.append(len(pickle.dumps(result := original_collect(rdd))))
        return result

    monkeypatch.setattr(RDD, "collect", collect_spy)
    return result_sizes


def test_shapley_values_match_sum_over_all_coalitions(spark):
    rng, num_features = np.random.default_rng(1), 9
    paths = [[], [0], [1, 1], [0, 2, 0, 3], range(8), range(9)]
    leaves = [
        Leaf(
            HIGH_CLASS_ID,
            rng.normal(),
            [Split(i, 0.8, i != 2, rng.random()) for i in path],
        )
        for path in paths
    ]
    features = rng.random((5, num_features))

    def coalition_value(sample, coalition):
        factors = (
            [s.holds(sample) if s.input in coalition else s.share for s in leaf.splits]
            for leaf in leaves
        )
        return sum(
            leaf.value * prod(leaf_factors)
            for leaf, leaf_factors in zip(leaves, factors)
        )

    def shapley_value(sample, feature):
        coalitions = (
            set(c)
            for size in range(num_features)
            for c in combinations(set(range(num_features)) - {feature}, size)
        )
        marginal_gains = (
            (
                len(c),
                coalition_value(sample, c | {feature}) - coalition_value(sample, c),
            )
            for c in coalitions
        )
        return sum(
            factorial(size) * factorial(num_features - size - 1) * gain
            for size, gain in marginal_gains
        ) / factorial(num_features)

    ensemble = TreeEnsemble([*leaves, Leaf(0, 5.0, [Split(0, 0.5, True, 0.5)])])
    expected = np.array(
        [
            [shapley_value(sample, feature) for feature in range(num_features)]
            for sample in features
        ]
    )
    assert collect_column(
        make_training_df(spark, features), ensemble.contributions(HIGH_CLASS_ID)
    ) == pytest.approx(expected, abs=1e-11)


def test_isolation_scores_match_path_lengths_and_rank_outlier_highest(spark, problem):
    features = problem[0]
    df = make_training_df(spark, features)
    forest = fit_isolation_forest(df, trees=60)
    assert fit_isolation_forest(df.repartition(7), trees=60) == forest

    def path_length(nodes, sample, node=1):
        feature_index, value = nodes[node]
        return (
            value
            if feature_index < 0
            else path_length(
                nodes, sample, 2 * node + (sample[int(feature_index)] > value)
            )
        )

    trees = [{node: rest for node, *rest in tree} for tree in forest.trees]
    mean_path_lengths = np.array(
        [np.mean([path_length(tree, sample) for tree in trees]) for sample in features]
    )
    scores = collect_column(df, forest.isolation_score())
    assert (
        scores == pytest.approx(2 ** (-mean_path_lengths / 10.2448), rel=1e-5)
        and scores.argmax() == 0
    )


def test_isolation_forest_is_identical_for_sparse_and_one_hot_categories(
    spark, problem
):
    categories, dense_features = add_categorical_features(problem, 300)
    sparse_df = make_training_df(spark, *problem, categories)
    dense_df = make_training_df(spark, dense_features)
    forest = fit_isolation_forest(sparse_df, trees=10)
    assert forest == fit_isolation_forest(dense_df, trees=10)
    assert list(collect_column(sparse_df, forest.isolation_score())) == list(
        collect_column(dense_df, forest.isolation_score())
    )


@pytest.mark.parametrize("users", [1, 2, 30])
def test_identical_users_are_not_anomalous(spark, users):
    df = make_training_df(spark, np.ones((users, 2)))
    assert collect_column(
        df, fit_isolation_forest(df, trees=3).isolation_score()
    ) == pytest.approx(0.5)
