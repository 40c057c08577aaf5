"""Conversions between array columns, long-format tables and the NumPy matrices used within tasks.

A user's model inputs are stored in two array columns. `inputs` holds the numeric values. `categories` holds the index
of the active one-hot input for each categorical column, so row width does not depend on cardinality.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.literals import typed_literal

# Sentinel index for a category that is not among the model inputs.
UNSEEN_CATEGORY = -1


class InputMatrix:
    """A batch with one row per input and one column per user. One-hot rows are implicit and follow the numeric rows."""

    def __init__(self, numeric_values: np.ndarray, categories: np.ndarray):
        self.numbers = numeric_values
        self.categories = categories
        self.users = numeric_values.shape[1]

    def __getitem__(self, position: int) -> np.ndarray:
        return (
            self.numbers[position]
            if position < len(self.numbers)
            else (self.categories == position).any(axis=0)
        )

    def pick(self, positions: np.ndarray) -> np.ndarray:
        """Gather one value per user: the input at `positions[i]` for user i."""
        values = (self.categories == positions).any(axis=0).astype(float)
        user_indices = np.flatnonzero(positions < len(self.numbers))
        values[user_indices] = self.numbers.take(
            positions[user_indices] * self.users + user_indices
        )
        return values


def to_feature_major(rows: pa.ListArray) -> np.ndarray:
    """Convert equal-length arrays to a matrix with one contiguous row per feature and one column per user."""
    values = rows.flatten().to_numpy(zero_copy_only=False)
    return np.ascontiguousarray(
        values.reshape(len(rows), len(values) // max(len(rows), 1)).T
    )


def map_inputs(func: Callable[[InputMatrix], np.ndarray]) -> Column:
    """Apply `func` to the inputs of each Arrow batch. It must return a matrix with one column per user."""

    def process_batch(numeric_values: pa.Array, categories: pa.Array) -> pa.Array:
        result = func(
            InputMatrix(to_feature_major(numeric_values), to_feature_major(categories))
        )
        offsets = np.arange(len(numeric_values) + 1, dtype=np.int32) * len(result)
        return pa.ListArray.from_arrays(offsets, result.T.ravel())

    # Mark the UDF nondeterministic so the optimiser cannot copy it into a filter and evaluate the model twice.
    return F.arrow_udf(process_batch, "array<double>").asNondeterministic()(
        "inputs", "categories"
    )


def explode_inputs(
    df: DataFrame, values: Column, keep_cols: Sequence[str] = (), alias: str = "value"
) -> DataFrame:
    """Explode `values` into one row per element, with `keep_cols`, the index as `input` and the element as `alias`."""
    # With plain posexplode, the optimiser adds a non-empty filter that evaluates the whole array two more times.
    return df.select(
        *keep_cols, F.posexplode_outer(values).alias("input", alias)
    ).filter("input IS NOT NULL")


def explode_named_inputs(
    df: DataFrame,
    values: Column,
    feature_names: Sequence[str],
    keep_cols: Sequence[str],
    alias: str,
) -> DataFrame:
    """Like `explode_inputs`, but replace each index with its name in a `feature` column."""
    feature = typed_literal(list(feature_names), "array<string>")[F.col("input")].alias(
        "feature"
    )
    return explode_inputs(df, values, keep_cols, alias).select(
        *keep_cols, feature, alias
    )
