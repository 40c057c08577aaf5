"""Joins between users and lookup tables with one row per category, such as a model's inputs or linear terms.

Dirty text has unbounded cardinality, so these tables are never pivoted into columns or inlined as literals. They are
keyed by `source_column` and `category`, and are broadcast only after a size check.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.ordering import add_row_numbers
from riskloom.operators.sizing import broadcast_if_small
from riskloom.operators.skew import skew_aware_join


def get_categorical_columns(features: DataFrame, columns: Sequence[str]) -> list[str]:
    """Return the subset of `columns` that are categorical (string or boolean)."""
    dtypes = dict(features.dtypes)
    return [name for name in columns if dtypes[name] in ("string", "boolean")]


def with_category_lookup(
    users: DataFrame, columns: Sequence[str], lookup_df: DataFrame, output_col: str
) -> DataFrame:
    """Add the array `output_col` with the `entry` for the user's category in each of `columns` (null if unmatched)."""
    entry_cols = [f"_entry_{index}" for index in range(len(columns))]
    for column, entry_col in zip(columns, entry_cols):
        column_lookup = lookup_df.filter(F.col("source_column") == column).selectExpr(
            "category AS _category", f"entry AS {entry_col}"
        )
        keyed_users = users.withColumn("_category", F.col(column).cast("string"))
        users = skew_aware_join(keyed_users, column_lookup, "_category", "left").drop(
            "_category"
        )
    entries = F.array(*entry_cols).cast(f"array<{dict(lookup_df.dtypes)['entry']}>")
    return users.withColumn(output_col, entries).drop(*entry_cols)


def unpivot_feature_values(
    users: DataFrame, columns: Sequence[str], keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per user and column, with `term_key` and `feature_value` (the number, or 1 if categorical)."""
    categorical_cols = get_categorical_columns(users, columns)
    stack_args = (
        (
            f"'{name}', string({name}), 1D"
            if name in categorical_cols
            else f"'{name}', '', double({name})"
        )
        for name in columns
    )
    stacked = users.selectExpr(
        *keep_cols,
        f"stack({len(columns) + 1}, {', '.join(['NULL, NULL, 0D', *stack_args])})",
    )
    key_expr = (
        "struct(string(col0) AS source_column, string(col1) AS category) AS term_key"
    )
    return stacked.filter("col0 IS NOT NULL").selectExpr(
        *keep_cols, key_expr, "col2 AS feature_value"
    )


def with_term_key(terms: DataFrame, categorical_cols: Sequence[str]) -> DataFrame:
    """Add `term_key`, the join key that matches each term to the output of `unpivot_feature_values`."""
    category = F.when(
        F.col("source_column").isin(*categorical_cols), F.col("category")
    ).otherwise("")
    return terms.withColumn(
        "term_key", F.struct("source_column", category.alias("category"))
    )


def unpivot_terms(
    users: DataFrame,
    columns: Sequence[str],
    terms: DataFrame,
    keep_cols: Sequence[str],
    zeros_for: str = "true",
) -> DataFrame:
    """Return each user's unscaled `feature_value` for the `terms` on `columns`, with `keep_cols` and the term columns.

    Categories that a user does not have produce a zero-valued row if the term satisfies the SQL predicate `zeros_for`.
    Both inputs are scanned more than once.
    """
    categorical_cols = get_categorical_columns(users, columns)
    matched = skew_aware_join(
        unpivot_feature_values(users, columns, keep_cols),
        with_term_key(terms, categorical_cols),
        "term_key",
        "inner",
    )
    output_cols = [*keep_cols, "feature_value", *terms.columns]

    zero_fill_terms = add_row_numbers(
        terms.filter(F.col("source_column").isin(*categorical_cols)).filter(zeros_for),
        ["source_column", "category"],
    )
    if not (num_terms := zero_fill_terms.count()):
        return matched.select(output_cols)
    category_map_expr = (
        "map("
        + ", ".join(f"'{name}', string({name})" for name in categorical_cols)
        + ") AS own"
    )
    user_positions = users.selectExpr(
        *keep_cols, category_map_expr, f"explode(sequence(1L, {num_terms})) AS position"
    )
    zero_rows = user_positions.join(
        broadcast_if_small(zero_fill_terms), "position"
    ).filter("NOT own[source_column] <=> category")
    return matched.select(output_cols).union(
        zero_rows.withColumn("feature_value", F.lit(0.0)).select(output_cols)
    )
