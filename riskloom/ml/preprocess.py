"""Convert feature rows to model inputs: impute nulls, standardise numeric columns and one-hot encode categories.

The fitted state is a table with one row per input. Categories are looked up in it with a join and stored as indices,
so no category is ever dropped and row width does not grow with cardinality.
"""

from collections.abc import Sequence
from functools import cached_property, partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.domain import InputError
from riskloom.functions.literals import typed_literal, string_literal_sql
from riskloom.ml.arrays import UNSEEN_CATEGORY
from riskloom.ml.categories import (
    unpivot_terms,
    get_categorical_columns,
    with_category_lookup,
)
from riskloom.operators.columns import require_columns
from riskloom.operators.features import FEATURE_COLUMNS
from riskloom.operators.ordering import compute_exact_percentile, add_row_numbers
from riskloom.operators.rule import RISK_INDICATORS
from riskloom.operators.sizing import localise_if_small
from riskloom.session import run_concurrently
from riskloom.workspace import materialize

# Identifiers and columns that would leak the rule-based label.
EXCLUDED_COLUMNS = (
    "user_id",
    "registration_date",
    "risk_label",
    "risk_score_rule",
    *RISK_INDICATORS,
)
MODEL_INPUTS = tuple(
    column for column in FEATURE_COLUMNS if column not in EXCLUDED_COLUMNS
)


def numeric_statistics(
    features_df: DataFrame, input_columns: Sequence[str] = MODEL_INPUTS
) -> DataFrame:
    """Return the null count, exact median, mean and population standard deviation of each numeric column."""
    require_columns(features_df, input_columns, "the model")
    categorical_columns = get_categorical_columns(features_df, input_columns)
    numeric_columns = [
        name for name in input_columns if name not in categorical_columns
    ]
    values_df = features_df.selectExpr(
        f"posexplode(CAST(array({', '.join(numeric_columns)}) AS array<double>)) AS (input, value)"
    )
    moments_df = values_df.groupBy("input").agg(
        F.expr("count_if(value IS NULL) AS null_count"),
        F.expr("avg(value) AS mean"),
        F.expr("if(min(value) = max(value), 0D, stddev_pop(value)) AS std"),
    )
    return moments_df.join(
        compute_exact_percentile(values_df, "value", 50, ["input"]), "input", "left"
    ).select(
        typed_literal(numeric_columns, "array<string>")[F.col("input")].alias(
            "feature"
        ),
        "null_count",
        F.col("percentile").alias("median"),
        "mean",
        "std",
    )


def category_counts(
    features_df: DataFrame, input_columns: Sequence[str] = MODEL_INPUTS
) -> DataFrame:
    """Count users per categorical column and `category`. Missing values are counted under a null category."""
    require_columns(features_df, input_columns, "the model")
    map_entries_sql = ", ".join(
        f"'{name}', string({name})"
        for name in get_categorical_columns(features_df, input_columns)
    )
    values_df = features_df.selectExpr(
        f"explode(CAST(map({map_entries_sql}) AS map<string,string>)) AS (feature, category)"
    )
    return values_df.groupBy("feature", "category").agg(F.expr("count(*) AS users"))


def input_statistics(
    numeric_stats_df: DataFrame, categories_df: DataFrame
) -> DataFrame:
    """Combine the outputs of `numeric_statistics` and `category_counts` into one row per input column."""
    categorical_df = categories_df.groupBy("feature").agg(
        F.lit("categorical").alias("kind"),
        F.expr("sum(if(category IS NULL, users, 0)) AS null_count"),
        F.expr(
            "(min(struct(-users, category)) FILTER (WHERE category IS NOT NULL)).category AS most_frequent"
        ),
        F.expr("count(category) AS categories"),
    )
    numeric_df = numeric_stats_df.selectExpr(
        "feature", "'numeric' AS kind", "* EXCEPT (feature)"
    )
    return numeric_df.unionByName(categorical_df, allowMissingColumns=True)


class Preprocessor:
    """Fitted preprocessing. `table` has one row per model input: index `input`, name `feature` and `source_column`.

    Numeric inputs come first and have a null `category`. Their `fill` is the median, and `centre` and `spread` are the
    mean and standard deviation. One-hot inputs follow in descending frequency and are not scaled. Their `fill` is 1
    for the mode of each column, which is used to impute nulls, and 0 otherwise.
    """

    def __init__(self, table: DataFrame):
        self.table = localise_if_small(table)
        # Safe to collect: one row per source column.
        column_rows = sorted(
            self.table.filter("category IS NULL OR fill = 1").collect(),
            key=lambda row: row.input,
        )
        self.numbers = [row for row in column_rows if row.category is None]
        self.commonest = {
            row.source_column: row.category
            for row in column_rows
            if row.category is not None
        }

    @classmethod
    def fit(
        cls, features_df: DataFrame, input_columns: Sequence[str] = MODEL_INPUTS
    ) -> "Preprocessor":
        """Fit a preprocessor on `features_df`. An all-null categorical column produces no model input."""
        return cls.from_statistics(
            numeric_statistics(features_df, input_columns),
            category_counts(features_df, input_columns),
            input_columns,
        )

    @classmethod
    def from_statistics(
        cls,
        numeric_stats_df: DataFrame,
        categories_df: DataFrame,
        input_columns: Sequence[str] = MODEL_INPUTS,
    ) -> "Preprocessor":
        """Build a preprocessor from the outputs of `numeric_statistics` and `category_counts`."""
        rank_by_frequency = partial(
            add_row_numbers,
            categories_df.filter("category IS NOT NULL"),
            [F.desc("users"), "feature", "category"],
        )
        numeric_stats_df, categories_df = run_concurrently(
            numeric_stats_df.sparkSession,
            partial(localise_if_small, numeric_stats_df),
            rank_by_frequency,
        )
        numeric_columns = sorted(
            (row.feature for row in numeric_stats_df.collect()),
            key=list(input_columns).index,
        )
        position = F.array_position(
            typed_literal(numeric_columns, "array<string>"), F.col("feature")
        )
        numeric_df = numeric_stats_df.withColumn("position", position).selectExpr(
            "int(position - 1) AS input",
            "feature",
            "feature AS source_column",
            "string(NULL) AS category",
            "median AS fill",
            "mean AS centre",
            "std AS spread",
        )
        # Safe to broadcast: one row per categorical column.
        mode_positions_df = F.broadcast(
            categories_df.groupBy("feature").agg(F.min("position").alias("first"))
        )
        one_hot_df = categories_df.join(mode_positions_df, "feature").selectExpr(
            f"int({len(numeric_columns)} + position - 1)",
            "concat(feature, '_', category)",
            "feature",
            "category",
            "double(position = first)",
            "0D",
            "1D",
        )
        return cls(materialize(numeric_df.union(one_hot_df)))

    @classmethod
    def passing_on(cls, spark: SparkSession, columns: Sequence[str]) -> "Preprocessor":
        """Build a passthrough preprocessor that leaves the given numeric columns unchanged."""
        inputs_table = pa.table(
            {
                "input": pa.array(range(len(columns)), "int32"),
                "feature": pa.array(columns, "string"),
            }
        )
        passthrough_exprs = (
            "string(NULL) AS category",
            "double(NULL) AS fill",
            "0D AS centre",
            "1D AS spread",
        )
        return cls(
            spark.createDataFrame(inputs_table).selectExpr(
                "*", "feature AS source_column", *passthrough_exprs
            )
        )

    @property
    def columns(self) -> list[str]:
        """The source columns that the model inputs are derived from."""
        return [*(row.source_column for row in self.numbers), *self.commonest]

    @cached_property
    def width(self) -> int:
        """The number of model inputs."""
        return self.table.count()

    def names_at(self, positions: Sequence[int]) -> dict[int, str]:
        """Map input positions to feature names."""
        return self._translate(positions, "input", "feature")

    def positions_of(self, names: Sequence[str]) -> dict[str, int]:
        """Map feature names to input positions."""
        return self._translate(names, "feature", "input")

    def unscaled(self, position: int, value: float) -> float:
        """Convert a standardised `value` back to the original scale of the input at `position`."""
        if position >= len(self.numbers):
            return value
        return value * self.numbers[position].spread + self.numbers[position].centre

    def fill(self, features_df: DataFrame) -> DataFrame:
        """Impute nulls with the fitted median or mode, even in columns that had no nulls during fitting."""
        require_columns(features_df, self.columns, "the model")
        imputed_exprs = {
            name: f"{sql} AS {name}" for name, sql in self._filled().items()
        }
        return features_df.selectExpr(
            *(imputed_exprs.get(name, f"`{name}`") for name in features_df.columns)
        )

    def transform(self, features_df: DataFrame, scaled: bool = True) -> DataFrame:
        """Add `inputs` and `categories` arrays. Constant columns scale to 0; new categories become `UNSEEN_CATEGORY`."""
        require_columns(features_df, self.columns, "the model")
        imputed_exprs = self._filled()
        numeric_exprs = [imputed_exprs[row.source_column] for row in self.numbers]
        if scaled:
            exprs_with_stats = zip(numeric_exprs, self.numbers)
            numeric_exprs = [
                f"({sql} - ({row.centre}D)) / {row.spread}D" if row.spread else "0D"
                for sql, row in exprs_with_stats
            ]
        # Join on imputed copies of the categorical columns so that the caller's columns stay unchanged.
        join_keys = {
            f"_filled_{name}": F.expr(imputed_exprs[name]) for name in self.commonest
        }
        lookup_df = self.table.filter("category IS NOT NULL").selectExpr(
            "concat('_filled_', source_column) AS source_column",
            "category",
            "input AS entry",
        )
        indexed_df = with_category_lookup(
            features_df.withColumns(join_keys), list(join_keys), lookup_df, "categories"
        ).drop(*join_keys)
        return indexed_df.withColumns(
            {
                "inputs": F.expr(
                    f"CAST(array({', '.join(numeric_exprs)}) AS array<double>)"
                ),
                "categories": F.transform(
                    "categories",
                    lambda position: F.coalesce(position, F.lit(UNSEEN_CATEGORY)),
                ),
            }
        )

    def named_values(
        self, features_df: DataFrame, keep_columns: Sequence[str]
    ) -> DataFrame:
        """Unpivot to one row per user and input with `keep_columns`, `feature` and `value`, including zeros."""
        unpivoted_df = unpivot_terms(
            self.fill(features_df), self.columns, self.table, keep_columns
        )
        return unpivoted_df.selectExpr(
            *keep_columns,
            "feature",
            "if(spread > 0, (feature_value - centre) / spread, 0) AS value",
        )

    def _filled(self) -> dict[str, str]:
        """Return the SQL expression that imputes nulls for each source column."""
        medians = {
            row.source_column: "NULL" if row.fill is None else f"{row.fill}D"
            for row in self.numbers
        }
        categorical_exprs = {
            name: f"coalesce(string({name}), {string_literal_sql(mode)})"
            for name, mode in self.commonest.items()
        }
        return {
            name: f"coalesce(double({name}), {median})"
            for name, median in medians.items()
        } | categorical_exprs

    def _translate(self, keys: Sequence, key_column: str, value_column: str) -> dict:
        mapping = {row[key_column]: row[value_column] for row in self.numbers}
        if category_keys := [key for key in keys if key not in mapping]:
            keys_df = self.table.sparkSession.createDataFrame(
                pa.table({key_column: category_keys})
            )
            mapping.update(
                self.table.join(keys_df, key_column)
                .select(key_column, value_column)
                .collect()
            )
        if missing := [str(key) for key in keys if key not in mapping]:
            raise InputError(
                f"The model uses inputs that its preprocessing lacks: {', '.join(missing)}"
            )
        return {key: mapping[key] for key in keys}
