"""Model formats used for storage and scoring: tables of leaves or terms over unscaled, named features.

A table can be supplied externally or produced by a fit in this package. A fitted one comes with its preprocessor,
which defines how nulls are imputed and which tree features are categorical.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.domain import CLASS_SCORE_COLUMNS, HIGH_CLASS_ID, LABELS
from riskloom.functions.labels import argmax_label
from riskloom.functions.literals import typed_literal
from riskloom.ml.arrays import explode_named_inputs
from riskloom.ml.categories import (
    unpivot_feature_values,
    unpivot_terms,
    get_categorical_columns,
    with_category_lookup,
    with_term_key,
)
from riskloom.ml.linear import LinearModel
from riskloom.ml.preprocess import Preprocessor
from riskloom.ml.trees import Leaf, Split, TreeEnsemble
from riskloom.operators.columns import require_columns
from riskloom.operators.sizing import collect_bounded, localise_if_small
from riskloom.sources.schemas import SCHEMAS, to_ddl
from riskloom.workspace import materialize

# Leaves and numeric terms are sent to every task, so their counts are capped. Categories are joined and need no limit.
MAX_LEAVES = 200_000
MAX_NUMERIC_TERMS = 20_000

# In an explanation, the absence of a category contributes only if at least this share of users have that category.
# This bounds the number of contributions per user regardless of cardinality.
MIN_NOTABLE_SHARE = 0.005

MARGIN_COLUMNS = tuple(f"margin_{label}" for label in LABELS)
SCORE_COLUMNS = (
    *MARGIN_COLUMNS,
    *CLASS_SCORE_COLUMNS,
    "predicted_risk_label",
    "risk_score",
)


class Explanation(NamedTuple):
    """A user's `attributions` (user_id, feature, contribution) plus `base_value` sum to their high-risk margin."""

    attributions: DataFrame
    base_value: float


@dataclass(frozen=True)
class SavedTrees:
    """A tree ensemble whose thresholds apply to the preprocessor's unscaled inputs."""

    table_name: ClassVar[str] = "model_leaves"

    preprocessor: Preprocessor
    ensemble: TreeEnsemble

    @classmethod
    def of_fit(cls, ensemble: TreeEnsemble, preprocessor: Preprocessor) -> "SavedTrees":
        """Build from trees fitted on standardised inputs, converting their thresholds to the original scale."""

        def unscale_split(split: Split) -> Split:
            return split._replace(
                threshold=preprocessor.unscaled(split.input, split.threshold)
            )

        leaves = [
            leaf._replace(splits=list(map(unscale_split, leaf.splits)))
            for leaf in ensemble.leaves
        ]
        return cls(preprocessor, TreeEnsemble(leaves))

    @classmethod
    def load(
        cls, leaves_df: DataFrame, preprocessor: Preprocessor | None = None
    ) -> "SavedTrees":
        """Load from a `model_leaves` table. Leaves are sorted by id so that margins are summed deterministically."""
        rows = collect_bounded(
            leaves_df.where(f"class_label IN {LABELS}"),
            MAX_LEAVES,
            "leaves in the saved model",
        )
        feature_names = sorted({split[0] for row in rows for split in row.splits})
        preprocessor = preprocessor or Preprocessor.passing_on(
            leaves_df.sparkSession, feature_names
        )
        positions = preprocessor.positions_of(feature_names)

        def parse_leaf(row: Row) -> Leaf:
            splits = [Split(positions[name], *fields) for name, *fields in row.splits]
            return Leaf(
                LABELS.index(row.class_label), row.leaf_value, splits, row.tree_id
            )

        return cls(
            preprocessor,
            TreeEnsemble(
                [parse_leaf(row) for row in sorted(rows, key=lambda row: row.leaf_id)]
            ),
        )

    @property
    def table(self) -> DataFrame:
        """The model as a `model_leaves` table. Categorical splits use the one-hot feature name and a 0.5 threshold."""
        feature_names = self.preprocessor.names_at(self.ensemble.inputs)
        columns = SCHEMAS[self.table_name]
        rows = (
            (
                leaf_id,
                leaf.tree,
                LABELS[leaf.class_id],
                leaf.value,
                [
                    (feature_names[position], *fields)
                    for position, *fields in leaf.splits
                ],
            )
            for leaf_id, leaf in enumerate(self.ensemble.leaves)
        )
        schema = to_arrow_schema(StructType.fromDDL(to_ddl(columns)))
        spark = self.preprocessor.table.sparkSession
        return spark.createDataFrame(
            pa.Table.from_pylist([dict(zip(columns, row)) for row in rows], schema)
        )

    def score(self, features_df: DataFrame) -> DataFrame:
        """Add the margins, the class probabilities, the predicted label and its probability."""
        margins_df = self.preprocessor.transform(features_df, scaled=False).withColumn(
            "margins", self.ensemble.margins()
        )
        return with_class_scores(margins_df.drop("inputs", "categories"))

    def attributions(self, features_df: DataFrame) -> DataFrame:
        """Return `value`, `contribution`, `base_value` and `margin_high` per user and feature of the high-risk trees."""
        high_trees = self.ensemble.of_class(HIGH_CLASS_ID)
        feature_names = self.preprocessor.names_at(high_trees.inputs)
        feature_values = F.transform(
            typed_literal(high_trees.inputs, "array<int>"),
            lambda position: F.when(
                position < F.size("inputs"), F.get("inputs", position)
            ).otherwise(F.array_contains("categories", position).cast("double")),
        )
        contributions_df = self.preprocessor.transform(
            features_df, scaled=False
        ).withColumns(
            {
                "margin_high": high_trees.margins()[HIGH_CLASS_ID],
                "contribution": high_trees.contributions(HIGH_CLASS_ID),
                "value": feature_values,
            }
        )
        pairs = F.arrays_zip("value", "contribution")
        exploded_df = explode_named_inputs(
            contributions_df,
            pairs,
            list(map(feature_names.get, high_trees.inputs)),
            ["user_id", "margin_high"],
            "pair",
        )
        return exploded_df.select(
            "user_id",
            "feature",
            "pair.*",
            F.lit(self.base_value).alias("base_value"),
            "margin_high",
        )

    def explain(self, features_df: DataFrame) -> Explanation:
        return Explanation(
            self.attributions(features_df).select("user_id", "feature", "contribution"),
            self.base_value,
        )

    @property
    def base_value(self) -> float:
        return self.ensemble.base_value(HIGH_CLASS_ID)


@dataclass(frozen=True)
class SavedLinear:
    """A linear model stored as one row per term: source column, category, scaling and a `coef_` column per class."""

    table_name: ClassVar[str] = "model_terms"

    table: DataFrame
    columns: list[str]
    preprocessor: Preprocessor | None

    @classmethod
    def of_fit(
        cls,
        model: LinearModel,
        preprocessor: Preprocessor,
        classes: Sequence[str] = LABELS,
    ) -> "SavedLinear":
        """Build from fitted coefficients, joining them by position to the input names and scaling parameters."""
        spark = preprocessor.table.sparkSession
        coef_columns = [f"coef_{name}" for name in classes]
        coef_table = pa.table(
            {
                "input": range(preprocessor.width),
                **dict(zip(coef_columns, model.coefficients)),
            }
        )
        terms_df = preprocessor.table.join(
            spark.createDataFrame(coef_table), "input"
        ).selectExpr(
            "feature AS term",
            "source_column",
            "coalesce(category, '') AS category",
            "coalesce(centre, 0) AS centre",
            # A constant column has a zero coefficient, so any non-zero spread works.
            "if(spread > 0, spread, 1) AS spread",
            *coef_columns,
        )
        intercept_row = (
            "intercept",
            "intercept",
            "",
            0.0,
            1.0,
            *model.intercepts.tolist(),
        )
        return cls.load(
            materialize(
                terms_df.union(
                    spark.range(0, 1, 1, 1).select(*map(F.lit, intercept_row))
                )
            ),
            preprocessor,
        )

    @classmethod
    def load(
        cls, terms_df: DataFrame, preprocessor: Preprocessor | None = None
    ) -> "SavedLinear":
        """Load from a `model_terms` table."""
        terms_df = localise_if_small(terms_df)
        source_columns_df = (
            terms_df.where("source_column != 'intercept'")
            .select("source_column")
            .distinct()
        )
        columns = sorted(
            name
            for (name,) in collect_bounded(
                source_columns_df, MAX_NUMERIC_TERMS, "columns in the saved model"
            )
        )
        return cls(terms_df, columns, preprocessor)

    def score(self, features_df: DataFrame) -> DataFrame:
        """Add the margins, the class probabilities, the predicted label and its probability, without refitting."""
        return with_class_scores(self.with_margins(features_df))

    def with_margins(self, features_df: DataFrame) -> DataFrame:
        """Add per-class `margins`: the margin with all one-hot inputs at 0, plus the effect of each active category."""
        imputed_df = self._filled(features_df)
        coef_columns = [name for name in self.table.columns if name.startswith("coef_")]
        categorical_columns = get_categorical_columns(imputed_df, self.columns)
        is_categorical = F.col("source_column").isin(*categorical_columns)
        numeric_terms = sorted(
            collect_bounded(
                self.table.where(~is_categorical), MAX_NUMERIC_TERMS, "numeric terms"
            )
        )
        category_terms_df = self.table.where(is_categorical)
        offsets_df = category_terms_df.selectExpr(
            *(f"coalesce(sum(-centre / spread * {name}), 0)" for name in coef_columns)
        )
        category_effects = F.array(
            *(F.sum(F.col(name) / F.col("spread")) for name in coef_columns)
        ).alias("entry")

        values_sql = ", ".join(
            "1" if term.source_column == "intercept" else term.source_column
            for term in numeric_terms
        )
        scaling = typed_literal(
            [[term.centre, term.spread] for term in numeric_terms],
            "array<array<double>>",
        )
        raw_inputs = F.expr(f"CAST(array({values_sql}) AS array<double>)")
        scaled_inputs = F.zip_with(
            raw_inputs, scaling, lambda value, stats: (value - stats[0]) / stats[1]
        )
        margins = []
        for class_id, (name, offset) in enumerate(
            zip(coef_columns, offsets_df.first())
        ):
            weights = typed_literal(
                [term[name] for term in numeric_terms], "array<double>"
            )
            active_effects = F.transform(
                "steps", lambda effects: F.coalesce(effects[class_id], F.lit(0.0))
            )
            terms = F.concat(
                F.zip_with("inputs", weights, lambda value, weight: value * weight),
                active_effects,
            )
            margins.append(
                F.aggregate(terms, F.lit(offset), lambda acc, term: acc + term)
            )
        joined_df = with_category_lookup(
            imputed_df,
            categorical_columns,
            category_terms_df.groupBy("source_column", "category").agg(
                category_effects
            ),
            "steps",
        )
        return (
            joined_df.withColumn("inputs", scaled_inputs)
            .withColumn("margins", F.array(*margins))
            .drop("inputs", "steps")
        )

    def attributions(self, features_df: DataFrame) -> DataFrame:
        """Return per-term contributions to each user's high-risk margin, relative to the mean. Rescans `features_df`."""
        return self._pushes(
            features_df, self._with_baselines(features_df, least_share=0)
        )

    def explain(self, features_df: DataFrame) -> Explanation:
        """Like `attributions`, but categories below `MIN_NOTABLE_SHARE` have baseline 0 and count only when active."""
        terms_df = self._with_baselines(features_df, MIN_NOTABLE_SHARE)
        base_value = terms_df.selectExpr(
            "coalesce(sum(coef_high * (baseline - centre) / spread), 0)"
        ).first()[0]
        return Explanation(
            self._pushes(features_df, terms_df).drop("feature_value"), base_value
        )

    def _with_baselines(self, features_df: DataFrame, least_share: float) -> DataFrame:
        imputed_df = self._filled(features_df)
        categorical_columns = get_categorical_columns(imputed_df, self.columns)
        num_users = max(imputed_df.count(), 1)
        mean = (F.sum("feature_value") / num_users).alias("mean")
        means_df = (
            unpivot_feature_values(imputed_df, self.columns)
            .groupBy("term_key")
            .agg(mean)
        )
        terms_df = (
            with_term_key(self.table, categorical_columns)
            .join(means_df, "term_key", "left")
            .fillna(0, ["mean"])
        )
        terms_df = terms_df.withColumn(
            "centred",
            ~F.col("source_column").isin(*categorical_columns)
            | (F.col("mean") >= least_share),
        )
        baseline = F.expr(
            "CASE WHEN source_column = 'intercept' THEN 1 WHEN centred THEN mean ELSE 0 END"
        )
        return localise_if_small(
            materialize(terms_df.withColumn("baseline", baseline).drop("term_key"))
        )

    def _pushes(self, features_df: DataFrame, terms_df: DataFrame) -> DataFrame:
        unpivoted_df = unpivot_terms(
            self._filled(features_df),
            self.columns,
            terms_df,
            ["user_id"],
            zeros_for="centred",
        )
        contribution_sql = (
            "coef_high * (feature_value - baseline) / spread AS contribution"
        )
        return unpivoted_df.selectExpr(
            "user_id", "term AS feature", "feature_value", contribution_sql
        )

    def _filled(self, features_df: DataFrame) -> DataFrame:
        require_columns(features_df, self.columns, "the saved linear model")
        return self.preprocessor.fill(features_df) if self.preprocessor else features_df


def with_class_scores(df: DataFrame) -> DataFrame:
    """Replace `margins` with `SCORE_COLUMNS`, using a numerically stable softmax."""
    exp_margins = [
        f"exp({margin} - greatest({', '.join(MARGIN_COLUMNS)}))"
        for margin in MARGIN_COLUMNS
    ]
    return (
        df.selectExpr(
            "* EXCEPT (margins)",
            *(
                f"margins[{class_id}] AS {name}"
                for class_id, name in enumerate(MARGIN_COLUMNS)
            ),
        )
        .selectExpr(
            "*",
            *(
                f"{numerator} / ({' + '.join(exp_margins)}) AS {name}"
                for numerator, name in zip(exp_margins, CLASS_SCORE_COLUMNS)
            ),
        )
        .withColumns(
            {
                "predicted_risk_label": argmax_label(MARGIN_COLUMNS),
                "risk_score": F.greatest(*CLASS_SCORE_COLUMNS),
            }
        )
    )
