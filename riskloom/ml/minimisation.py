"""Feature ablation and correlation analysis for data minimisation: find a tree model's unused or redundant inputs."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from riskloom.domain import LABELS
from riskloom.functions.literals import typed_literal
from riskloom.ml.arrays import (
    InputMatrix,
    to_feature_major,
    map_inputs,
    explode_named_inputs,
)
from riskloom.ml.preprocess import numeric_statistics
from riskloom.ml.saved import SavedTrees, with_class_scores
from riskloom.ml.trees import TreeEnsemble
from riskloom.operators.sizing import localise_if_small

_BASELINE = ""


def review_features(features_df: DataFrame, model: SavedTrees) -> DataFrame:
    """Rank numeric features by how much ablating them changes the high-risk score. Materialise `features_df` first."""
    stats_df = localise_if_small(numeric_statistics(features_df))
    stats_rows = stats_df.collect()
    used_features = model.preprocessor.names_at(model.ensemble.inputs)
    medians = {
        row.feature: row.median
        for row in stats_rows
        if row.feature in used_features.values()
    }
    ablation_df = localise_if_small(ablate_features(features_df, model, medians))
    baseline_recall = next(
        (
            row.recall_high
            for row in ablation_df.filter(F.col("feature") == _BASELINE).collect()
        ),
        0.0,
    )
    return (
        stats_df.join(ablation_df, "feature", "left")
        .join(
            max_abs_correlations(features_df, [row for row in stats_rows if row.std]),
            "feature",
            "left",
        )
        .select(
            "feature",
            F.col("feature").isin(*medians).cast("int").alias("used_by_model"),
            F.expr("coalesce(labels_changed, 0) AS labels_changed"),
            F.lit(baseline_recall).alias("baseline_recall_high"),
            F.coalesce("recall_high", F.lit(baseline_recall)).alias("recall_high"),
            F.expr("coalesce(mean_abs_score_change, 0) AS mean_abs_score_change"),
            "max_abs_correlation",
        )
        .orderBy(F.desc("mean_abs_score_change"), "feature")
    )


def ablate_features(
    features_df: DataFrame, model: SavedTrees, replacements: dict[str, float]
) -> DataFrame:
    """Measure the effect of setting each `feature` to its replacement for all users. The unnamed row is the baseline.

    All features are ablated in a single pass, re-evaluating only the leaves whose path splits on each feature.
    """
    ensemble = model.ensemble
    positions = model.preprocessor.positions_of(list(replacements))
    ablations = [
        (positions[name], value, _filter_leaves_by_input(ensemble, positions[name]))
        for name, value in replacements.items()
    ]

    def compute_ablation_margins(matrix: InputMatrix) -> np.ndarray:
        margins = [ensemble.margins_of(matrix)]
        ablated = InputMatrix(matrix.numbers.copy(), matrix.categories)
        for position, replacement, affected in ablations:
            ablated.numbers[position] = replacement
            margins.append(
                margins[0]
                + (affected.margins_of(ablated) - affected.margins_of(matrix))
            )
            ablated.numbers[position] = matrix.numbers[position]
        return np.vstack(margins)

    num_classes = len(LABELS)
    margins_df = model.preprocessor.transform(features_df, scaled=False).withColumn(
        "tried", map_inputs(compute_ablation_margins)
    )
    baseline_df = with_class_scores(
        margins_df.withColumn("margins", F.slice("tried", 1, num_classes))
    ).selectExpr(
        "risk_label",
        "tried",
        "predicted_risk_label AS usual_label",
        "risk_score_high AS usual_score",
    )
    ablation_margins = F.expr(
        f"transform(sequence(1, size(tried), {num_classes}), first -> slice(tried, first, {num_classes}))"
    )
    keep_columns = ["risk_label", "usual_label", "usual_score"]
    scored_df = with_class_scores(
        explode_named_inputs(
            baseline_df,
            ablation_margins,
            [_BASELINE, *replacements],
            keep_columns,
            "margins",
        )
    )
    return scored_df.groupBy("feature").agg(
        F.expr("count_if(predicted_risk_label != usual_label) AS labels_changed"),
        F.expr(
            "coalesce(avg(if(risk_label = 'high', int(predicted_risk_label = 'high'), NULL)), 0) AS recall_high"
        ),
        F.expr("avg(abs(risk_score_high - usual_score)) AS mean_abs_score_change"),
    )


def max_abs_correlations(
    features_df: DataFrame, feature_stats: Sequence[Row]
) -> DataFrame:
    """Return each feature's maximum absolute correlation, given `numeric_statistics` rows of non-constant features."""

    def compute_gram_matrix(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = sum(
            values @ values.T
            for values in (to_feature_major(batch["inputs"]) for batch in batches)
        )
        if np.ndim(gram):
            row_indices, col_indices = np.indices(gram.shape).reshape(2, -1)
            yield pa.record_batch(
                {"first": row_indices, "second": col_indices, "product": gram.ravel()}
            )

    standardised_sql = ", ".join(
        f"({row.feature} - ({row.mean}D)) / {row.std}D" for row in feature_stats
    )
    inputs_df = features_df.selectExpr(
        f"CAST(array({standardised_sql}) AS array<double>) AS inputs"
    )
    grouped_pairs = inputs_df.mapInArrow(
        compute_gram_matrix, "first long, second long, product double"
    ).groupBy("first", "second")
    feature_name = typed_literal(
        [row.feature for row in feature_stats], "array<string>"
    )[F.col("first")].alias("feature")
    # The dot product of a standardised feature with itself equals the number of users.
    max_corr_sql = "max(if(first != second, abs(total), NULL)) / max(if(first = second, total, NULL))"
    totals_df = grouped_pairs.agg(F.sum("product").alias("total"))
    return totals_df.groupBy(feature_name).agg(
        F.expr(f"if({max_corr_sql} > 1, 1, {max_corr_sql}) AS max_abs_correlation")
    )


def _filter_leaves_by_input(ensemble: TreeEnsemble, position: int) -> TreeEnsemble:
    return TreeEnsemble(
        [
            leaf
            for leaf in ensemble.leaves
            if any(split.input == position for split in leaf.splits)
        ]
    )
