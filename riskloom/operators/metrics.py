"""Classification metrics for evaluating multiple models at once.

`predictions_df` has one row per model and user, with `model`, `true_risk_label`, `predicted_risk_label` and
`risk_score_high`. Ratios with a zero denominator evaluate to 0.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.domain import LABELS
from riskloom.functions.ratios import share
from riskloom.operators.ordering import add_row_numbers, add_running_totals

# Maximum number of models whose metrics are collected to the driver.
MAX_MODELS = 10_000

_CLASS_METRICS = ("precision", "recall", "f1_score")


def compute_confusion_matrix(predictions_df: DataFrame) -> DataFrame:
    """Return three rows per model, one per `actual_label`, with a count for each predicted label."""
    row_exprs = (
        f"'{actual}', " + ", ".join(f"{actual}_as_{predicted}" for predicted in LABELS)
        for actual in LABELS
    )
    columns = ", ".join(f"pred_{predicted}" for predicted in LABELS)
    return _count_confusion_cells(predictions_df).selectExpr(
        "model",
        f"stack({len(LABELS)}, {', '.join(row_exprs)}) AS (actual_label, {columns})",
    )


def compute_classification_report(predictions_df: DataFrame) -> DataFrame:
    """Compute precision, recall and F1 per model and class, followed by accuracy and macro and weighted averages."""
    summary_formulas = {
        "accuracy": "sum(correct) / sum(support)",
        "macro avg": "avg({measure})",
        "weighted avg": "sum({measure} * support) / sum(support)",
    }

    def build_summary_row_sql(name: str, formula: str) -> str:
        metrics_sql = ", ".join(
            f"{formula.format(measure=metric)} AS {metric}" for metric in _CLASS_METRICS
        )
        return f"struct('{name}' AS class_name, {metrics_sql}, sum(support) AS support)"

    class_rows_sql = (
        f"collect_list(struct(class_name, {', '.join(_CLASS_METRICS)}, support))"
    )
    summary_rows_sql = ", ".join(
        build_summary_row_sql(name, formula)
        for name, formula in summary_formulas.items()
    )
    report_df = (
        _compute_per_class_metrics(predictions_df)
        .groupBy("model")
        .agg(F.expr(f"concat({class_rows_sql}, array({summary_rows_sql})) AS report"))
    )
    return report_df.selectExpr("model", "inline(report)")


def compute_precision_recall_curve(predictions_df: DataFrame) -> DataFrame:
    """Compute precision and recall of the high-risk class at every distinct score of each model."""
    return count_by_threshold(_binarise_labels(predictions_df), ["model"]).select(
        "model",
        F.col("score").alias("threshold"),
        F.col("cases_so_far").alias("flagged"),
        F.col("hits_so_far").alias("true_positives"),
        share("hits_so_far", "cases_so_far").alias("precision"),
        share("hits_so_far", "hits_total").alias("recall"),
    )


def build_leaderboard(predictions_df: DataFrame) -> DataFrame:
    """Return one row per model, ranked by high-risk recall first, since false negatives are the costliest error."""
    high_class_filter = "FILTER (WHERE class_name = 'high')"
    metrics_df = (
        _compute_per_class_metrics(predictions_df)
        .groupBy("model")
        .agg(
            F.expr("sum(support) AS cases"),
            F.expr(f"max(precision) {high_class_filter} AS precision_high"),
            F.expr(f"max(recall) {high_class_filter} AS recall_high"),
            F.expr(f"max(f1_score) {high_class_filter} AS f1_high"),
            F.expr("avg(f1_score) FILTER (WHERE support + predicted > 0) AS macro_f1"),
            F.expr("sum(f1_score * support) / sum(support) AS weighted_f1"),
        )
    )
    rank_sql = "row_number() OVER (ORDER BY recall_high DESC, f1_high DESC, round(average_precision, 12) DESC, model)"
    return (
        metrics_df.join(
            compute_auc_metrics(_binarise_labels(predictions_df), ["model"]), "model"
        )
        .selectExpr(
            *metrics_df.columns[:5],
            "average_precision AS pr_auc_high",
            *metrics_df.columns[5:],
            f"{rank_sql} AS model_rank",
        )
        .selectExpr("*", "model_rank = 1 AS selected")
        .orderBy("model_rank")
    )


def count_by_threshold(
    outcomes_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count rows (`cases`) and positives (`hits`) per distinct `score`, with running totals by descending score."""
    counts_df = outcomes_df.groupBy(*group_cols, "score").agg(
        F.expr("count(*) AS cases"), F.expr("count_if(outcome = 1) AS hits")
    )
    return add_running_totals(
        counts_df, ["cases", "hits"], [F.desc("score")], group_cols
    )


def compute_auc_metrics(
    outcomes_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute exact `average_precision` (no interpolation) and `roc_auc` (ties count half; null with one class)."""
    concordant_pairs_sql = "double(cases - hits) * (hits_so_far - hits / 2)"
    total_pairs_sql = "max(double(hits_total) * (cases_total - hits_total))"
    return (
        count_by_threshold(outcomes_df, group_cols)
        .groupBy(*group_cols)
        .agg(
            share("sum(hits * (hits_so_far / cases_so_far))", "max(hits_total)").alias(
                "average_precision"
            ),
            F.expr(
                f"try_divide(sum({concordant_pairs_sql}), {total_pairs_sql}) AS roc_auc"
            ),
        )
    )


def compute_score_deciles(audited_df: DataFrame) -> DataFrame:
    """Compare the mean `risk_score_high` with the observed `outcome` rate per model and score decile."""
    scores_df = audited_df.select("model", "user_id", "risk_score_high", "outcome")
    return (
        add_row_numbers(scores_df, ["risk_score_high", "user_id"], ["model"])
        .groupBy(
            "model", F.expr("int(10 * (position - 1) DIV group_size + 1) AS decile")
        )
        .agg(
            F.expr("count(*) AS users"),
            F.expr("min(risk_score_high) AS min_score"),
            F.expr("max(risk_score_high) AS max_score"),
            F.expr("avg(risk_score_high) AS mean_score"),
            F.expr("avg(outcome) AS observed_rate"),
            F.expr("avg(pow(risk_score_high - outcome, 2)) AS brier_score"),
        )
    )


def compute_capacity_thresholds(
    scored_df: DataFrame, capacity_percents: Sequence[int]
) -> DataFrame:
    """Find the lowest `risk_score_high` threshold that flags at most each percentage of users, and its recall."""

    def build_cutoff_sql(percent: int) -> str:
        capacity_filter = (
            f"FILTER (WHERE cases_so_far <= cases_total * {percent} DIV 100)"
        )
        return (
            f"struct({percent} AS capacity_percent, coalesce(max(cases_total), 0) * {percent} DIV 100 AS capacity, "
            f"min(score) {capacity_filter} AS threshold, coalesce(max(cases_so_far) {capacity_filter}, 0) AS flagged, "
            f"coalesce(max(hits_so_far) {capacity_filter}, 0) AS caught)"
        )

    return (
        count_by_threshold(scored_df.selectExpr("risk_score_high AS score", "outcome"))
        .agg(
            F.expr(
                f"array({', '.join(map(build_cutoff_sql, capacity_percents))}) AS cutoffs"
            ),
            F.expr("max(hits_total) AS hits"),
        )
        .selectExpr("inline(cutoffs)", "hits")
        .withColumn("recall_high", share("caught", "hits"))
        .drop("hits")
    )


def _binarise_labels(predictions_df: DataFrame) -> DataFrame:
    return predictions_df.selectExpr(
        "model", "risk_score_high AS score", "int(true_risk_label = 'high') AS outcome"
    )


def _count_confusion_cells(predictions_df: DataFrame) -> DataFrame:
    cell_exprs = (
        F.expr(
            f"count_if(true_risk_label = '{actual}' AND predicted_risk_label = '{predicted}') AS {actual}_as_{predicted}"
        )
        for actual in LABELS
        for predicted in LABELS
    )
    return predictions_df.groupBy("model").agg(*cell_exprs)


def _compute_per_class_metrics(predictions_df: DataFrame) -> DataFrame:
    def build_class_counts_sql(label: str) -> str:
        predicted_sql = " + ".join(f"{actual}_as_{label}" for actual in LABELS)
        support_sql = " + ".join(f"{label}_as_{predicted}" for predicted in LABELS)
        return f"'{label}', {label}_as_{label}, {predicted_sql}, {support_sql}"

    stack_sql = f"stack({len(LABELS)}, {', '.join(map(build_class_counts_sql, LABELS))}) AS (class_name, correct, predicted, support)"
    metric_exprs = {
        "precision": share("correct", "predicted"),
        "recall": share("correct", "support"),
        "f1_score": share("2 * correct", "predicted + support"),
    }
    return (
        _count_confusion_cells(predictions_df)
        .selectExpr("model", stack_sql)
        .withColumns(metric_exprs)
    )
