"""Jobs that evaluate each logged model's latest run against rule-based labels or audited profiles."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from riskloom.ml import calibration
from riskloom.operators import fairness, metrics, scores
from riskloom.operators.features import rule_labels
from riskloom.plans.feature_source import load_or_build_features
from riskloom.plans.stages import publish_comparison
from riskloom.sources.outputs import Outputs
from riskloom.sources.tables import Inputs
from riskloom.workspace import checkpoint


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix of rule-based labels against predicted labels."""
    return metrics.compute_confusion_matrix(
        _load_labelled_cases(Inputs(spark, data_dir))
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 per model and class, with accuracy and averages."""
    return metrics.compute_classification_report(
        _load_labelled_cases(Inputs(spark, data_dir))
    )


def model_leaderboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank the models on the high-risk class, and publish the comparison and the selected model."""
    outputs = Outputs(spark, output_dir)
    leaderboard = checkpoint(
        metrics.build_leaderboard(
            checkpoint(_load_labelled_cases(Inputs(spark, data_dir)))
        )
    )
    comparison = publish_comparison(
        leaderboard, outputs.report("logged_model_comparison")
    )
    selected_model = comparison[0]["model"] if comparison else None
    outputs.document("logged_model_metrics").write(
        {"selected_model": selected_model, "comparison": comparison}
    )
    return leaderboard


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's precision and recall at every threshold of its high-risk score."""
    return metrics.compute_precision_recall_curve(
        _load_labelled_cases(Inputs(spark, data_dir))
    )


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's high-risk score with the audited high-risk rate, by score decile."""
    return metrics.compute_score_deciles(_load_audited_cases(Inputs(spark, data_dir)))


def isotonic_calibration(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Calibrate live high-risk scores to audited rates with isotonic regression, and save the Spark ML model."""
    inputs = Inputs(spark, data_dir)
    live_scores = scores.get_latest_live_scores(inputs["score_log"]).select(
        "user_id", "risk_score_high"
    )
    calibrator = calibration.fit_isotonic(
        scores.join_audited_outcome(live_scores, inputs["audit_profiles"])
    )
    if calibrator:
        Outputs(spark, output_dir).model("isotonic_calibration").publish(
            calibrator.save
        )
    return calibration.with_calibrated_score(live_scores, calibrator)


def sigmoid_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a sigmoid to each model's high-risk score and return its slope, intercept and calibration improvement."""
    return calibration.fit_sigmoids(_load_audited_cases(Inputs(spark, data_dir)))


def capacity_thresholds(
    spark: SparkSession, data_dir: str, percents: Sequence[int] = (1, 2, 5, 10, 20)
) -> DataFrame:
    """Compute the live score threshold and audited recall for each review capacity, given as a percentage of users."""
    inputs = Inputs(spark, data_dir)
    live_scores = scores.join_audited_outcome(
        scores.get_latest_live_scores(inputs["score_log"]),
        inputs["audit_profiles"],
        "left",
    )
    return metrics.compute_capacity_thresholds(live_scores, percents)


def segment_fairness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the live model's alert rate, precision and recall by channel, age, province, product and tenure."""
    inputs = Inputs(spark, data_dir)
    return fairness.compute_segment_metrics(
        scores.get_latest_live_scores(inputs["score_log"]), *inputs.raw()
    )


def _load_labelled_cases(inputs: Inputs) -> DataFrame:
    labels = load_or_build_features(inputs, rule_labels).selectExpr(
        "user_id", "risk_label AS true_risk_label"
    )
    labelled_scores = scores.get_latest_run_per_model(inputs["score_log"]).join(
        labels, "user_id"
    )
    return labelled_scores.select(
        "model", "true_risk_label", "predicted_risk_label", "risk_score_high"
    )


def _load_audited_cases(inputs: Inputs) -> DataFrame:
    return scores.join_audited_outcome(
        scores.get_latest_run_per_model(inputs["score_log"]), inputs["audit_profiles"]
    )
