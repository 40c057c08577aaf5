"""Explainability jobs: feature attributions for the saved models and logged risk drivers for the live model.

If `model_dir` (the output directory of a training run) is given, the model published by that run is used.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.domain import SEED
from riskloom.ml import minimisation
from riskloom.operators import drivers, interventions
from riskloom.operators.scores import get_latest_live_scores
from riskloom.plans.feature_source import (
    get_required_feature_inputs,
    load_or_build_features,
)
from riskloom.plans.model_source import saved_linear, saved_trees
from riskloom.plans.stages import publish_explanations
from riskloom.sources.outputs import Outputs
from riskloom.sources.tables import Inputs
from riskloom.workspace import checkpoint, materialize


def explain_saved_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Publish each user's top drivers and the global feature importance for the saved tree model."""
    inputs = Inputs(spark, data_dir)
    inputs.require(
        *get_required_feature_inputs(inputs),
        *([] if model_dir else ["model_leaves"]),
        "score_log",
        "driver_phrases",
    )
    model = saved_trees(inputs, model_dir)
    user_features = materialize(load_or_build_features(inputs))
    anomalies = get_latest_live_scores(inputs["score_log"]).select(
        "user_id", "anomaly_score", "anomaly_flag"
    )
    predictions = model.score(user_features).join(anomalies, "user_id", "left")
    attributions = materialize(model.explain(user_features).attributions)
    outputs = Outputs(spark, output_dir)
    return publish_explanations(
        attributions,
        user_features.count(),
        predictions,
        inputs["driver_phrases"],
        outputs,
    )


def tree_attributions(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute exact per-feature Shapley values of each user's high-risk margin under the saved tree model."""
    return _compute_tree_attributions(Inputs(spark, data_dir), model_dir).drop("value")


def attribution_profile(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Aggregate the saved tree model's attributions by feature decile to show whether low or high values raise risk."""
    return drivers.compute_contributions_by_decile(
        _compute_tree_attributions(Inputs(spark, data_dir), model_dir)
    )


def linear_attributions(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute each saved linear model term's contribution to a user's high-risk margin, relative to the mean user."""
    inputs = Inputs(spark, data_dir)
    return saved_linear(inputs, model_dir).attributions(
        materialize(load_or_build_features(inputs))
    )


def input_minimisation_review(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Run a feature ablation on the saved tree model to find numeric inputs that need not be collected.

    Each input in turn is replaced with its median and all users are rescored. The report shows the impact alongside
    the input's strongest correlation with another input, which indicates whether a retrained model could drop it.
    """
    inputs = Inputs(spark, data_dir)
    model = saved_trees(inputs, model_dir)
    ablation_report = checkpoint(
        minimisation.review_features(materialize(load_or_build_features(inputs)), model)
    )
    Outputs(spark, output_dir).report("input_minimisation").write(ablation_report)
    return ablation_report


def global_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the live model's features by mean absolute contribution to high risk."""
    inputs = Inputs(spark, data_dir)
    return drivers.compute_feature_importance(
        inputs["attribution_log"], inputs["driver_phrases"]
    )


def top_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to five labelled risk drivers per user, joined with the live prediction."""
    inputs = Inputs(spark, data_dir)
    labelled_drivers = drivers.get_labelled_drivers(
        inputs["attribution_log"], inputs["driver_phrases"]
    )
    return drivers.add_prediction_details(
        labelled_drivers, get_latest_live_scores(inputs["score_log"])
    )


def driver_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each user's risk drivers into a single line of alert text."""
    inputs = Inputs(spark, data_dir)
    return drivers.summarise_drivers_per_user(
        drivers.get_labelled_drivers(
            inputs["attribution_log"], inputs["driver_phrases"]
        )
    )


def top_user_explanation(
    spark: SparkSession, data_dir: str, user_id: str | None = None
) -> DataFrame:
    """Return the risk drivers for one scored user, defaulting to the highest-scoring high-risk user."""
    inputs = Inputs(spark, data_dir)
    user_filter = (
        F.col("user_id") == user_id
        if user_id
        else F.expr("predicted_risk_label = 'high'")
    )
    user = interventions.first_for_review(
        get_latest_live_scores(inputs["score_log"]).filter(user_filter)
    )
    user_attributions = inputs["attribution_log"].filter(
        F.col("user_id") == F.lit(user and user.user_id)
    )
    score = F.lit(user and user.risk_score_high).cast("double").alias("risk_score_high")
    labelled_drivers = drivers.get_labelled_drivers(
        user_attributions, inputs["driver_phrases"]
    )
    return labelled_drivers.select(
        "user_id", score, "driver_rank", "feature", "driver_label", "contribution"
    )


def explanation_sample(
    spark: SparkSession, data_dir: str, size: int = 2_000, seed: int = SEED
) -> DataFrame:
    """Return attributions for a reproducible sample of users that is small enough to plot."""
    return drivers.sample_users(Inputs(spark, data_dir)["attribution_log"], size, seed)


def explanation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the main drivers of current alerts and how many alerts are fully explained."""
    inputs = Inputs(spark, data_dir)
    alerts = get_latest_live_scores(inputs["score_log"]).filter("alert_required = 1")
    return drivers.compute_explanation_coverage(
        alerts, inputs["attribution_log"], inputs["driver_phrases"]
    )


def _compute_tree_attributions(inputs: Inputs, model_dir: str | None) -> DataFrame:
    return saved_trees(inputs, model_dir).attributions(load_or_build_features(inputs))
