"""The four pipeline stages from raw tables to alerts: features, training, explanation and intervention.

Each stage reads only the published outputs of earlier stages, so it can run independently, later or on another cluster.
"""

import logging
from collections.abc import Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.domain import LABELS, SEED, InputError
from riskloom.functions.labels import label_id
from riskloom.ml.boosting import FALLBACK_MODEL, MAIN_MODEL
from riskloom.ml.models import AnomalyDetector, TrainedModel, fit_classifier
from riskloom.ml.preprocess import EXCLUDED_COLUMNS, MODEL_INPUTS, Preprocessor
from riskloom.ml.saved import MARGIN_COLUMNS
from riskloom.ml.split import class_balance, with_split
from riskloom.operators import drivers, features, interventions, metrics, overview
from riskloom.operators.scores import PREDICTION_COLUMNS, to_score_log_rows
from riskloom.operators.sizing import collect_bounded
from riskloom.plans.feature_source import load_or_build_features, read_features
from riskloom.session import run_concurrently
from riskloom.sources.outputs import Outputs, CsvReport
from riskloom.sources.tables import Inputs, raise_if_inputs_missing
from riskloom.workspace import checkpoint

log = logging.getLogger(__name__)

# Trainable models and their boosting parameters. The logistic baseline has none.
MODELS = {"logistic": None, "boosted": MAIN_MODEL, "fallback": FALLBACK_MODEL}
CANDIDATE_MODELS = ("boosted", "logistic")


def run_feature_stage(inputs: Inputs, outputs: Outputs) -> DataFrame:
    """Validate the raw tables, then publish the feature table and its summary."""
    optional_tables = [] if inputs.missing("audit_profiles") else ["audit_profiles"]
    inputs.validate("user_accounts", "play_sessions", *optional_tables)
    features_df = publish_features(
        features.compute_user_features(
            *inputs.raw(), summaries=inputs.expired_sessions()
        ),
        outputs,
    )
    outputs.report("feature_summary").write(
        features.summarise_by_label(features_df), decimals=4
    )
    return features_df


def run_training_stage(
    outputs: Outputs,
    candidates: Sequence[str] = CANDIDATE_MODELS,
    run_date: date | None = None,
) -> DataFrame:
    """Fit the candidate models on the stored features, select the best on the test set, and publish its predictions."""
    if not candidates or not set(candidates) <= set(MODELS):
        raise InputError(f"The candidates must be some of {', '.join(MODELS)}")
    raise_if_inputs_missing(outputs.missing("features"))
    features_df = read_features(outputs.table("features"))
    features.validate_labels(features_df)
    split_df = with_split(features_df, "risk_label")
    train_df = split_df.filter("split = 'train'")
    test_df = split_df.filter("split = 'test'")

    preprocessor = Preprocessor.fit(train_df)
    detector, *fitted_classifiers = run_concurrently(
        outputs.spark,
        partial(AnomalyDetector.fit, train_df, preprocessor),
        *(
            partial(fit_classifier, train_df, preprocessor, MODELS[name])
            for name in candidates
        ),
    )
    classifiers = dict(zip(candidates, fitted_classifiers))
    eval_df = reduce(
        DataFrame.union,
        (
            to_evaluation_cases(model.score(test_df), name)
            for name, model in classifiers.items()
        ),
    )
    comparison = publish_evaluation(eval_df, outputs)
    # Fall back to the first candidate when there are too few users for a test set.
    selected = comparison[0]["model"] if comparison else candidates[0]

    model = TrainedModel(selected, preprocessor, classifiers[selected], detector)
    scored = model.score(split_df).selectExpr(
        "user_id",
        "split",
        f"'{selected}' AS model",
        "risk_label AS true_risk_label",
        *PREDICTION_COLUMNS[1:],
    )
    return run_concurrently(
        outputs.spark,
        partial(_publish_predictions, scored, run_date or date.today(), outputs),
        partial(_publish_model, model, outputs),
        partial(_publish_metrics, selected, comparison, features_df, outputs),
    )[0]


def run_explanation_stage(inputs: Inputs, outputs: Outputs) -> DataFrame:
    """Load the selected model and publish the feature attributions and top drivers for each user."""
    required_outputs = ("features", "predictions", "models/risk")
    raise_if_inputs_missing(
        outputs.missing(*required_outputs) + inputs.missing("driver_phrases")
    )
    features_df = read_features(outputs.table("features"))
    predictions_df = outputs.table("predictions").read()
    model = TrainedModel.load(outputs.model("risk"))
    attributions_df = outputs.table("attribution_log").replace(
        model.classifier.explain(features_df).attributions
    )
    attributions_df = add_placeholder_attributions(attributions_df, model)
    return publish_explanations(
        attributions_df,
        features_df.count(),
        predictions_df,
        inputs["driver_phrases"],
        outputs,
    )


def run_intervention_stage(inputs: Inputs, outputs: Outputs) -> DataFrame:
    """Publish recommendations, alerts and their summary for the stored predictions."""
    required_outputs = ("predictions", "features", "top_drivers")
    raise_if_inputs_missing(
        outputs.missing(*required_outputs) + inputs.missing("intervention_policies")
    )
    upstream_dfs = (outputs.table(name).read() for name in required_outputs)
    return publish_interventions(
        interventions.recommendations(*upstream_dfs, inputs["intervention_policies"]),
        outputs,
    )


def run_scoring_stage(
    model: TrainedModel,
    features_df: DataFrame,
    inputs: Inputs,
    outputs: Outputs,
    rounded_scores: bool = False,
) -> DataFrame:
    """Score and explain `features_df` without retraining, and publish all downstream outputs."""
    explanation = model.classifier.explain(features_df)
    scored = model.score(features_df).select(*PREDICTION_COLUMNS, *MARGIN_COLUMNS)
    scored = scored.withColumns(
        {"model": F.lit(model.name), "base_value": F.lit(explanation.base_value)}
    )
    predictions_df, attributions_df = run_concurrently(
        outputs.spark,
        partial(outputs.table("predictions").replace, scored),
        partial(outputs.table("attributions").replace, explanation.attributions),
    )
    return publish_alerts(
        predictions_df,
        add_placeholder_attributions(attributions_df, model),
        features_df,
        inputs,
        outputs,
        rounded_scores,
    )


def add_placeholder_attributions(
    attributions_df: DataFrame, model: TrainedModel
) -> DataFrame:
    """Add a row with a null contribution for each feature, so that global importance also lists unused features."""
    return attributions_df.unionByName(
        model.preprocessor.table.select("feature"), allowMissingColumns=True
    )


def publish_alerts(
    predictions_df: DataFrame,
    attributions_df: DataFrame,
    features_df: DataFrame,
    inputs: Inputs,
    outputs: Outputs,
    rounded_scores: bool = False,
) -> DataFrame:
    """Write drivers, recommendations and alerts from stored predictions and attributions. Return the recommendations."""
    top_drivers_df = publish_explanations(
        attributions_df,
        predictions_df.count(),
        predictions_df,
        inputs["driver_phrases"],
        outputs,
    )
    recommendations_df = interventions.recommendations(
        predictions_df, features_df, top_drivers_df, inputs["intervention_policies"]
    )
    return publish_interventions(recommendations_df, outputs, rounded_scores)


def prepare_feature_table(inputs: Inputs, outputs: Outputs) -> None:
    """Provide the feature table for downstream stages, either built from the raw tables or reused from another job."""
    existing_table = inputs.published("features")
    if not (existing_table and existing_table.path == outputs.table("features").path):
        publish_features(load_or_build_features(inputs), outputs)


def publish_features(features_df: DataFrame, outputs: Outputs) -> DataFrame:
    """Validate and write the feature table, and return it as read back from storage."""
    features.validate_feature_columns(features_df)
    return outputs.table("features").replace(features_df)


def to_evaluation_cases(scored: DataFrame, model: str) -> DataFrame:
    """Project scored feature rows to the schema that `metrics` expects."""
    true_label = F.col("risk_label").alias("true_risk_label")
    return scored.select(
        F.lit(model).alias("model"),
        true_label,
        "predicted_risk_label",
        "risk_score_high",
    )


def publish_evaluation(eval_df: DataFrame, outputs: Outputs) -> list[dict]:
    """Write the model comparison, classification reports and confusion matrices. Return the comparison."""
    eval_df = checkpoint(eval_df)
    confusion_df = metrics.compute_confusion_matrix(eval_df).orderBy(
        "model", label_id("actual_label")
    )
    return run_concurrently(
        outputs.spark,
        lambda: publish_comparison(
            checkpoint(metrics.build_leaderboard(eval_df)),
            outputs.report("model_comparison"),
        ),
        partial(
            outputs.report("classification_report").write,
            metrics.compute_classification_report(eval_df),
        ),
        partial(outputs.report("confusion_matrix").write, confusion_df),
    )[0]


def publish_comparison(leaderboard_df: DataFrame, report: CsvReport) -> list[dict]:
    """Write the leaderboard, and return its rows as dicts for a JSON document."""
    report.write(leaderboard_df)
    return [
        row.asDict()
        for row in collect_bounded(leaderboard_df, metrics.MAX_MODELS, "models")
    ]


def publish_explanations(
    attributions_df: DataFrame,
    num_users: int,
    predictions_df: DataFrame,
    phrases_df: DataFrame,
    outputs: Outputs,
) -> DataFrame:
    """Write the top drivers and global feature importance from stored attributions. Return the top drivers."""
    top_drivers_df = drivers.add_prediction_details(
        drivers.get_labelled_drivers(attributions_df, phrases_df), predictions_df
    )
    return run_concurrently(
        outputs.spark,
        lambda: outputs.table("top_drivers").replace(top_drivers_df),
        lambda: outputs.report("global_importance").write(
            drivers.compute_feature_importance(attributions_df, phrases_df, num_users)
        ),
    )[0]


def publish_interventions(
    recommendations_df: DataFrame, outputs: Outputs, rounded_scores: bool = False
) -> DataFrame:
    """Write the recommendations, the alert queue, the summary and the totals, and return the recommendations."""
    published_df = outputs.table("recommendations").replace(recommendations_df)

    def write_alerts() -> None:
        queue_df = checkpoint(interventions.queue(published_df, rounded_scores))
        outputs.table("alerts").replace(queue_df)
        outputs.report("alert_queue").write(queue_df)

    def write_totals() -> None:
        totals = overview.totals(published_df).collect()[0].asDict()
        outputs.document("intervention_totals").write(totals)
        log.info("Interventions: %s", totals)

    summary_df = interventions.action_summary(published_df)
    run_concurrently(
        outputs.spark,
        write_alerts,
        write_totals,
        partial(outputs.report("intervention_summary").write, summary_df, decimals=4),
    )
    return published_df


def _publish_predictions(
    scored: DataFrame, run_date: date, outputs: Outputs
) -> DataFrame:
    """Overwrite the predictions and their partition of the score log, which the dashboard and monitoring jobs read."""
    predictions_df = outputs.table("predictions").replace(scored)
    outputs.table("score_log", "run_date", sorted_by=["user_id"]).replace_partitions(
        to_score_log_rows(predictions_df, run_date)
    )
    return predictions_df


def _publish_model(model: TrainedModel, outputs: Outputs) -> None:
    model.publish(outputs.model("risk"))
    # As with fitting, this collects only a few values per input to the driver.
    feature_names = (
        model.preprocessor.table.select("input", "feature")
        .toArrow()
        .sort_by("input")["feature"]
        .to_pylist()
    )
    outputs.model("metadata").write(
        {
            "label_ids": {label: class_id for class_id, label in enumerate(LABELS)},
            "input_columns": MODEL_INPUTS,
            "transformed_columns": feature_names,
            "excluded_columns": EXCLUDED_COLUMNS,
        }
    )


def _publish_metrics(
    selected: str, comparison: list[dict], labelled: DataFrame, outputs: Outputs
) -> None:
    class_counts = class_balance(labelled).collect()
    outputs.document("metrics").write(
        {
            "selected_model": selected,
            "comparison": comparison,
            "label_counts": {row.risk_label: row.users for row in class_counts},
            "test_size": sum(row.test_users for row in class_counts),
            "seed": SEED,
        }
    )
