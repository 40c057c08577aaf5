"""Feature preprocessing and model training jobs. Held-out users are never used for fitting."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from riskloom.domain import CLASS_SCORE_COLUMNS
from riskloom.functions.labels import label_id
from riskloom.ml import preprocess
from riskloom.ml.models import (
    AnomalyDetector,
    TrainedModel,
    fit_classifier,
    fit_verdict_model,
    with_upheld_probability,
)
from riskloom.ml.preprocess import Preprocessor
from riskloom.ml.split import class_balance, with_split
from riskloom.operators import features, metrics, reviews
from riskloom.operators.retention import SHORTEST_PERIOD
from riskloom.operators.windows import get_latest_session_start
from riskloom.plans import stages
from riskloom.plans.feature_source import load_or_build_features
from riskloom.session import run_concurrently
from riskloom.sources.outputs import Outputs
from riskloom.sources.tables import Inputs
from riskloom.workspace import checkpoint, materialize

_LABEL_AND_SCORE_COLUMNS = ("risk_label", "predicted_risk_label", *CLASS_SCORE_COLUMNS)


def model_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's model inputs and target, excluding columns that would leak the rule-based label."""
    features_df = load_or_build_features(Inputs(spark, data_dir))
    return features_df.select(
        "user_id", *preprocess.MODEL_INPUTS, label_id("risk_label").alias("label_id")
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign users to a deterministic, stratified train/test split, with 25% of each label in 'test'."""
    labels_df = load_or_build_features(Inputs(spark, data_dir), features.rule_labels)
    labels_df = labels_df.withColumn("label_id", label_id("risk_label"))
    return with_split(
        checkpoint(labels_df.select("user_id", "risk_label", "label_id")), "risk_label"
    )


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label distribution and the training weights that correct for class imbalance."""
    return class_balance(
        load_or_build_features(Inputs(spark, data_dir), features.rule_labels)
    )


def preprocess_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the imputation value, scaling parameters and cardinality of each model input, fitted on all users.

    The fitted values and the category lists are published as two tables for `Preprocessor.from_statistics`.
    """
    outputs = Outputs(spark, output_dir)
    features_df = _materialize_features(spark, data_dir)
    numeric_stats_df, category_counts_df = run_concurrently(
        spark,
        lambda: outputs.table("preprocessing/numeric").replace(
            preprocess.numeric_statistics(features_df)
        ),
        lambda: outputs.table("preprocessing/categories").replace(
            preprocess.category_counts(features_df)
        ),
    )
    return preprocess.input_statistics(numeric_stats_df, category_counts_df)


def preprocess_transform(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return standardised and one-hot encoded inputs in long format, and save the preprocessor for new users."""
    features_df = _materialize_features(spark, data_dir)
    preprocessor = Preprocessor.fit(features_df)
    TrainedModel("preprocessing", preprocessor).publish(
        Outputs(spark, output_dir).model("preprocessor")
    )
    transformed_df = preprocessor.named_values(
        features_df.withColumn("label_id", label_id("risk_label")),
        ["user_id", "label_id"],
    )
    return transformed_df.select("user_id", "feature", "value", "label_id")


def train_logistic_baseline(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the class-balanced logistic baseline, save it with its held-out metrics, and score every user."""
    return _train_and_score(spark, data_dir, output_dir, "logistic")


def train_boosted_trees(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the main, class-balanced boosted trees, save them with their held-out metrics, and score every user."""
    return _train_and_score(spark, data_dir, output_dir, "boosted")


def train_fallback_trees(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the unweighted fallback model, save it with its held-out metrics, and score every user."""
    return _train_and_score(spark, data_dir, output_dir, "fallback")


def anomaly_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save an isolation forest, and flag users who are more anomalous than 96% of the training set."""
    split_df = with_split(_materialize_features(spark, data_dir), "risk_label")
    train_df = split_df.filter("split = 'train'")
    detector = AnomalyDetector.fit(train_df, Preprocessor.fit(train_df))
    model = TrainedModel("anomaly", detector.preprocessor, detector=detector)
    model.publish(Outputs(spark, output_dir).model("anomaly"))
    return detector.score(split_df).select(
        "user_id", "split", "isolation_score", "anomaly_score", "anomaly_flag"
    )


def train_and_score_users(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    candidates: Sequence[str] = stages.CANDIDATE_MODELS,
) -> DataFrame:
    """Publish the features, then train and score all users with the best candidate model and the anomaly detector."""
    outputs = Outputs(spark, output_dir)
    stages.prepare_feature_table(Inputs(spark, data_dir), outputs)
    return stages.run_training_stage(outputs, candidates)


def out_of_time_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, days: int = 28
) -> DataFrame:
    """Fit the main model on features as of `days` before the latest session, and evaluate it on current features."""
    inputs = Inputs(spark, data_dir)
    (accounts_df, sessions_df, audit_df), summaries = (
        inputs.raw(),
        inputs.expired_sessions(),
    )
    as_of = get_latest_session_start(sessions_df)
    train_cutoff = as_of - timedelta(days=days) if as_of else None
    inputs.require_sessions_back_to(train_cutoff, SHORTEST_PERIOD)
    train_df, current_df = run_concurrently(
        spark,
        lambda: materialize(
            features.compute_user_features(
                accounts_df, sessions_df, audit_df, train_cutoff, summaries
            )
        ),
        lambda: materialize(
            features.compute_user_features(
                accounts_df, sessions_df, audit_df, as_of, summaries
            )
        ),
    )
    classifier = fit_classifier(
        train_df, Preprocessor.fit(train_df), stages.MODELS["boosted"]
    )
    scored_df = checkpoint(
        classifier.score(current_df).select("user_id", *_LABEL_AND_SCORE_COLUMNS)
    )
    report_df = metrics.compute_classification_report(
        stages.to_evaluation_cases(scored_df, "boosted")
    )
    Outputs(spark, output_dir).report("out_of_time_classification_report").write(
        report_df
    )
    earlier_labels_df = train_df.selectExpr(
        "user_id", "risk_label AS earlier_risk_label"
    )
    return earlier_labels_df.join(
        scored_df.withColumnRenamed("risk_label", "true_risk_label"), "user_id"
    )


def review_feedback_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on analyst verdicts to predict the probability that a user's alert is upheld, using only behavioural features."""
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    verdicts_df = reviews.get_upheld_flag_per_user(inputs["alert_reviews"])
    split_df = with_split(
        materialize(
            load_or_build_features(inputs).join(verdicts_df, "user_id", "left")
        ),
        "upheld",
    )
    if (train_df := split_df.filter("split = 'train'")).isEmpty():
        scored_df = split_df.selectExpr("*", "double(NULL) AS upheld_probability")
    else:
        model = fit_verdict_model(train_df)
        TrainedModel("review feedback", model.preprocessor, model).publish(
            outputs.model("review_feedback")
        )
        scored_df = with_upheld_probability(split_df, model)

    scored_df = checkpoint(
        scored_df.select("user_id", "upheld", "split", "upheld_probability")
    )
    test_df = scored_df.filter("split = 'test'").selectExpr(
        "upheld_probability AS score", "upheld AS outcome"
    )
    brier_df = test_df.selectExpr(
        "count(*) AS cases", "avg(pow(score - outcome, 2)) AS brier_score"
    )
    auc_df = metrics.compute_auc_metrics(test_df)
    outputs.document("review_feedback_metrics").write(
        brier_df.first().asDict() | auc_df.first().asDict()
    )
    return scored_df


def _materialize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(load_or_build_features(Inputs(spark, data_dir)))


def _train_and_score(
    spark: SparkSession, data_dir: str, output_dir: str | None, model_name: str
) -> DataFrame:
    outputs = Outputs(spark, output_dir and f"{output_dir}/{model_name}")
    split_df = with_split(_materialize_features(spark, data_dir), "risk_label")
    train_df = split_df.filter("split = 'train'")
    classifier = fit_classifier(
        train_df, Preprocessor.fit(train_df), stages.MODELS[model_name]
    )
    TrainedModel(model_name, classifier.preprocessor, classifier).publish(
        outputs.model("risk")
    )
    scored_df = checkpoint(
        classifier.score(split_df).select("user_id", "split", *_LABEL_AND_SCORE_COLUMNS)
    )
    stages.publish_evaluation(
        stages.to_evaluation_cases(scored_df.filter("split = 'test'"), model_name),
        outputs,
    )
    return scored_df.withColumnRenamed("risk_label", "true_risk_label")
