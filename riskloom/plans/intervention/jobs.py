"""Jobs that derive protective actions and alerts from live scores and maintain the audit trail."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.clock import parse_date
from riskloom.ml.saved import SCORE_COLUMNS
from riskloom.operators import alert_history, drivers, features, interventions, trail
from riskloom.operators.scores import (
    get_live_score_history,
    get_latest_live_scores,
    join_policies,
)
from riskloom.plans.feature_source import (
    get_required_feature_inputs,
    load_features_before_and_after_feed,
    load_or_build_features,
)
from riskloom.plans.model_source import deployed_model, saved_trees
from riskloom.plans.stages import (
    publish_alerts,
    publish_interventions,
    run_scoring_stage,
)
from riskloom.sources.outputs import Outputs
from riskloom.sources.tables import Inputs
from riskloom.workspace import checkpoint, materialize


def recommend_interventions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a recommendation for every scored user, the alert queue, a summary and the totals."""
    return publish_interventions(
        _build_recommendations(Inputs(spark, data_dir)), Outputs(spark, output_dir)
    )


def refresh_alerts_after_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Rescore and explain all users, republish the alert queue, and return the alert changes.

    Runs daily between training runs and does not retrain. If the `features_before` and `features` tables written by
    `incremental_feature_refresh` exist, neither sessions nor the feed are required. Otherwise the feed is applied first.
    If `model_dir` (a training output directory) is given, its latest published model and anomaly detector are used.
    Otherwise the job scores with `model_leaves` and reuses each user's anomaly score from the latest live run.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    other_inputs = (
        *([] if model_dir else ["model_leaves", "score_log"]),
        "driver_phrases",
        "intervention_policies",
    )
    features_before, features_after = load_features_before_and_after_feed(
        inputs, outputs, other_inputs
    )
    if model_dir:
        model = deployed_model(spark, model_dir)
        previous_scores = model.score(features_before)
        recommendations = run_scoring_stage(
            model, features_after, inputs, outputs, rounded_scores=True
        )
    else:
        tree_model = saved_trees(inputs)
        anomalies = get_latest_live_scores(inputs["score_log"]).select(
            "user_id", "anomaly_score", "anomaly_flag"
        )
        previous_scores, current_scores = (
            tree_model.score(user_features)
            .select("user_id", *SCORE_COLUMNS)
            .join(anomalies, "user_id", "left")
            for user_features in (features_before, features_after)
        )
        current_scores = current_scores.fillna(0, ["anomaly_flag"]).withColumn(
            "risk_level", F.col("predicted_risk_label")
        )
        predictions = outputs.table("predictions").replace(current_scores)
        attributions = materialize(tree_model.explain(features_after).attributions)
        recommendations = publish_alerts(
            predictions,
            attributions,
            features_after,
            inputs,
            outputs,
            rounded_scores=True,
        )
    return interventions.alert_changes(
        recommendations, previous_scores, outputs.table("alerts").read()
    )


def policy_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scored user's policy, priority, alert flag and alert reason."""
    inputs = Inputs(spark, data_dir)
    account_context = interventions.account_context(
        inputs["user_accounts"], inputs.optional("audit_profiles")
    )
    assignments = interventions.assign_actions(
        get_latest_live_scores(inputs["score_log"]),
        account_context,
        inputs["intervention_policies"],
    )
    return assignments.select(
        "user_id",
        "predicted_risk_label",
        "anomaly_flag",
        "policy_key",
        "review_priority",
        "recommended_action",
        *interventions.DUTIES.values(),
        "operational_priority_score",
        "alert_required",
        "alert_reason",
    )


def alert_queue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return all current alerts in priority order and export them as CSV."""
    queue = checkpoint(
        interventions.queue(_build_recommendations(Inputs(spark, data_dir)))
    )
    Outputs(spark, output_dir).report("alert_queue").write(queue)
    return queue


def intervention_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count users, reviews, suppressions and audit records per recommended action."""
    inputs = Inputs(spark, data_dir)
    assignments = join_policies(
        get_latest_live_scores(inputs["score_log"]), inputs["intervention_policies"]
    )
    summary = checkpoint(interventions.action_summary(assignments))
    Outputs(spark, output_dir).report("intervention_summary").write(summary, decimals=4)
    return summary


def alert_register_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    through: str | None = None,
) -> DataFrame:
    """Open, extend and close alert episodes in the stored register for unprocessed runs up to `through`.

    Only new runs and open episodes are read. The watermark (last applied run date) is committed together with the rows.
    The register records alerts as originally raised: rescoring an already applied date does not update it.
    """
    register_table = Outputs(spark, output_dir).table("alert_register")
    watermark = register_table.notes().get("last_run")
    scores = get_live_score_history(Inputs(spark, data_dir)["score_log"])
    if watermark:
        scores = scores.filter(F.col("run_date") > parse_date(watermark))
    if through:
        scores = scores.filter(F.col("run_date") <= parse_date(through))
    last_run = scores.agg(F.max("run_date")).first()[0]
    if last_run or not register_table.exists():
        open_episodes = (
            register_table.read().filter("closed_on IS NULL")
            if register_table.exists()
            else None
        )
        register_table.upsert(
            alert_history.build_alert_episodes(scores, open_episodes),
            ["user_id", "opened_on"],
            last_run=last_run,
        )
    return register_table.read()


def campaign_suppression_list(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the users to exclude from marketing campaigns. The list omits the reason for suppression."""
    inputs = Inputs(spark, data_dir)
    suppressed_users = alert_history.suppressed_users(
        _load_policy_assignment_history(inputs), inputs["user_accounts"]
    )
    return (
        Outputs(spark, output_dir)
        .table("campaign_suppression_list")
        .replace(suppressed_users)
    )


def suppression_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish promotions sent to users while their risk level prohibited marketing contact."""
    inputs = Inputs(spark, data_dir)
    violations = alert_history.find_promotion_violations(
        inputs["account_events"], _load_policy_assignment_history(inputs)
    )
    return Outputs(spark, output_dir).table("suppression_breaches").replace(violations)


def alert_action_trail(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish an audit trail of every alert, with the actions recommended, taken and missed while it was active.

    An alert is active until the user's next live score. The `alert_duties` report gives the share of alerts, per run
    and policy, that met all applicable policy requirements: a review, a care message and no promotions.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    inputs.require(
        "score_log", "intervention_policies", "alert_reviews", "account_events"
    )
    alert_trail = trail.build_alert_trail(
        _load_policy_assignment_history(inputs),
        inputs["alert_reviews"],
        inputs["account_events"],
    )
    stored_trail = outputs.table("alert_trail").replace(alert_trail)
    outputs.report("alert_duties").write(
        trail.summarise_compliance(stored_trail), decimals=4
    )
    return stored_trail


def _load_policy_assignment_history(inputs: Inputs) -> DataFrame:
    return join_policies(
        get_live_score_history(inputs["score_log"]), inputs["intervention_policies"]
    )


def _build_recommendations(inputs: Inputs) -> DataFrame:
    inputs.require(
        "score_log",
        *get_required_feature_inputs(inputs),
        "attribution_log",
        "driver_phrases",
        "intervention_policies",
    )
    return interventions.recommendations(
        get_latest_live_scores(inputs["score_log"]),
        load_or_build_features(inputs, features.rule_labels),
        drivers.get_labelled_drivers(
            inputs["attribution_log"], inputs["driver_phrases"]
        ),
        inputs["intervention_policies"],
    )
